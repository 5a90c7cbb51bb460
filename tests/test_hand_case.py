"""Hand-checked expectations on a few made-up trips: ties, a short day, nulls,
an unknown zone and a zero denominator."""

import math

import pytest
from pyspark.sql import functions as F

from meterflow.plans import daily, hourly, monthly
from meterflow.sources.ingest import clean_rows, quarantine_rows
from tests.builders import HAND_CASE, raw_rows, synthetic_zones


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, HAND_CASE)


@pytest.fixture(scope="module")
def trips(raw):
    return clean_rows(raw)


def test_cleaning_drops_null_and_end_of_period(trips, raw):
    assert trips.count() == 6
    reasons = sorted(r.reason for r in quarantine_rows(raw).collect())
    assert reasons == ["incomplete", "out_of_period"]


def test_monthly_ratio_of_sums(trips):
    rows = {r.month_id: r for r in monthly.tip_ratio_by_month(trips).collect()}
    assert list(rows) == ["2021-12", "2022-01", "2022-02"]
    assert rows["2021-12"].tip_percentage == pytest.approx(0.16) and rows["2021-12"].trips_number == 2
    assert rows["2022-01"].tip_percentage is None and rows["2022-01"].trips_number == 1
    assert rows["2022-02"].tip_percentage == pytest.approx(0.25) and rows["2022-02"].trips_number == 1


def test_monthly_sql_labels(spark, trips):
    rows = monthly.tip_ratio_by_month_sql(spark, trips).collect()
    assert [r.date for r in rows] == ["2021/12", "2022/01", "2022/02"]


def test_hourly_wide_profile(trips):
    rows = {r.hour: r for r in hourly.hourly_zone_profile_wide(trips).collect()}
    h = rows["2021-12-31-23"]
    assert (h.perc_PU1, h.perc_PU2, h.perc_PU265, h.perc_PU3) == (0.5, 0.25, 0.25, 0.0)
    assert h.avg_tip == pytest.approx(2.0)
    assert h.stddev_tip == pytest.approx(math.sqrt(6.0))
    assert h.pref_payment == 1
    nxt = rows["2022-01-15-08"]
    assert nxt.perc_PU1 == 0.0 and nxt.perc_PU3 == 1.0 and nxt.stddev_tip == 0.0


def test_hourly_sql_keeps_tied_codes(spark, trips):
    rows = [r for r in hourly.hourly_profile_sql(spark, trips).collect() if r.timestamp == "2021-12-31 23"]
    assert [r.most_popular_payment for r in rows] == [1, 2]
    assert rows[0].percs_array == ["1:0.500000", "2:0.250000", "265:0.250000"]
    assert rows[0].trips_distribution == "[1:0.500000, 2:0.250000, 265:0.250000]"


def test_top_payment_tie_flag(trips):
    rows = {r.hour: r for r in hourly.top_payment_by_hour(trips).collect()}
    assert rows["2021-12-31-23"].payment_type == 1 and rows["2021-12-31-23"].tied
    assert rows["2022-01-15-08"].tied is False


def test_daily_top_destinations_order_short_day_and_unknown(spark, trips):
    zones = synthetic_zones(spark)
    rows = {r.day: r for r in daily.top_destinations_wide(trips, zones).collect()}
    d = rows["2021-12-31"]
    assert (d.DO1, d.DO2, d.DO3, d.DO4, d.DO5) == ("B3,Zone 10,Outer", "B6,Zone 20,Outer", "B2,Zone 30,Outer", None, None)
    assert d.avg_pax_DO1 == pytest.approx(2.0) and d.avg_fare_DO1 == pytest.approx(21.0)
    assert d.stddev_fare_DO1 == pytest.approx(13.0)
    u = rows["2022-01-15"]
    assert u.DO1 is None and u.avg_fare_DO1 == 0.0


def test_report_lines_format(spark, trips):
    zones = synthetic_zones(spark)
    lines = daily.report_lines(daily.top_destinations_sql(spark, trips, zones)).collect()
    first = lines[0].line
    assert first.startswith("2021-12-31;B3,Zone 10,Outer;B6,Zone 20,Outer;B2,Zone 30,Outer;;;2.000000;")
    assert ";13.000000;0.000000;0.000000;;" in first


def test_long_form_counts_never_rise(spark, trips):
    zones = synthetic_zones(spark)
    long = daily.top_destinations_long(trips, zones).orderBy("day", "rank").collect()
    for a, b in zip(long, long[1:]):
        if a.day == b.day:
            assert a.trips >= b.trips and a.rank + 1 == b.rank


def test_zone_labels_keep_null_parts_empty(spark):
    zones = spark.createDataFrame([(265, "Unknown", None, None), (7, " Spaced  Name ", "Café\tX", "Core")],
                                  "zone_id bigint, borough string, zone string, service_zone string")
    from meterflow.operators.joins import zone_labels

    labels = {r.zone_id: r.label for r in zone_labels(zones).collect()}
    assert labels[265] == "Unknown,,"
    assert labels[7] == " Spaced  Name ,Café\tX,Core"


def test_month_name_and_buckets(spark):
    from meterflow.functions.time import month_name

    rows = spark.range(0, 14).select(month_name(F.col("id")).alias("m")).collect()
    assert rows[0].m is None and rows[1].m == "January" and rows[12].m == "December" and rows[13].m is None
