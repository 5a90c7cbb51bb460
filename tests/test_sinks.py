"""Round trips through every sink and reader, and the ingest job's rerun guarantee."""

import json
import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import daily, dashboard, hourly, monthly
from meterflow.sources.ingest import ingest_trips, read_clean_table
from meterflow.sources.reports import scan_report_csv
from meterflow.sources.scan import SchemaMismatch, read_raw_trips
from meterflow.sources.sinks import sink_csv, sink_documents, sink_report_csv, sink_text, tuple_text
from tests.builders import HAND_CASE, raw_rows, synthetic_zones, write_tables


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                out += f.read().splitlines()
    return out


def test_monthly_outputs_round_trip(spark, scratch, small):
    report = monthly.monthly_tip_ratio(spark, small)
    monthly.write_monthly_tip_ratio(report, f"{scratch}/text", f"{scratch}/report", f"{scratch}/docs")
    lines = _lines(f"{scratch}/text")
    assert len(lines) == 3 and lines[0].startswith("(2021-12,(") and lines[0].endswith("))")
    assert _lines(f"{scratch}/report")[0] == "YYYY-MM;tip percentage;trips number"
    back = scan_report_csv(spark, f"{scratch}/report", dashboard.MONTHLY_REPORT_SCHEMA).collect()
    expected = report.collect()
    assert [(r.period, r.trips) for r in back] == [(r.month_id, r.trips_number) for r in expected]
    assert [r.tip_ratio for r in back] == pytest.approx([r.tip_percentage for r in expected])
    docs = [json.loads(x) for x in _lines(f"{scratch}/docs")]
    assert sorted(d["month_id"] for d in docs) == ["2021-12", "2022-01", "2022-02"]


def test_sql_monthly_csv_and_six_decimals(spark, scratch, small):
    report = monthly.monthly_tip_ratio_sql(spark, small)
    monthly.write_monthly_tip_ratio_sql(report, f"{scratch}/csv", f"{scratch}/report", f"{scratch}/docs")
    assert _lines(f"{scratch}/csv")[0] == "date,tips_percentage,trips_number"
    body = _lines(f"{scratch}/report")[1].split(";")
    assert len(body[1].split(".")[1]) == 6
    docs = [json.loads(x) for x in _lines(f"{scratch}/docs")]
    assert all(isinstance(d["tips_percentage"], float) for d in docs)


def test_report_reader_accepts_trailing_separator_and_spaces(spark, scratch):
    os.makedirs(f"{scratch}/r")
    with open(f"{scratch}/r/part-0.csv", "w") as f:
        f.write("YYYY-MM;tip_percentage;trips_number;\n2021-12; 0.159734; 2361627;\n2022-01;0.156247;1874779;\n")
    rows = scan_report_csv(spark, f"{scratch}/r", dashboard.MONTHLY_REPORT_SCHEMA).collect()
    assert [(r.period, r.tip_ratio, r.trips) for r in rows] == [("2021-12", 0.159734, 2361627),
                                                                  ("2022-01", 0.156247, 1874779)]


def test_hourly_report_has_269_fields(spark, scratch, small):
    wide = hourly.hourly_zone_profile(spark, small)
    hourly.write_hourly_zone_profile(wide, f"{scratch}/t", f"{scratch}/r", f"{scratch}/d")
    lines = _lines(f"{scratch}/r")
    assert lines[0].split(";")[:2] == ["YYYY-MM-DD HH", "perc_PU1"] and len(lines[0].split(";")) == 269
    assert len(lines[1].split(";")) == 269 and lines[1][10] == " "
    back = scan_report_csv(spark, f"{scratch}/r", dashboard.HOURLY_REPORT_SCHEMA)
    total = back.select(sum(F.col(f"perc_PU{z}") for z in range(1, 266)).alias("s")).collect()
    assert all(r.s == pytest.approx(1.0, abs=0.02) for r in total)


def test_hourly_sql_outputs(spark, scratch, small):
    report = hourly.hourly_zone_profile_sql(spark, small)
    hourly.write_hourly_zone_profile_sql(report, f"{scratch}/c", f"{scratch}/r", f"{scratch}/d")
    assert _lines(f"{scratch}/c")[0] == "timestamp,avg_tip,stddev_tip,most_popular_payment,trips_distribution"
    docs = [json.loads(x) for x in _lines(f"{scratch}/d")]
    assert len(docs) == report.count() and all(len(d) == 269 for d in docs)


def test_daily_outputs(spark, scratch, small):
    wide = daily.daily_top_destinations(spark, small)
    daily.write_daily_top_destinations(wide, f"{scratch}/t", f"{scratch}/r", f"{scratch}/d")
    header = _lines(f"{scratch}/r")[0].split(";")
    assert header[0] == "YYYY-MM-DD" and header[1] == "DO1" and header[6] == "avg pax DO1" and len(header) == 21
    sql = daily.daily_top_destinations_sql(spark, small)
    daily.write_daily_top_destinations_sql(sql, f"{scratch}/c2", f"{scratch}/r2", f"{scratch}/d2")
    assert _lines(f"{scratch}/r2")[0].split(";")[1] == "D01"


def test_report_lines_file_has_header_first(spark, scratch, small):
    lines = daily.daily_report_lines(spark, small)
    daily.write_report_lines(lines, f"{scratch}/lines")
    text = _lines(f"{scratch}/lines")
    assert text[0].startswith("YYYY-MM-DD;D01;") and text[0].endswith("avg_stddev_D05")
    assert text[1:] == [r.line for r in lines.collect()]


def test_dashboard_series_reads_back(spark, scratch, small):
    series = dashboard.dashboard_series(spark, small, out=f"{scratch}/dash")
    panels = {r.panel: r.n for r in series.groupBy("panel").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert panels["tip_ratio"] == panels["trips"] == 3
    assert panels["destination"] == panels["avg_pax"] == panels["avg_fare"]
    assert series.where("panel = 'destination' AND value IS NOT NULL").count() == 0


def test_generic_sinks(spark, scratch):
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    sink_csv(df, f"{scratch}/csv")
    sink_report_csv(df, f"{scratch}/rep", ["key", "value"], decimals=6)
    sink_text(df, f"{scratch}/txt", tuple_text(F.col("k"), F.col("v")))
    sink_documents(df, f"{scratch}/docs")
    assert _lines(f"{scratch}/rep") == ["key;value", "a;1.500000", "b;"]
    assert sorted(_lines(f"{scratch}/txt")) == ["(a,(1.5))", "(b,(null))"]
    assert spark.read.json(f"{scratch}/docs").count() == 2
    assert sorted(_lines(f"{scratch}/docs")) == ['{"k":"a","v":1.5}', '{"k":"b","v":null}']


def test_ingest_job_writes_partitioned_table_and_reruns_cleanly(spark, scratch):
    raw = raw_rows(spark, HAND_CASE + HAND_CASE[:2])
    tables = write_tables(spark, f"{scratch}/tables", raw, synthetic_zones(spark))
    for _ in range(2):
        ingest_trips(spark, [f"{tables}/trip_records.parquet"], f"{scratch}/clean", quarantine=f"{scratch}/q")
    clean = read_clean_table(spark, f"{scratch}/clean")
    assert clean.count() == 8
    parts = sorted(n for n in os.listdir(f"{scratch}/clean") if n.startswith("dropoff_month="))
    assert parts == ["dropoff_month=2021-12", "dropoff_month=2022-01", "dropoff_month=2022-02"]
    assert spark.read.parquet(f"{scratch}/q").count() == 2
    assert read_clean_table(spark, f"{scratch}/clean", months=["2021-12"]).count() == 6


def test_ingest_rejects_missing_or_mistyped_columns(spark, scratch):
    good = raw_rows(spark, HAND_CASE[:1])
    good.drop("airport_fee").write.parquet(f"{scratch}/missing")
    good.withColumn("fare_amount", F.lit("x")).write.parquet(f"{scratch}/mistyped")
    with pytest.raises(SchemaMismatch, match="missing column airport_fee"):
        read_raw_trips(spark, f"{scratch}/missing")
    with pytest.raises(SchemaMismatch, match="fare_amount is string"):
        read_raw_trips(spark, f"{scratch}/mistyped")


def test_zoned_timestamps_are_conformed_to_utc_wall_clock(spark, scratch):
    good = raw_rows(spark, HAND_CASE[:1])
    # In the New York session of the tests this is the instant 2021-12-31 23:05 New York time.
    zoned = good.withColumn("pickup_ts", F.col("pickup_ts").cast("timestamp"))
    zoned.write.parquet(f"{scratch}/zoned")
    back = read_raw_trips(spark, f"{scratch}/zoned").first()
    # 23:05 New York wall-clock time is 04:05 UTC the next day.
    assert back.pickup_ts.strftime("%Y-%m-%d %H:%M:%S") == "2022-01-01 04:05:00"


def test_sinks_can_refuse_to_replace(spark, scratch):
    df = spark.createDataFrame([("a", 1.0)], "k string, v double")
    sink_csv(df, f"{scratch}/once")
    with pytest.raises(Exception, match="already exists"):
        sink_csv(df, f"{scratch}/once", mode="errorifexists")


def test_report_lines_file_is_one_file(spark, scratch, small):
    daily.write_report_lines(daily.daily_report_lines(spark, small), f"{scratch}/one")
    assert len([n for n in os.listdir(f"{scratch}/one") if n.startswith("part-")]) == 1


def test_ingest_can_write_a_fixed_number_of_files_per_month(spark, scratch):
    raw = raw_rows(spark, HAND_CASE * 3)
    tables = write_tables(spark, f"{scratch}/tables", raw, synthetic_zones(spark))
    ingest_trips(spark, [f"{tables}/trip_records.parquet"], f"{scratch}/clean", files_per_month=2)
    assert read_clean_table(spark, f"{scratch}/clean").count() == 18
    for month in os.listdir(f"{scratch}/clean"):
        if month.startswith("dropoff_month="):
            parts = [n for n in os.listdir(f"{scratch}/clean/{month}") if n.startswith("part-")]
            assert 1 <= len(parts) <= 2


def test_recommended_conf_is_accepted(spark):
    from meterflow.session import recommended_conf

    conf = recommended_conf(64)
    assert conf["spark.sql.shuffle.partitions"] == "64" and conf["spark.sql.adaptive.enabled"] == "true"


def test_report_writers_keep_label_text(spark, scratch):
    # Made-up labels with the padding and tab that zone names can carry.
    df = spark.createDataFrame([(" Lead,Zone  X,Core ", 1.5), ("Tab\tName,,", None)], "label string, v double")
    sink_report_csv(df, f"{scratch}/r", ["label", "v"])
    sink_csv(df, f"{scratch}/c")
    assert _lines(f"{scratch}/r")[1:] == [" Lead,Zone  X,Core ;1.5", "Tab\tName,,;"]
    assert _lines(f"{scratch}/c")[1] == '" Lead,Zone  X,Core ",1.5'
