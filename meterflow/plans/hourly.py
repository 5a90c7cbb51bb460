"""Hourly reports, keyed by the calendar hour of pickup.

The full hourly profile needs three groupings of the same rows - per hour, per
(hour, zone) and per (hour, payment).  The trips are aggregated once, per hour,
zone and payment code, and all three groupings are combined from those cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.text import decode_pairs, format_fixed
from meterflow.functions.time import hour_key, hour_label
from meterflow.operators.aggregates import group_mode
from meterflow.operators.ranking import sort_by_period, sort_report
from meterflow.plans import inputs
from meterflow.schema import ZONE_DOMAIN
from meterflow.sources.sinks import report_frame, sink_csv, sink_documents, sink_report_csv, sink_text, tuple_text
from meterflow.sources.views import sql_over_views


def hourly_cells(trips: DataFrame) -> DataFrame:
    """Trips, filled tips, tip mean and tip variance per hour (:func:`hour_key`), zone and payment code."""
    return trips.groupBy(hour_key("pickup_ts").alias("hour"), "pu_location_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("tip_amount").alias("tips"),
        F.coalesce(F.avg("tip_amount"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("tip_amount"), F.lit(0.0)).alias("var"),
    )


def hourly_summary(cells: DataFrame, label_pattern: str = "yyyy-MM-dd-HH") -> DataFrame:
    """One row per pickup hour, from :func:`hourly_cells`: trips, tip mean and deviation, zone counts and payment counts.

    ``zones`` is ``array<struct<pu_location_id, n>>`` in id order and ``payments``
    ``array<struct<n, payment_type>>``; both are bounded by the number of zone ids
    and payment codes, not by the number of trips.  The hour's deviation combines
    the spread within its cells and the spread of their means.
    """
    per_zone = cells.groupBy("hour", "pu_location_id").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("payment_type", "n", "tips", "mean", "var")).alias("cells"))
    per_hour = per_zone.groupBy("hour").agg(
        F.sum("n").alias("trips"),
        F.array_sort(F.collect_list(F.struct("pu_location_id", "n"))).alias("zones"),
        F.flatten(F.collect_list("cells")).alias("cells"),
    )

    def total(cells: Column, value: Callable[[Column], Column], zero: Column) -> Column:
        return F.aggregate(cells, zero, lambda done, c: done + value(c))

    cells, none, zero = F.col("cells"), F.lit(0).cast("long"), F.lit(0.0)
    tips = F.nullif(total(cells, lambda c: c["tips"], none), F.lit(0))
    mean = total(cells, lambda c: c["tips"] * c["mean"], zero) / tips
    spread = total(cells, lambda c: c["tips"] * (c["var"] + F.pow(c["mean"] - F.col("avg_tip"), 2)), zero)
    payments = F.transform(
        F.array_distinct("cells.payment_type"),
        lambda code: F.struct(total(F.filter(cells, lambda c: c["payment_type"].eqNullSafe(code)), lambda c: c["n"], none).alias("n"),
                              code.alias("payment_type")),
    )
    return per_hour.withColumn("avg_tip", mean).select(
        hour_label("hour", label_pattern).alias("hour"), "trips", "avg_tip", F.sqrt(spread / tips).alias("stddev_tip"),
        "zones", payments.alias("payments"))


def _top_payment(payments: Column) -> Column:
    """Lowest code among the codes with the highest count."""
    best_n = F.array_max(F.transform(payments, lambda p: p["n"]))
    tied = F.filter(payments, lambda p: p["n"] == best_n)
    return F.array_min(F.transform(tied, lambda p: p["payment_type"]))


def hourly_profile(cells: DataFrame, domain: list[int] = ZONE_DOMAIN) -> DataFrame:
    """The wide hourly report from :func:`hourly_cells`: hour, one share column per zone of ``domain``, tip mean and deviation, top payment.

    Shares of zones outside the domain count in the hour's total but get no column.
    The columns are map lookups in one projection, built last.
    """
    summary = hourly_summary(cells)
    shares = F.map_from_entries(
        F.transform("zones", lambda z: F.struct(z["pu_location_id"], z["n"] / F.col("trips")))
    )
    staged = summary.select("hour", shares.alias("_m"), "avg_tip", "stddev_tip",
                            _top_payment(F.col("payments")).alias("pref_payment"))
    # One selectExpr call plans all the share columns at once.
    cols = [f"coalesce(_m[{z}], 0D) AS perc_PU{z}" for z in domain]
    return sort_by_period(staged.selectExpr("hour", *cols, "avg_tip", "stddev_tip", "pref_payment"), "hour")


def hourly_zone_profile_wide(trips: DataFrame, domain: list[int] = ZONE_DOMAIN) -> DataFrame:
    """The wide hourly report of the trips (see :func:`hourly_profile`)."""
    return hourly_profile(hourly_cells(trips), domain)


def hourly_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: 265 zone shares, tip mean and population deviation, most used payment code."""
    return hourly_zone_profile_wide(inputs.clean_trips(spark, tables_dir))


HOURLY_HEADERS = ["YYYY-MM-DD HH", *[f"perc_PU{z}" for z in ZONE_DOMAIN], "avg_tip", "stddev_tip", "pref_payment"]


def hourly_report_frame(wide: DataFrame) -> DataFrame:
    """The wide report as written: ``yyyy-MM-dd HH`` periods, shares unrounded, tips to six decimals."""
    period = F.concat(F.substring("hour", 1, 10), F.lit(" "), F.substring("hour", 12, 2))
    out = wide.withColumn("hour", period).withColumn("avg_tip", format_fixed("avg_tip")).withColumn(
        "stddev_tip", format_fixed("stddev_tip"))
    return report_frame(out, HOURLY_HEADERS)


def write_hourly_zone_profile(wide: DataFrame, text_path: str, report_path: str, documents_path: str) -> None:
    """Tuple lines, the semicolon report with display headers, and one document per hour."""
    shares = F.array_join(F.array(*[F.col(f"perc_PU{z}").cast("string") for z in ZONE_DOMAIN]), ", ")
    sink_text(wide, text_path, tuple_text(F.col("hour"), F.concat(F.lit("["), shares, F.lit("]")),
                                          F.col("avg_tip"), F.col("stddev_tip"), F.col("pref_payment")))
    sink_report_csv(hourly_report_frame(wide), report_path)
    sink_documents(wide, documents_path)


def zone_shares_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour and zone: trips, the hour's trips and the share."""
    counts = trips.groupBy(hour_key("pickup_ts").alias("_h"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")).select(hour_label("_h").alias("hour"), "pu_location_id", "trips")
    w = Window.partitionBy("hour")
    return (counts.withColumn("hour_trips", F.sum("trips").over(w))
            .withColumn("share", F.col("trips") / F.col("hour_trips"))
            .transform(sort_report, "hour", "pu_location_id"))


def hourly_zone_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_shares_by_hour(inputs.clean_trips(spark, tables_dir))


def encoded_shares(zones: Column, trips: Column, decimals: int = 6) -> Column:
    """``id:share`` texts, share with fixed decimals, for an ``array<struct<pu_location_id, n>>``."""
    return F.transform(
        zones,
        lambda z: F.concat(z["pu_location_id"].cast("string"), F.lit(":"),
                           F.format_string(f"%.{decimals}f", z["n"] / trips)),
    )


def share_maps_by_hour(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy(hour_key("pickup_ts").alias("hour"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_hour = counts.groupBy("hour").agg(
        F.array_sort(F.collect_list(F.struct("pu_location_id", "n"))).alias("zones"),
        F.sum("n").alias("trips"),
    )
    return per_hour.select(hour_label("hour").alias("hour"),
                           decode_pairs(encoded_shares(F.col("zones"), F.col("trips"))).alias("shares")).transform(sort_report, "hour")


def hourly_zone_share_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: zone id to share, as read back from the ``id:share`` text form."""
    return share_maps_by_hour(inputs.clean_trips(spark, tables_dir))


def tip_stats_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(hour_key("pickup_ts").alias("_h")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_amount").alias("avg_tip"),
        F.stddev_pop("tip_amount").alias("stddev_tip"),
    ).select(hour_label("_h").alias("hour"), "trips", "avg_tip", "stddev_tip").transform(sort_report, "hour")


def hourly_tip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: trips, mean tip and population deviation of the tip."""
    return tip_stats_by_hour(inputs.clean_trips(spark, tables_dir))


def top_payment_by_hour(trips: DataFrame) -> DataFrame:
    hours = trips.select(hour_key("pickup_ts").alias("hour"), "payment_type")
    mode = group_mode(hours, ["hour"], "payment_type", count_as="payment_trips")
    return mode.withColumn("hour", hour_label("hour")).transform(sort_report, "hour")


def hourly_top_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: the most frequent payment code (lowest on ties), its count and a tie flag."""
    return top_payment_by_hour(inputs.clean_trips(spark, tables_dir))


# The hourly profile in Spark SQL: the trips of the view ``trips`` are counted once per hour, zone
# and payment code, and the report is made from those cells: one row per payment code tied for most
# used, zone shares as sorted ``id:share`` texts.
HOURLY_CELLS_SPARK_SQL = """
SELECT floor(CAST(pickup_ts - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT) / 3600) AS hour, pu_location_id, payment_type,
       count(*) AS n, count(tip_amount) AS tips, coalesce(avg(tip_amount), 0D) AS mean, coalesce(var_pop(tip_amount), 0D) AS var
FROM {trips}
GROUP BY 1, 2, 3
"""
HOURLY_ZONE_PROFILE_SPARK_SQL = """
WITH means AS (
  SELECT *, sum(n) OVER (PARTITION BY hour) AS trips,
         sum(tips * mean) OVER (PARTITION BY hour) / nullif(sum(tips) OVER (PARTITION BY hour), 0) AS avg_tip
  FROM {cells}
),
zones AS (
  SELECT hour, pu_location_id, trips, avg_tip, sum(n) AS n, sum(tips) AS tips, sum(tips * (var + power(mean - avg_tip, 2))) AS spread,
         collect_list(struct(payment_type, n)) AS payments
  FROM means
  GROUP BY hour, pu_location_id, trips, avg_tip
),
hours AS (
  SELECT hour, avg_tip, sqrt(sum(spread) / nullif(sum(tips), 0)) AS stddev_tip,
         transform(array_sort(collect_list(struct(pu_location_id, n / trips AS share))),
                   z -> concat(CAST(z.pu_location_id AS STRING), ':', format_string('%.6f', z.share))) AS percs_array,
         flatten(collect_list(payments)) AS payments
  FROM zones
  GROUP BY hour, avg_tip
),
codes AS (
  SELECT *, transform(array_distinct(payments.payment_type), code -> struct(code, aggregate(
              filter(payments, p -> p.payment_type = code), 0L, (total, p) -> total + p.n) AS n)) AS used
  FROM hours
)
SELECT /*+ REPARTITION(1) */
       substring(CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS INT)) AS STRING), 1, 13)
         AS timestamp,
       avg_tip, stddev_tip, p.code AS most_popular_payment,
       CAST(percs_array AS STRING) AS trips_distribution, percs_array
FROM codes
LATERAL VIEW explode(filter(used, x -> x.n = array_max(used.n))) t AS p
SORT BY timestamp, most_popular_payment
"""


def hourly_profile_from_cells_sql(cells: DataFrame) -> DataFrame:
    """The SQL report from :func:`hourly_cells`."""
    return sql_over_views(cells.sparkSession, HOURLY_ZONE_PROFILE_SPARK_SQL, cells=cells)


def hourly_profile_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    return hourly_profile_from_cells_sql(sql_over_views(spark, HOURLY_CELLS_SPARK_SQL, trips=trips))


def hourly_zone_profile_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly profile in SQL: ``id:share`` texts, tip statistics, one row per tied top payment."""
    return hourly_profile_sql(spark, inputs.clean_trips(spark, tables_dir))


def hourly_sql_wide(report: DataFrame, domain: list[int] = ZONE_DOMAIN) -> DataFrame:
    """The SQL report expanded to one zero-filled share column per zone, each row on its own."""
    staged = report.select("timestamp", decode_pairs("percs_array").alias("_m"), "avg_tip", "stddev_tip",
                           "most_popular_payment")
    cols = [f"coalesce(_m[{z}], 0D) AS perc_PU{z}" for z in domain]
    return staged.selectExpr("timestamp", *cols, "avg_tip", "stddev_tip", "most_popular_payment")


def write_hourly_zone_profile_sql(report: DataFrame, csv_path: str, report_path: str, documents_path: str) -> None:
    """Comma CSV without the array, semicolon report with 265 share columns, zero-filled documents."""
    sink_csv(report.drop("percs_array"), csv_path)
    wide = hourly_sql_wide(report)
    sink_report_csv(wide.withColumn("avg_tip", format_fixed("avg_tip"))
                    .withColumn("stddev_tip", format_fixed("stddev_tip")), report_path, HOURLY_HEADERS)
    sink_documents(wide, documents_path)
