"""Approximate answers with stated error bounds, for quick looks at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import day_bucket, duration_seconds, month_key, month_label
from meterflow.operators.ranking import sort_report
from meterflow.plans import inputs


def approx_distinct_by_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct pickup zones and zone pairs per drop-off day."""
    return trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(
        F.approx_count_distinct("pu_location_id", rsd).alias("est_pickup_zones"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd).alias("est_pairs"),
    ).transform(sort_report, "day")


def approx_daily_distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: estimated distinct pickup zones and zone pairs (1% relative standard error)."""
    return approx_distinct_by_day(inputs.clean_trips(spark, tables_dir))


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna fare quantiles per drop-off month; rank error at most n / accuracy."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    out = trips.groupBy(month_key("dropoff_ts").alias("_m")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(month_label("_m").alias("month_id"), "trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"),
                      F.col("_q")[2].alias("fare_p99")).transform(sort_report, "month_id")


def approx_fare_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: approximate median, 90th and 99th percentile of the fare."""
    return approx_fare_quantiles(inputs.clean_trips(spark, tables_dir))


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    d = duration_seconds("pickup_ts", "dropoff_ts")
    out = trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx(d, [0.5, 0.9], accuracy).alias("_q"))
    return out.select("day", "trips", F.col("_q")[0].alias("median_s"), F.col("_q")[1].alias("p90_s")).transform(sort_report, "day")


def approx_duration_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: approximate median and 90th percentile of the trip duration."""
    return approx_duration_quantiles(inputs.clean_trips(spark, tables_dir))


def heavy_destinations(trips: DataFrame, phi: float = 0.015, tracked: int = 1_000) -> DataFrame:
    """Per drop-off day, destinations estimated above ``phi * n`` by a frequent-items sketch of fixed size.

    The sketch tracks up to ``tracked`` zones, more than the city has, so every
    zone above 2% of the day is reported, and none at or below 1%.
    """
    days = trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", F.col("do_location_id"), F.lit(100), F.lit(tracked)).alias("top"))
    found = days.select("day", "n", F.explode("top").alias("top"))
    return found.where(F.col("top.count") > F.col("n") * F.lit(phi)).select(
        "day", F.col("top.item").alias("do_location_id"), F.col("top.count").alias("est_trips")).transform(
        sort_report, "day", F.col("est_trips").desc(), "do_location_id")


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: heavy-hitter destinations with bounded-memory count estimates."""
    return heavy_destinations(inputs.clean_trips(spark, tables_dir))
