"""Zone and time profiles of the clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.time import (
    duration_seconds,
    hour_key,
    hour_label,
    hour_of_day,
    month_key,
    month_label,
    weekday,
)
from meterflow.operators.joins import broadcast_if_small, lookup_zone
from meterflow.operators.ranking import sort_report, top_k_per_group
from meterflow.plans import inputs
from meterflow.schema import PERIOD_MONTHS


def heatmap(trips: DataFrame) -> DataFrame:
    """One row per pickup zone with its trips in each hour of the day, by conditional counts in one pass."""
    h = hour_of_day("pickup_ts")
    rows = trips.select("pu_location_id", h.alias("_h"))
    cols = [F.count_if(F.col("_h") == i).alias(f"h{i:02d}") for i in range(24)]
    return rows.groupBy("pu_location_id").agg(*cols, F.count(F.lit(1)).alias("total")).transform(sort_report, "pu_location_id")


def zone_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: trips in each hour of the day over the whole period, as one wide row."""
    return heatmap(inputs.clean_trips(spark, tables_dir))


def speed_profile(trips: DataFrame, min_s: int = 60, max_s: int = 14_400, max_miles: float = 100.0) -> DataFrame:
    d = duration_seconds("pickup_ts", "dropoff_ts")
    rows = trips.select(month_key("dropoff_ts").alias("month_id"), hour_of_day("pickup_ts").alias("hour_of_day"),
                        "trip_distance", d.alias("d"))
    ok = rows.where(F.col("d").between(min_s, max_s) & (F.col("trip_distance") > 0)
                    & (F.col("trip_distance") <= max_miles))
    return ok.groupBy("month_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_distance") / F.sum("d") * 3600).alias("mph"),
    ).withColumn("month_id", month_label("month_id")).transform(sort_report, "month_id", "hour_of_day")


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and pickup hour of day: mean speed of plausible trips, as a ratio of sums."""
    keep = ["pickup_ts", "dropoff_ts", "trip_distance"]
    return speed_profile(inputs.clean_trips(spark, tables_dir, keep=keep))


def _month_index(key) -> F.Column:
    """Months since year 0 from a ``month_key``, so that consecutive months differ by one."""
    return (key / 100).cast("int") * 12 + key % 100


def monthly_growth(trips: DataFrame, first_month: str = PERIOD_MONTHS[0]) -> DataFrame:
    counts = trips.groupBy("pu_location_id", month_key("dropoff_ts").alias("_m")).agg(
        F.count(F.lit(1)).alias("trips"))
    prev = counts.select("pu_location_id", (_month_index(F.col("_m")) + 1).alias("_idx"),
                         F.col("trips").alias("_prev"))
    joined = counts.withColumn("_idx", _month_index(F.col("_m"))).join(prev, ["pu_location_id", "_idx"], "left")
    first_key = int(first_month[:4]) * 100 + int(first_month[5:7])
    prev_trips = F.when(F.col("_m") > F.lit(first_key), F.coalesce(F.col("_prev"), F.lit(0)))
    return joined.select(
        "pu_location_id", month_label("_m").alias("month_id"), "trips", prev_trips.cast("bigint").alias("prev_trips"),
    ).withColumn(
        "growth", F.try_divide(F.col("trips") - F.col("prev_trips"), F.col("prev_trips"))
    ).withColumn("growth", F.when(F.col("prev_trips") != 0, F.col("growth"))).transform(sort_report, "pu_location_id", "month_id")


def zone_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone and drop-off month: trips and the change from the previous month."""
    return monthly_growth(inputs.clean_trips(spark, tables_dir))


def idle_zones(trips: DataFrame, zones: DataFrame, months: list[str] = PERIOD_MONTHS) -> DataFrame:
    """Zone-table ids without a pickup in each month; the month list is generated per zone, not joined."""
    keys = [int(m[:4]) * 100 + int(m[5:7]) for m in months]
    grid = zones.select(F.explode(F.array(*[F.lit(k) for k in keys])).alias("_m"), "zone_id")
    seen = trips.select(month_key("dropoff_ts").alias("_m"), F.col("pu_location_id").alias("zone_id")).distinct()
    idle = grid.join(seen, ["_m", "zone_id"], "left_anti")
    return idle.select(month_label("_m").alias("month_id"), "zone_id").transform(sort_report, "month_id", "zone_id")


def idle_zones_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: zones of the zone table with no clean pickup."""
    return idle_zones(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    counts = trips.groupBy(month_key("dropoff_ts").alias("month_id"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")).withColumn("month_id", month_label("month_id"))
    counts = counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month_id")))
    ranked = top_k_per_group(counts, ["month_id"], [F.col("trips").desc(), F.col("pu_location_id").asc()], k)
    return lookup_zone(ranked, "pu_location_id", zones).select(
        "month_id", "rank", "pu_location_id", "label", "trips", "share").transform(sort_report, "month_id", "rank")


def top_pickup_zones_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: the ten pickup zones with most trips, with label and share."""
    return top_pickup_zones(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def week_profile(trips: DataFrame) -> DataFrame:
    rows = trips.select(weekday("pickup_ts").alias("weekday"), hour_of_day("pickup_ts").alias("hour_of_day"),
                        hour_key("pickup_ts").alias("_hour"), "tip_amount")
    return rows.groupBy("weekday", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("_hour").alias("hours_seen"),
        F.avg("tip_amount").alias("avg_tip"),
    ).select("weekday", "hour_of_day", "trips", "hours_seen",
             (F.col("trips") / F.col("hours_seen")).alias("avg_trips_per_hour"), "avg_tip"
             ).transform(sort_report, "weekday", "hour_of_day")


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical week: per weekday and hour of day, trips per calendar hour and mean tip."""
    return week_profile(inputs.clean_trips(spark, tables_dir))


def pair_flows(trips: DataFrame) -> DataFrame:
    return trips.groupBy(month_key("dropoff_ts").alias("month_id"), "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance")).withColumn("month_id", month_label("month_id"))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and (pickup, drop-off) zone pair: trips, mean fare and mean distance."""
    keep = ["dropoff_ts", "pu_location_id", "do_location_id", "fare_amount", "trip_distance"]
    return pair_flows(inputs.clean_trips(spark, tables_dir, keep=keep))


def borough_pairs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    boroughs = broadcast_if_small(zones.select("zone_id", "borough"))
    pu = boroughs.select(F.col("zone_id").alias("_pz"), F.col("borough").alias("pu_borough"))
    do = boroughs.select(F.col("zone_id").alias("_dz"), F.col("borough").alias("do_borough"))
    rows = (trips.join(pu, F.col("pu_location_id") == F.col("_pz"), "left")
            .join(do, F.col("do_location_id") == F.col("_dz"), "left"))
    return rows.groupBy(month_key("dropoff_ts").alias("month_id"), "pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")).withColumn(
        "month_id", month_label("month_id"))


def borough_pair_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and borough pair: trips and revenue."""
    return borough_pairs(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def fare_per_mile(trips: DataFrame) -> DataFrame:
    ok = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return ok.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    ).transform(sort_report, "pu_location_id")


def fare_per_mile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: fare per mile as a ratio of sums over trips with distance and fare."""
    keep = ["pu_location_id", "fare_amount", "trip_distance"]
    return fare_per_mile(inputs.clean_trips(spark, tables_dir, keep=keep))


def vendor_summary(trips: DataFrame) -> DataFrame:
    stored = F.upper(F.trim(F.col("store_and_fwd_flag"))) == "Y"
    return trips.groupBy("vendor_id", month_key("dropoff_ts").alias("month_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        (F.count_if(stored) / F.count(F.lit(1))).alias("stored_share"),
    ).withColumn("month_id", month_label("month_id")).transform(sort_report, "vendor_id", "month_id")


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and drop-off month: trips, revenue, mean distance, share stored before upload."""
    keep = ["vendor_id", "dropoff_ts", "total_amount", "trip_distance", "store_and_fwd_flag"]
    return vendor_summary(inputs.clean_trips(spark, tables_dir, keep=keep))


def peak_hours(trips: DataFrame, k: int = 10) -> DataFrame:
    counts = trips.groupBy(month_key("dropoff_ts").alias("month_id"), hour_key("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    # Keys order like their labels, so the ranking runs on the integer keys.
    ranked = top_k_per_group(counts, ["month_id"], [F.col("trips").desc(), F.col("hour").asc()], k)
    return ranked.select(month_label("month_id").alias("month_id"), "rank", hour_label("hour").alias("hour"),
                         "trips").transform(sort_report, "month_id", "rank")


def peak_hours_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: the ten calendar pickup hours with the most trips."""
    return peak_hours(inputs.clean_trips(spark, tables_dir))
