"""How many taxis the trips need, where, and how many rides could be shared.

Repeated deliveries of a trip count once, so each query first drops clean rows
that are equal in all ten columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import day_bucket
from meterflow.operators.sets import distinct_rows
from meterflow.operators.timeline import close_chains, running_extremes
from meterflow.plans import inputs


def daily_parts(trips: DataFrame) -> DataFrame:
    """``(day, begin, end)`` of each trip on each calendar day it is under way; trips that take no time have none."""
    last = day_bucket(F.col("dropoff_ts") - F.expr("INTERVAL 0.000001 SECOND"))
    days = trips.where("dropoff_ts > pickup_ts").select(
        "pickup_ts", "dropoff_ts", F.explode(F.sequence(day_bucket("pickup_ts"), last)).alias("day"))
    return days.select("day", F.greatest("pickup_ts", F.col("day").cast("timestamp_ntz")).alias("begin"),
                       F.least("dropoff_ts", F.date_add("day", 1).cast("timestamp_ntz")).alias("end"))


def occupied_taxis(trips: DataFrame) -> DataFrame:
    """Per calendar day: the most trips under way at once, the first such moment and the hours under way."""
    seconds = (F.col("end") - F.col("begin")).cast("interval second").cast("decimal(18,6)")
    changes = daily_parts(trips).select("day", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), seconds.alias("seconds")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("decimal(18,6)").alias("seconds")))))
    return running_extremes(changes, ["day"], "at", "change", ["seconds"]).select(
        "day", F.col("highest").alias("peak_trips"), F.col("highest_at").alias("peak_at"),
        (F.col("seconds").cast("double") / 3600).alias("occupied_hours"))


def fleet_in_use_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: most taxis occupied at once, when that was first, and the occupied hours."""
    return occupied_taxis(distinct_rows(inputs.clean_trips(spark, tables_dir)))


def taxis_needed(trips: DataFrame) -> DataFrame:
    """Per day and zone: pickups, drop-offs and the free taxis needed at midnight so that no pickup waits.

    A drop-off leaves its taxi free for a pickup in the zone at the same moment.
    """
    changes = trips.where("dropoff_ts > pickup_ts").select(F.inline(F.array(
        F.struct(F.col("pu_location_id").alias("zone_id"), F.col("pickup_ts").alias("at"), F.lit(-1).alias("change"),
                 F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("do_location_id").alias("zone_id"), F.col("dropoff_ts").alias("at"), F.lit(1).alias("change"),
                 F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")))))
    levels = running_extremes(changes.withColumn("day", day_bucket("at")), ["day", "zone_id"], "at", "change", ["pickups", "dropoffs"])
    return levels.select("day", "zone_id", "pickups", "dropoffs", F.greatest(F.lit(0), -F.col("lowest")).alias("taxis_needed"))


def zone_taxi_needs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and zone: pickups, drop-offs and the free taxis that must stand there at midnight."""
    return taxis_needed(distinct_rows(inputs.clean_trips(spark, tables_dir)))


def saved_rides(trips: DataFrame, max_wait_s: int = 300) -> DataFrame:
    """Per pair of zones: trips, and the most pairs of trips that start at most ``max_wait_s`` seconds apart.

    In a chain of trips that each start soon after the one before, neighbours can
    share two by two, and no trip can share across chains; so a chain of n trips
    saves n // 2 rides.
    """
    pair = ["pu_location_id", "do_location_id"]
    return close_chains(trips, pair, "pickup_ts", max_wait_s).groupBy(*pair).agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("saved_rides"))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup and drop-off zone: trips and the rides saved if two that start within five minutes shared a taxi."""
    return saved_rides(distinct_rows(inputs.clean_trips(spark, tables_dir)))
