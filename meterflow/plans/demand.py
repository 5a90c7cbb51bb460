"""What a customer or a planner may expect: usual fares between zones, and days that broke with the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import day_bucket, duration_seconds, ntz_literal, weekday
from meterflow.operators.joins import broadcast_if_small
from meterflow.operators.sets import distinct_rows
from meterflow.plans import inputs
from meterflow.schema import PERIOD_END, PERIOD_START
from meterflow.session import stored
from meterflow.sources.views import register_zone_label_function, sql_over_views

UNKNOWN = "Unknown"


def daily_borough_pickups(trips: DataFrame, zones: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Pickups per borough on every calendar day of ``[start, end)``, days without trips included.

    Trips are counted per zone and day first; only those counts meet the zones and the calendar.
    """
    counts = trips.groupBy(day_bucket("pickup_ts").alias("day"), "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    boroughs = broadcast_if_small(zones.select(F.col("zone_id").alias("pu_location_id"), "borough"))
    located = counts.join(boroughs, "pu_location_id", "left").groupBy(F.coalesce("borough", F.lit(UNKNOWN)).alias("borough")).agg(
        F.collect_list(F.struct("day", "trips")).alias("counts"))
    last = ntz_literal(end) - F.expr("INTERVAL 1 DAY")
    calendar = F.explode(F.sequence(day_bucket(ntz_literal(start)), day_bucket(last))).alias("day")
    total = F.aggregate(F.filter("counts", lambda c: c["day"] == F.col("day")), F.lit(0).cast("long"), lambda n, c: n + c["trips"])
    return located.select("borough", "counts", calendar).select("day", "borough", total.alias("trips"))


def unusual_days(counts: DataFrame, spreads: float = 5.0) -> DataFrame:
    """Days whose count is more than ``spreads`` median deviations from the median of the same weekday.

    ``counts`` has day, borough and trips; a weekday whose counts have no spread names no day.
    """
    week = ["borough", "_weekday"]
    days = counts.withColumn("_weekday", weekday("day"))
    usual = days.join(days.groupBy(*week).agg(F.median("trips").alias("usual_trips")), week)
    distance = F.abs(F.col("trips") - F.col("usual_trips"))
    spread = usual.groupBy(*week).agg(F.median(distance).alias("spread"))
    return usual.join(spread, week).where((F.col("spread") > 0) & (distance > spreads * F.col("spread"))).select(
        "day", "borough", "trips", "usual_trips", "spread", (F.try_divide("trips", "usual_trips") - 1).alias("change"))


def unusual_demand_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a borough's pickups broke with its usual level for that weekday."""
    return unusual_days(daily_borough_pickups(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir)))


# Medians of fares and durations between zones, between boroughs and over all rides, in one pass; an
# aggregate keeps each distinct value once, with its count.
USUAL_RIDES_SPARK_SQL = """
SELECT pu_location_id, do_location_id, pu_borough, do_borough, grouping(pu_location_id) AS any_zone, grouping(pu_borough) AS any_borough,
       count(*) AS trips, percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount) AS fare,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s) AS duration_s
FROM {rides}
GROUP BY GROUPING SETS ((pu_location_id, do_location_id), (pu_borough, do_borough), ())
"""
# The labels come from the function zone_label, so that other SQL queries name zones alike.
TRIP_QUOTES_SPARK_SQL = """
WITH pairs AS (
  SELECT a.zone_id AS pu_location_id, b.zone_id AS do_location_id, a.label AS pickup, b.label AS dropoff, a.borough AS pu_borough,
         b.borough AS do_borough
  FROM (SELECT *, {label}(CAST(zone_id AS STRING)) AS label FROM {{zones}}) a
  CROSS JOIN (SELECT *, {label}(CAST(zone_id AS STRING)) AS label FROM {{zones}}) b
)
SELECT p.pu_location_id, p.do_location_id, pickup, dropoff,
       CASE WHEN z.trips IS NOT NULL THEN 'zones' WHEN b.trips IS NOT NULL THEN 'boroughs' ELSE 'city' END AS basis,
       coalesce(z.trips, b.trips, c.trips, 0) AS trips, coalesce(z.fare, b.fare, c.fare) AS fare,
       coalesce(z.duration_s, b.duration_s, c.duration_s) AS duration_s
FROM pairs p
LEFT JOIN (SELECT * FROM {{usual}} WHERE any_zone = 1 AND any_borough = 1) c ON true
LEFT JOIN (SELECT * FROM {{usual}} WHERE any_zone = 0 AND trips >= {least}) z
  ON p.pu_location_id = z.pu_location_id AND p.do_location_id = z.do_location_id
LEFT JOIN (SELECT * FROM {{usual}} WHERE any_borough = 0 AND trips >= {least}) b
  ON p.pu_borough = b.pu_borough AND p.do_borough = b.do_borough
"""


def usual_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median fare and median seconds per pair of zones, per pair of boroughs and in all."""
    rides = trips.where("fare_amount > 0 AND dropoff_ts > pickup_ts").select(
        "pu_location_id", "do_location_id", "fare_amount", duration_seconds("pickup_ts", "dropoff_ts").alias("duration_s"))
    for role in ("pu", "do"):
        boroughs = broadcast_if_small(zones.select(F.col("zone_id").alias(f"{role}_location_id"), F.col("borough").alias(f"{role}_borough")))
        rides = rides.join(boroughs, f"{role}_location_id", "left")
    return sql_over_views(trips.sparkSession, USUAL_RIDES_SPARK_SQL, rides=rides)


def quotes(trips: DataFrame, zones: DataFrame, least: int = 10) -> DataFrame:
    """The usual fare and travel time for every two zones, from the closest basis with ``least`` trips.

    Registers the SQL function ``zone_label(id)`` in the session.
    """
    spark = trips.sparkSession
    register_zone_label_function(spark, zones)
    sql = TRIP_QUOTES_SPARK_SQL.format(label="zone_label", least=int(least))
    return sql_over_views(spark, sql, zones=zones, usual=stored(usual_rides(trips, zones), "usual-rides"))


def trip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual fare and travel time between every two zones, also where few or no trips were made."""
    return quotes(distinct_rows(inputs.clean_trips(spark, tables_dir)), inputs.zones(spark, tables_dir))
