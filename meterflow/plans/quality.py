"""Ingest and data-quality queries: what the cleaning keeps, rejects and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import duration_seconds, hour_bucket, month_key, month_label, ntz_literal
from meterflow.operators.filters import first_rows_by_time
from meterflow.operators.joins import attach_group_stats, broadcast_if_small
from meterflow.operators.ranking import sort_report
from meterflow.operators.sets import distinct_rows, repeated_rows
from meterflow.plans import inputs
from meterflow.schema import CLEAN_COLUMNS, PERIOD_END, PERIOD_START, RAW_COLUMNS
from meterflow.session import work_dir
from meterflow.sources.ingest import ingest_trips as run_ingest
from meterflow.sources.ingest import quarantine_rows, read_clean_table, rejects_summary
from meterflow.sources.scan import trip_paths


def ingest_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run the ingest job and return the stored clean table.

    The table goes to ``out``, or to a new folder below the session's checkpoint
    folder, partitioned by drop-off month; the quarantine table is written beside it.
    """
    out = out or work_dir(spark, "clean-trips")
    run_ingest(spark, trip_paths(tables_dir), f"{out}/clean", quarantine=f"{out}/quarantine")
    return read_clean_table(spark, f"{out}/clean")


def ingest_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: rows read, rejected as incomplete, rejected as out of period, kept."""
    return rejects_summary(inputs.raw_trips(spark, tables_dir))


def quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the ingest rejects, with the first rule each fails."""
    return quarantine_rows(inputs.raw_trips(spark, tables_dir))


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month) where the two differ, with the months between them.

    Both months are compared as integer keys; only the aggregated rows get a
    pickup-month label.  A file label that is not ``yyyy-MM`` counts as differing.
    """
    file_key = (F.substring("file_month", 1, 4).try_cast("int") * 100
                + F.substring("file_month", 6, 2).try_cast("int"))
    rows = raw.select("file_month", file_key.alias("_fk"), month_key("pickup_ts").alias("_pk"))
    late = rows.where(F.col("_fk").isNull() | (F.col("_fk") != F.col("_pk")))
    counts = late.groupBy("file_month", "_pk").agg(F.count(F.lit(1)).alias("rows"))

    def index(label: str):
        return F.substring(label, 1, 4).try_cast("bigint") * 12 + F.substring(label, 6, 2).try_cast("bigint")

    labelled = counts.select("file_month", month_label("_pk").alias("pickup_month"), "rows")
    return labelled.withColumn("months_late", index("file_month") - index("pickup_month")).transform(
        sort_report, "file_month", "pickup_month")


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file and pickup month: rows delivered in another month's file."""
    return late_rows(inputs.raw_trips(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, identical in every column, with their number of copies."""
    return repeated_rows(inputs.raw_trips(spark, tables_dir), "copies")


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clean row once, all twenty raw columns kept."""
    return distinct_rows(inputs.clean_trips(spark, tables_dir, keep=RAW_COLUMNS))


def unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("zone_id")),
    ))
    counts = (trips.select(month_key("dropoff_ts").alias("month_id"), roles.alias("r"))
              .groupBy("month_id", F.col("r.role").alias("role"), F.col("r.zone_id").alias("zone_id"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .withColumn("month_id", month_label("month_id")))
    known = broadcast_if_small(zones.select("zone_id"))
    return counts.join(known, "zone_id", "left_anti").select("month_id", "role", "zone_id", "trips").transform(sort_report, 
        "month_id", "role", "zone_id")


def unknown_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month, role and zone id: clean trips naming an id missing from the zone table."""
    return unknown_zones(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def period_hours(spark: SparkSession, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Every calendar hour of ``[start, end)`` as a ``yyyy-MM-dd-HH`` label."""
    seq = F.sequence(ntz_literal(start), ntz_literal(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return spark.range(1).select(F.explode(seq).alias("ts")).select(hour_bucket("ts").alias("hour"))


def hours_without_pickups(trips: DataFrame) -> DataFrame:
    seen = trips.select(hour_bucket("pickup_ts").alias("hour")).distinct()
    return period_hours(trips.sparkSession).join(seen, "hour", "left_anti").transform(sort_report, "hour")


def empty_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the period in which no clean trip was picked up."""
    return hours_without_pickups(inputs.clean_trips(spark, tables_dir))


def fare_outlier_rows(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Trips whose fare lies more than ``sigmas`` population deviations from their (month, zone) mean.

    Group statistics are aggregated first and joined back with a salted join, so
    the hot pickup zone is spread over many tasks (see ``attach_group_stats``).
    """
    rows = trips.select(month_key("dropoff_ts").alias("month_id"), "pickup_ts", "pu_location_id", "fare_amount")
    joined = attach_group_stats(rows, ["month_id", "pu_location_id"],
                                [F.avg("fare_amount").alias("group_mean"),
                                 F.stddev_pop("fare_amount").alias("group_stddev")])
    out = joined.where((F.col("group_stddev") > 0)
                       & (F.abs(F.col("fare_amount") - F.col("group_mean")) > F.lit(sigmas) * F.col("group_stddev")))
    return out.select(month_label("month_id").alias("month_id"), "pickup_ts", "pu_location_id", "fare_amount",
                      "group_mean", "group_stddev")


def fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with a fare beyond three deviations of their month and pickup zone."""
    return fare_outlier_rows(inputs.clean_trips(spark, tables_dir))


def implausible_rows(trips: DataFrame, max_duration_s: int = 86_400, max_mph: float = 100.0) -> DataFrame:
    d = duration_seconds("pickup_ts", "dropoff_ts")
    rows = trips.select("pickup_ts", "dropoff_ts", "trip_distance", d.alias("duration_s"))
    mph = F.try_divide(F.col("trip_distance"), F.col("duration_s")) * 3600
    rule = (F.when(F.col("duration_s") < 0, "negative_duration")
            .when(F.col("duration_s") == 0, "zero_duration")
            .when(F.col("duration_s") > max_duration_s, "over_day")
            .when(mph > max_mph, "too_fast"))
    return rows.withColumn("rule", rule).where(F.col("rule").isNotNull())


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with a negative, zero or over-a-day duration, or faster than 100 mph."""
    keep = ["pickup_ts", "dropoff_ts", "trip_distance"]
    return implausible_rows(inputs.clean_trips(spark, tables_dir, keep=keep))


PART_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "airport_fee"]


def amount_mismatches(raw: DataFrame, tolerance: float = 0.011) -> DataFrame:
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in PART_COLUMNS[1:]), F.coalesce(F.col(PART_COLUMNS[0]), F.lit(0.0)))
    rows = raw.select("pickup_ts", "payment_type", "total_amount", parts.alias("parts"), "file_month")
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - F.col("parts")) > tolerance)
    return rows.where(bad)


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose total is missing or differs from the sum of its parts by more than a cent."""
    return amount_mismatches(inputs.raw_trips(spark, tables_dir))


def capped_trip_sample(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` clean trips ordered by all ten columns: a small, repeatable development input."""
    return first_rows_by_time(inputs.clean_trips(spark, tables_dir), n, CLEAN_COLUMNS, "pickup_ts")
