"""Streaming versions of the ingest, the monthly, hourly and daily reports, dedupe and late-row alerts.

Each ``run_*`` function starts a query over the files in ``landing`` and, with
``available_now`` (the default), processes what is there and stops; without it
the query keeps running and the caller owns it.  Restarting with the same
checkpoint picks up only files not processed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.time import day_bucket, duration_seconds, hour_bucket, month_bucket, ntz_literal, utc_wall_clock
from meterflow.operators.aggregates import ratio_of_sums
from meterflow.operators.joins import lookup_zone
from meterflow.operators.ranking import sort_report, top_k_per_group
from meterflow.schema import CARD, RAW_COLUMNS, RAW_SCHEMA
from meterflow.sources.ingest import PARTITION_COLUMN, clean_rows, read_clean_table
from meterflow.sources.scan import check_trip_files
from meterflow.streaming.tables import BATCH_COLUMN, ReplacingTable

# The table of rows that a deduplicating stream has seen.
SEEN_SCHEMA = T.StructType([*RAW_SCHEMA, T.StructField(BATCH_COLUMN, T.LongType())])


def read_trip_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """New raw trip files in ``landing`` as a stream, oldest file first, with the declared schema.

    A micro-batch takes everything that has landed, so results don't depend on
    how a delivery is split into files; ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*RAW_COLUMNS)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def run_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
               available_now: bool = True,
               files_per_batch: int | None = None) -> StreamingQuery:
    """Append the clean rows of each new file to the clean table, partitioned by drop-off month.

    The schema of every file in ``landing`` is checked before the query starts, so a file
    without a column stops the job instead of losing its rows as incomplete.
    Files that land while the query runs are checked at the next start.
    """
    check_trip_files(spark, landing)
    clean = clean_rows(read_trip_stream(spark, landing, files_per_batch)).withColumn(PARTITION_COLUMN, month_bucket("dropoff_ts"))
    q = _writer(clean, checkpoint, available_now).format("parquet").partitionBy(PARTITION_COLUMN).start(out)
    return _finish(q, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The clean table a streaming ingest wrote; only committed files are read."""
    return read_clean_table(spark, out)


def run_monthly_tip_ratio(spark: SparkSession, landing: str, result: str, checkpoint: str,
                          available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the monthly card tip ratio current; each batch republishes the months it changed."""
    card = clean_rows(read_trip_stream(spark, landing, files_per_batch)).where(F.col("payment_type") == CARD)
    agg = card.groupBy(month_bucket("dropoff_ts").alias("month_id")).agg(
        ratio_of_sums("tip_amount", "total_amount", "tolls_amount").alias("tip_percentage"),
        F.count(F.lit(1)).alias("trips_number"),
    )
    table = ReplacingTable(result, ["month_id"])
    q = _writer(agg, checkpoint, available_now, "update").foreachBatch(lambda df, bid: table.publish(df, bid)).start()
    return _finish(q, available_now)


def read_monthly_tip_ratio(spark: SparkSession, result: str) -> DataFrame:
    return ReplacingTable(result, ["month_id"]).read(spark).select(
        "month_id", "tip_percentage", "trips_number").transform(sort_report, "month_id")


def run_hourly_zone_profile(spark: SparkSession, landing: str, result: str, checkpoint: str,
                            available_now: bool = True,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per (pickup hour, zone) trips and tip moments; each batch republishes the pairs it changed.

    The hour's tip mean and deviation are combined from the per-zone moments when
    the table is read, so one streaming aggregation is enough.
    """
    rows = clean_rows(read_trip_stream(spark, landing, files_per_batch))
    agg = rows.groupBy(hour_bucket("pickup_ts").alias("hour"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_amount").alias("mean_tip"),
        F.var_pop("tip_amount").alias("var_tip"),
    )
    table = ReplacingTable(result, ["hour", "pu_location_id"])
    q = _writer(agg, checkpoint, available_now, "update").foreachBatch(lambda df, bid: table.publish(df, bid)).start()
    return _finish(q, available_now)


def read_hourly_zone_profile(spark: SparkSession, result: str) -> DataFrame:
    """Long hourly profile: zone trips and share, and the hour's tip mean and population deviation."""
    cur = ReplacingTable(result, ["hour", "pu_location_id"]).read(spark)
    w = Window.partitionBy("hour")
    hour_trips = F.sum("trips").over(w)
    staged = cur.withColumn("hour_trips", hour_trips).withColumn(
        "avg_tip", F.sum(F.col("trips") * F.col("mean_tip")).over(w) / F.col("hour_trips"))
    m2 = F.sum(F.col("trips") * F.col("var_tip") + F.col("trips") * F.pow(F.col("mean_tip") - F.col("avg_tip"), 2)).over(w)
    return staged.select(
        "hour", "pu_location_id", "trips", "hour_trips", (F.col("trips") / F.col("hour_trips")).alias("share"),
        "avg_tip", F.sqrt(F.greatest(m2 / F.col("hour_trips"), F.lit(0.0))).alias("stddev_tip"),
    ).transform(sort_report, "hour", "pu_location_id")


def _rank_days(stats: DataFrame, zones: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(stats, ["day"], [F.col("trips").desc(), F.col("do_location_id").asc()], k)
    return lookup_zone(ranked, "do_location_id", zones).select(
        "day", "rank", "do_location_id", "label", "trips", "avg_pax", "avg_fare", "stddev_fare")


def run_daily_top_destinations(spark: SparkSession, landing: str, zones: DataFrame, result: str, checkpoint: str,
                               k: int = 5, available_now: bool = True,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Keep each drop-off day's top ``k`` destinations; a batch re-ranks only the days it touched.

    Per (day, zone) statistics live in the streaming state and are republished to
    ``<result>/stats`` when they change; the days of a batch are then ranked from
    that table and their rows in ``<result>/top`` are replaced as a whole.
    """
    rows = clean_rows(read_trip_stream(spark, landing, files_per_batch))
    agg = rows.groupBy(day_bucket("dropoff_ts").alias("day"), "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("passenger_count").alias("avg_pax"),
        F.avg("fare_amount").alias("avg_fare"),
        F.stddev_pop("fare_amount").alias("stddev_fare"),
    )
    stats = ReplacingTable(f"{result}/stats", ["day", "do_location_id"])
    top = ReplacingTable(f"{result}/top", ["day"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats.publish(batch, batch_id)
        # Clean rows lie in the period, so a batch touches at most its 90 drop-off days.
        days = F.broadcast(batch.select("day").distinct())
        current = stats.read(batch.sparkSession, only=days)
        top.publish(_rank_days(current, zones, k), batch_id)

    q = _writer(agg, checkpoint, available_now, "update").foreachBatch(publish).start()
    return _finish(q, available_now)


def read_daily_top_destinations(spark: SparkSession, result: str) -> DataFrame:
    return ReplacingTable(f"{result}/top", ["day"]).read(spark).transform(sort_report, "day", "rank")


def run_dedupe(spark: SparkSession, landing: str, out: str, checkpoint: str,
               available_now: bool = True,
               files_per_batch: int | None = None) -> StreamingQuery:
    """Each distinct raw row once across all files and restarts.

    The rows seen are kept in the checkpoint folder, as a table with a part per
    micro-batch.  A micro-batch is compared only with seen rows whose ``file_month``
    lies in its own range, as others can't be equal, so its cost doesn't grow with
    the months already read.  Copies combine inside each task before the shuffle,
    however many there are.  New rows join the table and go to ``<out>/batch=<id>``;
    a micro-batch that is repeated after a failure leaves its own part aside and
    replaces both folders, so no row is emitted twice.
    """
    seen = f"{checkpoint.rstrip('/')}/seen"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("_seen", F.lit(False))
        if batch_id > 0:
            first, last = batch.agg(F.min("file_month"), F.max("file_month")).first()
            earlier = session.read.schema(SEEN_SCHEMA).parquet(seen).where(
                (F.col(BATCH_COLUMN) < batch_id) & (F.col("file_month").isNull() | F.col("file_month").between(first, last)))
            rows = rows.unionByName(earlier.select(*RAW_COLUMNS, F.lit(True).alias("_seen")))
        fresh = rows.groupBy(*RAW_COLUMNS).agg(F.max("_seen").alias("_seen")).where("not _seen").select(*RAW_COLUMNS)
        part = f"{BATCH_COLUMN}={batch_id}"
        fresh.write.mode("overwrite").parquet(f"{seen}/{part}")
        session.read.schema(RAW_SCHEMA).parquet(f"{seen}/{part}").write.mode("overwrite").parquet(f"{out.rstrip('/')}/{part}")

    q = _writer(read_trip_stream(spark, landing, files_per_batch), checkpoint, available_now).foreachBatch(publish).start()
    return _finish(q, available_now)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    """The distinct rows a streaming dedupe has published."""
    return spark.read.parquet(out).select(*RAW_COLUMNS)


def run_late_rows(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  available_now: bool = True,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Append to an alert table each raw row delivered in a file later than its pickup month."""
    raw = read_trip_stream(spark, landing, files_per_batch)
    flagged = raw.select("pickup_ts", "dropoff_ts", "pu_location_id", "file_month",
                         month_bucket("pickup_ts").alias("pickup_month")).where(
        F.col("pickup_month") < F.col("file_month"))
    q = _writer(flagged, checkpoint, available_now).format("parquet").start(out)
    return _finish(q, available_now)


def run_hourly_pickups_watermarked(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                   delay: str = "2 hours", available_now: bool = True,
                                   files_per_batch: int | None = None) -> StreamingQuery:
    """Clean pickups per one-hour tumbling event-time window, final once the watermark passes.

    Rows arriving after the watermark has passed their window are dropped, and
    a window is written once, when it closes; windows still open when the input
    ends stay in the state until later data moves the watermark.
    """
    rows = clean_rows(read_trip_stream(spark, landing, files_per_batch))
    # Watermarks need a zoned timestamp; as UTC instants, no two wall-clock hours fall together.
    events = rows.select(F.timestamp_seconds(duration_seconds(ntz_literal("1970-01-01 00:00:00"), "pickup_ts")).alias("event_ts")).withWatermark("event_ts", delay)
    counts = events.groupBy(F.window("event_ts", "1 hour")).agg(F.count(F.lit(1)).alias("pickups")).select(
        utc_wall_clock("window.start").alias("window_start"),
        utc_wall_clock("window.end").alias("window_end"),
        "pickups",
    )
    q = _writer(counts, checkpoint, available_now).format("parquet").start(out)
    return _finish(q, available_now)


