"""Monthly reports, keyed by the drop-off month of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.math import safe_ratio
from meterflow.functions.time import hour_of_day, month_key, month_label, month_name
from meterflow.operators.aggregates import ratio_of_sums
from meterflow.operators.filters import filter_payment
from meterflow.operators.joins import lookup_payment
from meterflow.operators.ranking import sort_by_period, sort_report
from meterflow.plans import inputs
from meterflow.schema import CARD, PERIOD_MONTHS
from meterflow.sources.sinks import sink_csv, sink_documents, sink_report_csv, sink_text, tuple_text
from meterflow.sources.views import sql_over_views

MONTHLY_HEADERS = ["YYYY-MM", "tip percentage", "trips number"]
MONTHLY_SQL_HEADERS = ["YYYY-MM", "tip_percentage", "trips_number"]


def card_sums_by_month(trips: DataFrame, payment_type: int = CARD) -> DataFrame:
    """Per drop-off month (:func:`month_key`): sums of tips, totals and tolls, and the number of trips."""
    return filter_payment(trips, payment_type).groupBy(month_key("dropoff_ts").alias("month_key")).agg(
        F.sum("tip_amount").alias("tip_amount"), F.sum("total_amount").alias("total_amount"),
        F.sum("tolls_amount").alias("tolls_amount"), F.count(F.lit(1)).alias("trips_number"))


def tip_ratios(sums: DataFrame) -> DataFrame:
    """The monthly report from :func:`card_sums_by_month`."""
    ratio = safe_ratio(F.col("tip_amount"), F.col("total_amount") - F.col("tolls_amount"))
    return sort_by_period(sums.select(month_label("month_key").alias("month_id"), ratio.alias("tip_percentage"), "trips_number"), "month_id")


def tip_ratio_by_month(trips: DataFrame, payment_type: int = CARD) -> DataFrame:
    """Card tips over trip cost without tolls, a ratio of sums, and the card trip count per drop-off month."""
    return tip_ratios(card_sums_by_month(trips, payment_type))


def monthly_tip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: card tip ratio and card trip count."""
    return tip_ratio_by_month(inputs.clean_trips(spark, tables_dir))


def write_monthly_tip_ratio(report: DataFrame, text_path: str, report_path: str, documents_path: str) -> None:
    """The three outputs of the monthly report: tuple lines, semicolon report, documents."""
    sink_text(report, text_path, tuple_text(F.col("month_id"), F.col("tip_percentage"), F.col("trips_number")))
    sink_report_csv(report, report_path, MONTHLY_HEADERS)
    sink_documents(report, documents_path)


# The monthly report written as Spark SQL: the sums of each month over the view ``trips``,
# then the report over those.  It has one row per month, so it is gathered and sorted in one partition.
CARD_SUMS_SPARK_SQL = """
SELECT year(dropoff_ts) * 100 + month(dropoff_ts) AS month_key, sum(tip_amount) AS tip_amount,
       sum(total_amount) AS total_amount, sum(tolls_amount) AS tolls_amount, count(*) AS trips_number
FROM {trips}
WHERE payment_type = 1
GROUP BY 1
"""
MONTHLY_TIP_RATIO_SPARK_SQL = """
SELECT /*+ REPARTITION(1) */
       format_string('%04d/%02d', month_key DIV 100, month_key % 100) AS date,
       try_divide(tip_amount, total_amount - tolls_amount) AS tips_percentage, trips_number
FROM {sums}
SORT BY date
"""


def tip_ratios_sql(sums: DataFrame) -> DataFrame:
    """The monthly report in SQL, from :func:`card_sums_by_month`, labelled ``yyyy/MM``."""
    return sql_over_views(sums.sparkSession, MONTHLY_TIP_RATIO_SPARK_SQL, sums=sums)


def tip_ratio_by_month_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """The monthly report in SQL, labelled ``yyyy/MM``."""
    return tip_ratios_sql(sql_over_views(spark, CARD_SUMS_SPARK_SQL, trips=trips))


def monthly_tip_ratio_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_ratio_by_month_sql(spark, inputs.clean_trips(spark, tables_dir))


def write_monthly_tip_ratio_sql(report: DataFrame, csv_path: str, report_path: str, documents_path: str) -> None:
    """Comma CSV, semicolon report with six decimals, documents keeping the ratio as a double."""
    sink_csv(report, csv_path)
    sink_report_csv(report, report_path, MONTHLY_SQL_HEADERS, decimals=6)
    sink_documents(report, documents_path)


def tip_ratio_by_month_and_zone(trips: DataFrame) -> DataFrame:
    card = filter_payment(trips, CARD)
    return card.groupBy(month_key("dropoff_ts").alias("month_id"), "pu_location_id").agg(
        ratio_of_sums("tip_amount", "total_amount", "tolls_amount").alias("tip_ratio"),
        F.count(F.lit(1)).alias("trips"),
    ).withColumn("month_id", month_label("month_id"))


def monthly_tip_ratio_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and pickup zone: card tip ratio and card trips."""
    return tip_ratio_by_month_and_zone(inputs.clean_trips(spark, tables_dir))


def tip_ratio_as_of_file(trips_with_file: DataFrame, as_of_months: list[str] = PERIOD_MONTHS) -> DataFrame:
    """The monthly card ratio as each monthly file arrives.

    Sums are taken once per (file, drop-off month); the restated figure for an
    ``as_of`` file is the running total of those sums over files up to it, so the
    trips are scanned once whatever the number of files.
    """
    card = filter_payment(trips_with_file, CARD)
    per_file = card.groupBy("file_month", month_key("dropoff_ts").alias("month_id")).agg(
        F.sum("tip_amount").alias("tips"),
        F.sum("total_amount").alias("totals"),
        F.sum("tolls_amount").alias("tolls"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("month_id", month_label("month_id"))
    spark = trips_with_file.sparkSession
    as_of = spark.createDataFrame([(m,) for m in as_of_months], "as_of string")
    # One row per (as_of, file) pair with file <= as_of: at most files^2 rows, joined on a
    # range over a handful of labels, so the per-file sums are broadcast.
    joined = F.broadcast(as_of).join(per_file, F.col("file_month") <= F.col("as_of"), "inner")
    return (
        joined.groupBy("as_of", "month_id")
        .agg(
            F.try_divide(F.sum("tips"), F.sum("totals") - F.sum("tolls")).alias("tip_percentage"),
            F.sum("n").alias("trips_number"),
        )
        .transform(sort_report, "as_of", "month_id")
    )


def monthly_tip_ratio_as_of_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = inputs.clean_trips(spark, tables_dir, keep=["dropoff_ts", "payment_type", "tip_amount",
                                                        "total_amount", "tolls_amount", "file_month"])
    return tip_ratio_as_of_file(trips)


def trip_counts_named(trips: DataFrame) -> DataFrame:
    by_month = trips.groupBy(month_key("dropoff_ts").alias("month_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.count_if(F.col("payment_type") == CARD).alias("card_trips"),
    ).withColumn("month_id", month_label("month_id"))
    return by_month.select(
        "month_id",
        month_name(F.substring("month_id", 6, 2).cast("int")).alias("month_name"),
        "trips", "revenue", "card_trips",
    ).transform(sort_report, "month_id")


def monthly_trip_counts_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: trips, revenue and card trips, with the English month name."""
    return trip_counts_named(inputs.clean_trips(spark, tables_dir))


def payment_mix(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    counts = trips.groupBy(month_key("dropoff_ts").alias("month_id"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total")
    ).withColumn("month_id", month_label("month_id"))
    w = Window.partitionBy("month_id")
    shares = counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))
    labelled = lookup_payment(shares, "payment_type", payment_types)
    return labelled.select("month_id", "payment_type", "label", "trips", "share", "avg_total").transform(sort_report, 
        "month_id", "payment_type"
    )


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and payment type: trips, share of the month, label and mean total."""
    return payment_mix(inputs.clean_trips(spark, tables_dir), inputs.payment_types(spark, tables_dir))


def tip_ratio_buckets(trips: DataFrame, per_unit: int = 20, top: float = 0.5) -> DataFrame:
    """Card trips per month and tip-ratio bucket ``floor(ratio * per_unit) / per_unit``, clipped to [0, top]."""
    card = filter_payment(trips, CARD)
    den = F.col("total_amount") - F.col("tolls_amount")
    ratio = F.try_divide(F.col("tip_amount"), den)
    raw_bucket = F.floor(ratio * F.lit(per_unit)).cast("double") / F.lit(float(per_unit))
    bucket = F.when(den > 0, F.least(F.greatest(raw_bucket, F.lit(0.0)), F.lit(top)))
    return (
        card.select(month_key("dropoff_ts").alias("month_id"), bucket.alias("bucket"))
        .groupBy("month_id", "bucket")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("month_id", month_label("month_id"))
        .transform(sort_report, "month_id", "bucket")
    )


def tip_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: card trips bucketed by their own tip ratio in steps of 0.05."""
    return tip_ratio_buckets(inputs.clean_trips(spark, tables_dir))


def fees_by_month(trips: DataFrame) -> DataFrame:
    fees = [("congestion", "congestion_surcharge"), ("airport", "airport_fee"),
            ("tolls", "tolls_amount"), ("extra", "extra")]
    aggs = []
    for name, col in fees:
        aggs += [F.sum(col).alias(f"{name}_sum"), F.count_if(F.col(col) > 0).alias(f"{name}_trips")]
    return trips.groupBy(month_key("dropoff_ts").alias("month_id")).agg(*aggs).withColumn(
        "month_id", month_label("month_id")).transform(sort_report, "month_id")


def surcharge_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: total and paying trips of each fee and surcharge."""
    keep = ["dropoff_ts", "congestion_surcharge", "airport_fee", "tolls_amount", "extra"]
    return fees_by_month(inputs.clean_trips(spark, tables_dir, keep=keep))


def tip_ratio_by_month_and_hour(trips: DataFrame) -> DataFrame:
    card = filter_payment(trips, CARD)
    return (
        card.groupBy(month_key("dropoff_ts").alias("month_id"), hour_of_day("pickup_ts").alias("hour_of_day"))
        .agg(ratio_of_sums("tip_amount", "total_amount", "tolls_amount").alias("tip_ratio"),
             F.count(F.lit(1)).alias("trips"))
        .withColumn("month_id", month_label("month_id"))
        .transform(sort_report, "month_id", "hour_of_day")
    )


def tip_ratio_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and pickup hour of day: card tip ratio and trips."""
    return tip_ratio_by_month_and_hour(inputs.clean_trips(spark, tables_dir))


def sampled_tip_ratio(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The monthly card ratio from a Bernoulli sample of ``fraction`` of the card trips.

    Sampling runs inside the scan's tasks, so only the sample is aggregated.
    """
    card = filter_payment(trips, CARD).sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = 1.0 / fraction
    return (
        card.groupBy(month_key("dropoff_ts").alias("month_id"))
        .agg(ratio_of_sums("tip_amount", "total_amount", "tolls_amount").alias("tip_ratio"),
             F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("est_trips"))
        .withColumn("month_id", month_label("month_id"))
        .transform(sort_report, "month_id")
    )


def sampled_monthly_tip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly card tip ratio estimated from a one percent sample of card trips."""
    return sampled_tip_ratio(inputs.clean_trips(spark, tables_dir))

