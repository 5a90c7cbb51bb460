"""Daily reports, keyed by the calendar day of drop-off.

Destinations are counted per (day, zone) with partial aggregation, so a hot
zone is combined inside each task.  Ranking, labelling and the pivot then run
over one row per day and zone; the top-k window is planned with a group limit
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.text import format_fixed
from meterflow.functions.time import day_bucket, month_key, month_label
from meterflow.operators.joins import attach_group_mean, broadcast_if_small, lookup_zone, zone_labels
from meterflow.operators.ranking import sort_by_period, sort_report, top_k_per_group
from meterflow.operators.reshape import pivot_ranked
from meterflow.plans import inputs
from meterflow.sources.sinks import sink_csv, sink_documents, sink_report_csv, sink_text, tuple_text
from meterflow.sources.views import sql_over_views

TOP_K = 5


def destination_stats(trips: DataFrame) -> DataFrame:
    """Per drop-off day and destination: trips, mean passengers, mean fare, population fare deviation."""
    return trips.groupBy(day_bucket("dropoff_ts").alias("day"), "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("passenger_count").alias("avg_pax"),
        F.avg("fare_amount").alias("avg_fare"),
        F.stddev_pop("fare_amount").alias("stddev_fare"),
    )


def daily_destination_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return destination_stats(inputs.clean_trips(spark, tables_dir)).transform(sort_report, "day", "do_location_id")


def ranked_destinations(stats: DataFrame, zones: DataFrame, k: int = TOP_K) -> DataFrame:
    """From :func:`destination_stats`, per drop-off day the ``k`` busiest destinations (count desc, id asc) with rank and label."""
    ranked = top_k_per_group(stats, ["day"],
                             [F.col("trips").desc(), F.col("do_location_id").asc()], k)
    labelled = lookup_zone(ranked, "do_location_id", zones)
    return labelled.select("day", "rank", "do_location_id", "label", "trips", "avg_pax", "avg_fare", "stddev_fare")


def top_destinations_long(trips: DataFrame, zones: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per drop-off day, the ``k`` busiest destinations of the trips (see :func:`ranked_destinations`)."""
    return ranked_destinations(destination_stats(trips), zones, k)


def daily_top_destinations_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_destinations_long(inputs.clean_trips(spark, tables_dir),
                                 inputs.zones(spark, tables_dir)).transform(sort_report, "day", "rank")


DAILY_MEASURES = [("label", "DO{i}"), ("avg_pax", "avg_pax_DO{i}"), ("avg_fare", "avg_fare_DO{i}"),
                  ("stddev_fare", "stddev_fare_DO{i}")]


def widened_destinations(long: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per drop-off day: labels, mean passengers, mean fares and fare deviations of ranks 1..k."""
    # Pivot on the date the ranking window is already partitioned by; label it afterwards.
    wide = pivot_ranked(long, ["day"], "rank", DAILY_MEASURES, k)
    return sort_by_period(wide.withColumn("day", F.col("day").cast("string")), "day")


def top_destinations_wide(trips: DataFrame, zones: DataFrame, k: int = TOP_K) -> DataFrame:
    """The wide daily report of the trips (see :func:`widened_destinations`)."""
    return widened_destinations(top_destinations_long(trips, zones, k), k)


def daily_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: the five busiest destinations by label with passenger and fare statistics."""
    return top_destinations_wide(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


DAILY_HEADERS = ["YYYY-MM-DD", *[f"DO{i}" for i in range(1, 6)], *[f"avg pax DO{i}" for i in range(1, 6)],
                 *[f"avg fare DO{i}" for i in range(1, 6)], *[f"stddev fare DO{i}" for i in range(1, 6)]]


def write_daily_top_destinations(wide: DataFrame, text_path: str, report_path: str, documents_path: str) -> None:
    """Tuple lines, the 21-field semicolon report with display headers, one document per day."""
    rest = [F.col(c) for c in wide.columns[1:]]
    sink_text(wide, text_path, tuple_text(F.col("day"), *rest))
    sink_report_csv(wide, report_path, DAILY_HEADERS)
    sink_documents(wide, documents_path)


# The daily report in Spark SQL: statistics per day and destination over the view ``trips``, then
# the report over those and the view ``zones``.  Ranks are
# numbered in order, so gathering (rank, ...) structs and sorting them keeps
# the columns in rank order; try_element_at gives null past a short day's end.
DESTINATION_STATS_SPARK_SQL = """
SELECT CAST(dropoff_ts AS DATE) AS day, do_location_id, count(*) AS trips,
       avg(passenger_count) AS avg_pax, avg(fare_amount) AS avg_fare, stddev_pop(fare_amount) AS stddev_fare
FROM {trips}
GROUP BY 1, 2
"""
DAILY_TOP_DESTINATIONS_SPARK_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY trips DESC, do_location_id ASC) AS rank
  FROM {stats}
),
labelled AS (
  SELECT r.day, r.rank, concat_ws(',', coalesce(z.borough, ''), coalesce(z.zone, ''), coalesce(z.service_zone, '')) AS label,
         CASE WHEN z.zone_id IS NULL THEN NULL ELSE 1 END AS known,
         r.avg_pax, r.avg_fare, r.stddev_fare
  FROM ranked r LEFT JOIN {zones} z ON r.do_location_id = z.zone_id
  WHERE r.rank <= 5
),
gathered AS (
  SELECT day, array_sort(collect_list(struct(rank, CASE WHEN known = 1 THEN label END AS label, avg_pax, avg_fare, stddev_fare))) AS top
  FROM labelled
  GROUP BY day
)
SELECT /*+ REPARTITION(1) */ day,
       try_element_at(top, 1).label AS D01, try_element_at(top, 2).label AS D02, try_element_at(top, 3).label AS D03,
       try_element_at(top, 4).label AS D04, try_element_at(top, 5).label AS D05,
       try_element_at(top, 1).avg_pax AS avg_pax_D01, try_element_at(top, 2).avg_pax AS avg_pax_D02,
       try_element_at(top, 3).avg_pax AS avg_pax_D03, try_element_at(top, 4).avg_pax AS avg_pax_D04,
       try_element_at(top, 5).avg_pax AS avg_pax_D05,
       try_element_at(top, 1).avg_fare AS avg_fare_D01, try_element_at(top, 2).avg_fare AS avg_fare_D02,
       try_element_at(top, 3).avg_fare AS avg_fare_D03, try_element_at(top, 4).avg_fare AS avg_fare_D04,
       try_element_at(top, 5).avg_fare AS avg_fare_D05,
       try_element_at(top, 1).stddev_fare AS avg_stddev_D01, try_element_at(top, 2).stddev_fare AS avg_stddev_D02,
       try_element_at(top, 3).stddev_fare AS avg_stddev_D03, try_element_at(top, 4).stddev_fare AS avg_stddev_D04,
       try_element_at(top, 5).stddev_fare AS avg_stddev_D05
FROM gathered
SORT BY day
"""


def ranked_destinations_sql(stats: DataFrame, zones: DataFrame) -> DataFrame:
    """The daily report in SQL, from :func:`destination_stats`."""
    return sql_over_views(stats.sparkSession, DAILY_TOP_DESTINATIONS_SPARK_SQL, stats=stats, zones=broadcast_if_small(zones))


def top_destinations_sql(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    return ranked_destinations_sql(sql_over_views(spark, DESTINATION_STATS_SPARK_SQL, trips=trips), zones)


def daily_top_destinations_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top five in SQL, keyed by a date."""
    return top_destinations_sql(spark, inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


DAILY_SQL_HEADERS = ["YYYY-MM-DD", *[f"D0{i}" for i in range(1, 6)], *[f"avg_pax_D0{i}" for i in range(1, 6)],
                     *[f"avg_fare_D0{i}" for i in range(1, 6)], *[f"avg_stddev_D0{i}" for i in range(1, 6)]]


def report_lines(report_sql: DataFrame) -> DataFrame:
    """Each day of the SQL report as one ``;``-joined line: six decimals, empty nulls, labels unchanged."""
    fields = []
    for name in report_sql.columns[1:]:
        c = F.col(name)
        fields.append(F.coalesce(c if name.startswith("D0") else format_fixed(c, 6), F.lit("")))
    line = F.concat_ws(";", F.col("day").cast("string"), *fields)
    return report_sql.select("day", line.alias("line")).transform(sort_report, "day")


def daily_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily report: one semicolon line per drop-off day."""
    return report_lines(daily_top_destinations_sql(spark, tables_dir))


def write_report_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One semicolon file: the header line, then the days in order; ``mode`` as in Spark's writer."""
    spark = lines.sparkSession
    header = spark.createDataFrame([(";".join(DAILY_SQL_HEADERS),)], "value string").withColumn("_o", F.lit(0))
    body = lines.select(F.col("line").alias("value"), F.lit(1).alias("_o"), F.col("day").alias("_d"))
    header = header.withColumn("_d", F.lit(None).cast("date"))
    # Sort first, then gather the sorted partitions, in order, into one file.
    out = header.unionByName(body).transform(sort_report, "_o", "_d").select("value").coalesce(1)
    out.write.mode(mode).text(path)


def write_daily_top_destinations_sql(report: DataFrame, csv_path: str, report_path: str, documents_path: str) -> None:
    sink_csv(report, csv_path)
    sink_report_csv(report.withColumn("day", F.col("day").cast("string")), report_path,
                    DAILY_SQL_HEADERS, decimals=6)
    sink_documents(report, documents_path)


def trips_labelled(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup and drop-off zone labels; both lookups are broadcast joins."""
    out = lookup_zone(trips, "pu_location_id", zones, "pu_label")
    return lookup_zone(out, "do_location_id", zones, "do_label")


def trips_with_zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_labelled(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def fare_vs_group_mean(trips: DataFrame) -> DataFrame:
    rows = trips.select("pickup_ts", "dropoff_ts", "do_location_id", "fare_amount",
                        day_bucket("dropoff_ts").alias("_day"))
    joined = attach_group_mean(rows, ["_day", "do_location_id"], "fare_amount", "group_avg_fare")
    return joined.select("pickup_ts", "dropoff_ts", "do_location_id", "fare_amount", "group_avg_fare",
                         (F.col("fare_amount") - F.col("group_avg_fare")).alias("fare_diff"))


def trip_fare_vs_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's fare against the mean fare of its drop-off day and destination."""
    return fare_vs_group_mean(inputs.clean_trips(spark, tables_dir))


def top5_frequency(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = top_k_per_group(destination_stats(trips).select("day", "do_location_id", "trips"), ["day"],
                             [F.col("trips").desc(), F.col("do_location_id").asc()], k)
    return ranked.groupBy("do_location_id").agg(
        F.count(F.lit(1)).alias("days_in_top5"),
        F.count_if(F.col("rank") == 1).alias("days_first"),
        F.min("rank").alias("best_rank"),
    ).transform(sort_report, "do_location_id")


def top_destination_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: days among the day's five busiest, days first, best rank."""
    return top5_frequency(inputs.clean_trips(spark, tables_dir))


def label_duplicates(zones: DataFrame) -> DataFrame:
    labels = zone_labels(zones)
    return (labels.groupBy("label").agg(F.array_sort(F.collect_list("zone_id")).alias("ids"))
            .where(F.size("ids") > 1).transform(sort_report, "label"))


def duplicate_zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone labels held by more than one zone id."""
    return label_duplicates(inputs.zones(spark, tables_dir))


def passenger_mix(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy(day_bucket("dropoff_ts").alias("day"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"))
    w = Window.partitionBy("day")
    return counts.select("day", "passenger_count", "trips", (F.col("trips") / F.sum("trips").over(w)).alias("share"),
                         "avg_fare").transform(sort_report, "day", "passenger_count")


def passenger_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day and passenger count: trips, share of the day, mean fare."""
    return passenger_mix(inputs.clean_trips(spark, tables_dir))


def rolling_daily_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    per_day = trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    # A range frame over the day number: days without trips have no row and do not count.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return per_day.select("day", "trips", F.avg("trips").over(w).alias("avg_7d"),
                          F.count(F.lit(1)).over(w).alias("days_in_window")).transform(sort_report, "day")


def daily_trips_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: trips and the trailing seven-day mean over days with trips."""
    return rolling_daily_trips(inputs.clean_trips(spark, tables_dir))


def revenue_to_date(trips: DataFrame) -> DataFrame:
    per_day = trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(F.sum("total_amount").alias("revenue"))
    w = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "revenue", F.sum("revenue").over(w).alias("month_to_date")).transform(sort_report, "day")


def cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: revenue and its running total within the month."""
    return revenue_to_date(inputs.clean_trips(spark, tables_dir))


def distinct_zones_by_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy(day_bucket("dropoff_ts").alias("day")).agg(
        F.count_distinct("pu_location_id").alias("pickup_zones"),
        F.count_distinct("do_location_id").alias("dropoff_zones"),
        F.count_distinct("pu_location_id", "do_location_id").alias("pairs"),
    ).transform(sort_report, "day")


def daily_distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: exact distinct pickup zones, drop-off zones and zone pairs."""
    return distinct_zones_by_day(inputs.clean_trips(spark, tables_dir))


def airport_by_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    from meterflow.operators.joins import broadcast_if_small

    airports = broadcast_if_small(zones.where(F.col("service_zone") == "Airport").select(
        F.col("zone_id").alias("_aid")))
    pu = airports.withColumnRenamed("_aid", "_pu_air")
    do = airports.withColumnRenamed("_aid", "_do_air")
    flagged = (trips.join(pu, F.col("pu_location_id") == F.col("_pu_air"), "left")
               .join(do, F.col("do_location_id") == F.col("_do_air"), "left")
               .select(day_bucket("dropoff_ts").alias("day"), "total_amount", "airport_fee",
                       F.col("_pu_air").isNotNull().alias("from_air"), F.col("_do_air").isNotNull().alias("to_air")))
    either = F.col("from_air") | F.col("to_air")
    return flagged.groupBy("day").agg(
        F.count_if("from_air").alias("from_airport"),
        F.count_if("to_air").alias("to_airport"),
        F.count_if(F.col("from_air") & F.col("to_air")).alias("both_ways"),
        F.avg(F.when(either, F.col("total_amount"))).alias("avg_total"),
        F.sum(F.when(either, F.col("airport_fee"))).alias("fee_sum"),
    ).transform(sort_report, "day")


def airport_trips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: trips from, to and both ways of airport zones, mean total and airport fees."""
    keep = ["dropoff_ts", "pu_location_id", "do_location_id", "total_amount", "airport_fee"]
    return airport_by_day(inputs.clean_trips(spark, tables_dir, keep=keep), inputs.zones(spark, tables_dir))


def exact_duration_quantiles(trips: DataFrame, qs: tuple[float, ...] = (0.5, 0.9),
                             names: tuple[str, ...] = ("median_s", "p90_s")) -> DataFrame:
    """Exact per-day quantiles of trip duration: the value at 1-based position ceil(q * n).

    Durations are whole seconds, so the trips are first counted per (day,
    duration) with partial aggregation; the running count that locates each
    quantile is a window over that histogram, never over the trips of a day.
    """
    from meterflow.functions.time import duration_seconds

    hist = trips.groupBy(day_bucket("dropoff_ts").alias("day"),
                         duration_seconds("pickup_ts", "dropoff_ts").alias("d")).agg(F.count(F.lit(1)).alias("c"))
    w_all = Window.partitionBy("day")
    w_run = Window.partitionBy("day").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w_run)).withColumn("n", F.sum("c").over(w_all))
    aggs = [F.first("n").alias("trips")]
    for q, name in zip(qs, names):
        pos = F.ceil(F.col("n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("cum") >= pos, F.col("d"))).alias(name))
    return cum.groupBy("day").agg(*aggs).transform(sort_report, "day")


def daily_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: exact median and 90th percentile of the trip duration in seconds."""
    return exact_duration_quantiles(inputs.clean_trips(spark, tables_dir))


def revenue_grouping_sets(trips: DataFrame) -> DataFrame:
    rows = trips.select(month_key("dropoff_ts").alias("month_id"), day_bucket("dropoff_ts").alias("day"),
                        "total_amount", "tip_amount")
    out = trips.sparkSession.sql(REVENUE_ROLLUP_SPARK_SQL, rows=rows)
    return out.withColumn("month_id", F.when(F.col("month_id").isNotNull(), month_label("month_id")))


# Detail, month subtotal and grand total rows of one ROLLUP.
REVENUE_ROLLUP_SPARK_SQL = """
SELECT month_id, day, CAST(grouping_id(month_id, day) AS BIGINT) AS level_bits,
       count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM {rows}
GROUP BY ROLLUP (month_id, day)
"""


def revenue_rollup_report(trips: DataFrame) -> DataFrame:
    out = revenue_grouping_sets(trips)
    level = F.when(F.col("level_bits") == 0, 0).when(F.col("level_bits") == 1, 1).otherwise(2).cast("bigint")
    return out.select("month_id", "day", level.alias("level"), "trips", "revenue", "tips").transform(sort_report, 
        "level", "month_id", "day")


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, tips and trips per month and day with month subtotals and a grand total."""
    return revenue_rollup_report(inputs.clean_trips(spark, tables_dir))
