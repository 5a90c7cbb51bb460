"""Dashboard series: the written reports read back as typed panel points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.plans import inputs
from meterflow.plans.daily import DAILY_HEADERS, top_destinations_wide
from meterflow.plans.hourly import hourly_report_frame, hourly_zone_profile_wide
from meterflow.plans.monthly import MONTHLY_HEADERS, tip_ratio_by_month
from meterflow.schema import ZONE_DOMAIN
from meterflow.session import work_dir
from meterflow.sources.reports import scan_report_csv
from meterflow.sources.sinks import sink_report_csv

MONTHLY_REPORT_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()), T.StructField("tip_ratio", T.DoubleType()),
    T.StructField("trips", T.LongType()),
])
HOURLY_REPORT_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType())]
    + [T.StructField(f"perc_PU{z}", T.DoubleType()) for z in ZONE_DOMAIN]
    + [T.StructField("avg_tip", T.DoubleType()), T.StructField("stddev_tip", T.DoubleType()),
       T.StructField("pref_payment", T.LongType())]
)
DAILY_REPORT_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType())]
    + [T.StructField(f"label{i}", T.StringType()) for i in range(1, 6)]
    + [T.StructField(f"avg_pax{i}", T.DoubleType()) for i in range(1, 6)]
    + [T.StructField(f"avg_fare{i}", T.DoubleType()) for i in range(1, 6)]
    + [T.StructField(f"stddev_fare{i}", T.DoubleType()) for i in range(1, 6)]
)
SERIES_SCHEMA = "panel string, period string, rank bigint, value double, label string"


def _points(df: DataFrame, panels: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per (row of ``df``, panel) with a value and no rank or label."""
    items = F.array(*[F.struct(F.lit(name).alias("panel"), value.cast("double").alias("value")) for name, value in panels])
    return df.select("period", F.explode(items).alias("p")).select(
        F.col("p.panel").alias("panel"), "period", F.lit(None).cast("bigint").alias("rank"),
        F.col("p.value").alias("value"), F.lit(None).cast("string").alias("label"))


def series_from_reports(monthly: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The dashboard's panel points from the three reports as read back."""
    month_pts = _points(monthly, [("tip_ratio", F.col("tip_ratio")), ("trips", F.col("trips"))])
    hour_pts = _points(hourly, [("zone_1_share", F.col("perc_PU1")), ("zone_13_share", F.col("perc_PU13")),
                                ("avg_tip", F.col("avg_tip"))])
    ranks = F.array(*[F.struct(F.lit(i).cast("bigint").alias("rank"), F.col(f"label{i}").alias("label"),
                               F.col(f"avg_pax{i}").alias("avg_pax"), F.col(f"avg_fare{i}").alias("avg_fare"))
                      for i in range(1, 6)])
    per_rank = daily.select("period", F.explode(ranks).alias("r")).where(F.col("r.avg_fare").isNotNull())
    day_items = F.array(
        F.struct(F.lit("destination").alias("panel"), F.lit(None).cast("double").alias("value"),
                 F.col("r.label").alias("label")),
        F.struct(F.lit("avg_pax").alias("panel"), F.col("r.avg_pax").alias("value"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("avg_fare").alias("panel"), F.col("r.avg_fare").alias("value"), F.lit(None).cast("string").alias("label")),
    )
    day_pts = per_rank.select("period", F.col("r.rank").alias("rank"), F.explode(day_items).alias("p")).select(
        F.col("p.panel").alias("panel"), "period", "rank", F.col("p.value").alias("value"), F.col("p.label").alias("label"))
    return month_pts.unionByName(hour_pts).unionByName(day_pts)


def write_dashboard_reports(trips: DataFrame, zones: DataFrame, out: str) -> dict[str, str]:
    """Write the monthly, hourly and daily semicolon reports below ``out``; returns their paths."""
    paths = {"monthly": f"{out}/monthly", "hourly": f"{out}/hourly", "daily": f"{out}/daily"}
    sink_report_csv(tip_ratio_by_month(trips), paths["monthly"], MONTHLY_HEADERS)
    sink_report_csv(hourly_report_frame(hourly_zone_profile_wide(trips)), paths["hourly"])
    sink_report_csv(top_destinations_wide(trips, zones), paths["daily"], DAILY_HEADERS)
    return paths


def read_dashboard_series(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return series_from_reports(
        scan_report_csv(spark, paths["monthly"], MONTHLY_REPORT_SCHEMA),
        scan_report_csv(spark, paths["hourly"], HOURLY_REPORT_SCHEMA),
        scan_report_csv(spark, paths["daily"], DAILY_REPORT_SCHEMA),
    )


def dashboard_series(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the three reports, read them back with declared types and return the panel series."""
    out = out or work_dir(spark, "dashboard-reports")
    paths = write_dashboard_reports(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir), out)
    return read_dashboard_series(spark, paths)
