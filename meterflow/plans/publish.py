"""One job that runs every report, writes all its outputs and lists what was written.

The trips are read three times, once per period of the reports - month, hour and
day.  Each aggregate is stored, and both forms of a report and all outputs are
made from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans import daily, hourly, inputs, monthly
from meterflow.session import stored, work_dir

OUTPUTS = ("lines", "report", "documents")
# Field of each report's documents that names the period, and what writes its three outputs.
REPORTS = {
    "monthly_tip_ratio": ("month_id", monthly.write_monthly_tip_ratio),
    "monthly_tip_ratio_sql": ("date", monthly.write_monthly_tip_ratio_sql),
    "hourly_zone_profile": ("hour", hourly.write_hourly_zone_profile),
    "hourly_zone_profile_sql": ("timestamp", hourly.write_hourly_zone_profile_sql),
    "daily_top_destinations": ("day", daily.write_daily_top_destinations),
    "daily_top_destinations_sql": ("day", daily.write_daily_top_destinations_sql),
}


def write_reports(trips: DataFrame, zones: DataFrame, out: str) -> None:
    """Write the three outputs of all six reports to ``<out>/<report>/<output>``, each replacing what was there."""
    months = stored(monthly.card_sums_by_month(trips), "card-sums")
    cells = stored(hourly.hourly_cells(trips), "hourly-cells")
    stats = stored(daily.destination_stats(trips), "destination-stats")
    reports = {
        "monthly_tip_ratio": monthly.tip_ratios(months),
        "monthly_tip_ratio_sql": monthly.tip_ratios_sql(months),
        "hourly_zone_profile": hourly.hourly_profile(cells),
        "hourly_zone_profile_sql": hourly.hourly_profile_from_cells_sql(cells),
        "daily_top_destinations": daily.widened_destinations(daily.ranked_destinations(stats, zones)),
        "daily_top_destinations_sql": daily.ranked_destinations_sql(stats, zones),
    }
    for name, report in reports.items():
        REPORTS[name][1](stored(report, name), *[f"{out}/{name}/{output}" for output in OUTPUTS])


def period_start(text: Column) -> Column:
    """The first moment of the month, day or hour that a text begins with, in any of the reports' spellings."""
    def part(n: int, least: int) -> Column:
        found = F.regexp_extract(text, r"^\(?(\d{4})\D(\d\d)(?:-(\d\d)(?:\D(\d\d))?)?(?!\d)", n)
        return F.coalesce(found.try_cast("int"), F.lit(least))

    date = F.make_date(part(1, 0), part(2, 1), part(3, 1)).cast("timestamp_ntz")
    return date + F.make_dt_interval(hours=part(4, 0))


def written_rows(spark: SparkSession, name: str, output: str, path: str) -> DataFrame:
    """The period text of each data row of a written output."""
    if output == "documents":
        return spark.read.schema(f"`{REPORTS[name][0]}` string").json(path).toDF("period")
    if output == "lines" and not name.endswith("_sql"):
        return spark.read.text(path).toDF("period")
    # Only the first field is read; the files have a header line.
    return spark.read.schema("period string").option("header", True).option("sep", ";" if output == "report" else ",").csv(path)


def list_reports(spark: SparkSession, out: str) -> DataFrame:
    """Per report and output, as read back from the files: data rows and the starts of the first and last period."""
    parts = [
        written_rows(spark, name, output, f"{out}/{name}/{output}").select(period_start(F.col("period")).alias("at"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first_period"), F.max("at").alias("last_period"))
        .select(F.lit(name).alias("report"), F.lit(output).alias("output"), "rows", "first_period", "last_period")
        for name in REPORTS for output in OUTPUTS
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run all reports and list their outputs; they go to ``out``, or to a new folder below the checkpoint folder."""
    out = out or work_dir(spark, "reports")
    write_reports(inputs.clean_trips(spark, tables_dir), inputs.zones(spark, tables_dir), out)
    return list_reports(spark, out)
