"""The ingest job: raw monthly trip files to the clean trip table.

A clean trip has all ten report columns filled and both timestamps inside the
period.  Rejected rows go to a quarantine table with the first rule they fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import month_bucket
from meterflow.operators.filters import complete, in_period
from meterflow.schema import CLEAN_COLUMNS, PERIOD_END, PERIOD_START, RAW_COLUMNS, REQUIRED_COLUMNS
from meterflow.sources.file_table import FILE_COLUMN, FileTable
from meterflow.sources.scan import read_raw_trips

INCOMPLETE = "incomplete"
OUT_OF_PERIOD = "out_of_period"
# Partition column of the stored clean table: the drop-off month.
PARTITION_COLUMN = "dropoff_month"


def is_complete(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    return complete(required)


def is_in_period(start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    return in_period("pickup_ts", start, end) & in_period("dropoff_ts", start, end)


def reject_reason(start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    """The first rule a raw row fails, or null for a clean row."""
    return (
        F.when(~is_complete(), F.lit(INCOMPLETE))
        .when(~is_in_period(start, end), F.lit(OUT_OF_PERIOD))
    )


def clean_rows(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END,
               keep: Sequence[str] | None = None) -> DataFrame:
    """Raw rows passing both rules, with ``keep`` columns (the ten clean ones by default).

    The predicates are null checks and range comparisons, so they are pushed
    into the Parquet scan.
    """
    cols = list(keep) if keep is not None else list(CLEAN_COLUMNS)
    return raw.where(is_complete() & is_in_period(start, end)).select(*cols)


def quarantine_rows(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Raw rows failing a rule, all columns unchanged, plus ``reason``."""
    return (
        raw.select(*RAW_COLUMNS, reject_reason(start, end).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rejects_summary(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per ``file_month``: rows read, rows rejected per rule and rows kept, in one pass."""
    reason = reject_reason(start, end)
    return (
        raw.select("file_month", reason.alias("_r"))
        .groupBy("file_month")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_r") == INCOMPLETE).alias("rows_incomplete"),
            F.count_if(F.col("_r") == OUT_OF_PERIOD).alias("rows_out_of_period"),
            F.count_if(F.col("_r").isNull()).alias("rows_kept"),
        )
        .orderBy("file_month")
    )


def load_clean_trips(spark: SparkSession, paths: Sequence[str], start: str = PERIOD_START,
                     end: str = PERIOD_END, keep: Sequence[str] | None = None) -> DataFrame:
    """Clean trips straight from raw files, without a stored clean table."""
    return clean_rows(read_raw_trips(spark, *paths), start, end, keep)


def ingest_trips(spark: SparkSession, paths: Sequence[str], out: str, start: str = PERIOD_START,
                 end: str = PERIOD_END, quarantine: str | None = None, mode: str = "overwrite",
                 files_per_month: int | None = None) -> None:
    """Validate, merge and clean the raw files and store the clean table as Parquet.

    Every file's stored schema is checked first, so one bad file among many stops the job.
    The table is partitioned by drop-off month and replaced as a whole, so a rerun
    after a failure leaves the same table.  With ``quarantine`` the rejected rows
    are written there as well.

    By default each scan task writes its own rows, with no shuffle; as monthly
    files arrive mostly whole, a task writes mostly one month.  ``files_per_month``
    instead shuffles the rows into that many files per month, spread by each
    row's position in its input split, so that neither a month nor a group of
    identical copies lands on a single task.
    """
    raw = read_raw_trips(spark, *paths, every_file=True)
    clean = clean_rows(raw, start, end).withColumn(PARTITION_COLUMN, month_bucket("dropoff_ts"))
    if files_per_month:
        spread = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_month))
        clean = clean.repartition(F.col(PARTITION_COLUMN), spread)
    clean.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(out)
    if quarantine is not None:
        quarantine_rows(raw, start, end).write.mode(mode).partitionBy("file_month").parquet(quarantine)


def store_files(raw: DataFrame, table: FileTable, files: Sequence[str], start: str = PERIOD_START, end: str = PERIOD_END) -> None:
    """Store the clean trips of the given monthly files in place of what the table holds for those files.

    Use it for a first delivery and for a corrected one alike; loading a file twice leaves the same table.
    """
    wanted = raw.where(F.col(FILE_COLUMN).isin(list(files)))
    table.load(clean_rows(wanted, start, end, keep=[*CLEAN_COLUMNS, FILE_COLUMN]), files)


def read_clean_table(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored clean table with its ten columns; ``months`` prunes drop-off month partitions."""
    df = spark.read.parquet(path)
    if months is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin(list(months)))
    return df.select(*CLEAN_COLUMNS)
