"""Projections and row filters.  All are plain predicates that Catalyst pushes
into the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import ntz_literal


def filter_payment(trips: DataFrame, code: int = 1, column: str = "payment_type") -> DataFrame:
    """Rows whose payment code equals ``code``."""
    return trips.where(F.col(column) == F.lit(code))


def in_period(column: str, start: str, end: str) -> Column:
    """Predicate ``start <= column < end`` on a wall-clock timestamp column."""
    c = F.col(column)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def filter_period(df: DataFrame, time_cols: Sequence[str], start: str, end: str) -> DataFrame:
    """Rows whose every column of ``time_cols`` lies in ``[start, end)``."""
    cond = F.lit(True)
    for c in time_cols:
        cond = cond & in_period(c, start, end)
    return df.where(cond)


def complete(required: Sequence[str]) -> Column:
    """Predicate: no null in any of ``required``."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a value in each column of ``required``."""
    return df.where(complete(required))


def select_series(report: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Narrow a report to its period key and the chosen measures."""
    return report.select(key, *measures)


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in ``order`` when given, so that the result is repeatable.

    With an order Spark plans a ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those reach the final merge.
    """
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def first_rows_by_time(df: DataFrame, n: int, order: Sequence[str], time_col: str) -> DataFrame:
    """The first ``n`` rows in ``order``, whose leading column is the wall-clock timestamp ``time_col``.

    An ordered take merges the top ``n`` rows of every input partition in one
    task, which grows with the number of partitions.  Rows are first counted per
    hour of ``time_col`` (partial aggregation, one row per hour); the first hour by
    which ``n`` rows have occurred gives a cut-off, and only rows before its end
    - a filter pushed into the scan - enter the ordered take.
    """
    if not order or order[0] != time_col:
        raise ValueError("the order must start with time_col")
    hour = F.substring(F.col(time_col).cast("timestamp_ntz").cast("string"), 1, 13)
    hist = df.select(hour.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    running = hist.withColumn("_cum", F.sum("_c").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)))
    cut = running.where(F.col("_cum") >= n).agg(F.min("_h")).first()[0]
    if cut is None:
        return limit_rows(df, n, order)
    end = F.lit(f"{cut}:00:00").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    return limit_rows(df.where(F.col(time_col) < end), n, order)
