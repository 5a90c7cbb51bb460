"""Ranks, sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = str | Column


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order], rank_as: str = "rank") -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w).cast("bigint"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order], k: int,
                    rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank.

    Spark plans a ``WindowGroupLimit`` before the shuffle, so each task sends at
    most ``k`` rows per group to the window.
    """
    return rank_in_group(df, keys, order, rank_as).where(F.col(rank_as) <= k)


def sort_by_period(df: DataFrame, period: str) -> DataFrame:
    """Ascending sort of a report on its period label; label order is time order.

    See :func:`sort_report`.
    """
    return sort_report(df, F.col(period).asc())


def sort_report(df: DataFrame, *orders: Order) -> DataFrame:
    """Sort a report whose rows are bounded by its periods and keys, never by the number of trips.

    The rows are gathered into one partition and sorted there.  A global
    ``orderBy`` would first sample its input to choose range boundaries; for an
    aggregated result that pass costs more than the sort, and the aggregation
    before the gather stays parallel.  Use ``sort_multi_key`` for large outputs.
    """
    return df.repartition(1).sortWithinPartitions(*orders)


def sort_multi_key(df: DataFrame, *orders: Order) -> DataFrame:
    """Global sort on several keys, for example day ascending then count descending."""
    return df.orderBy(*orders)
