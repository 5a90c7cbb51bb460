"""Grouped aggregates.  Every aggregate here is a declarative Spark aggregate
with a partial (map-side) and a final phase, so a hot key is combined inside
each task before the shuffle and never lands on one task as raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Key = str | Column


def group_sums(df: DataFrame, keys: Sequence[Key], values: Sequence[str], count_as: str = "n") -> DataFrame:
    """Sum of each column of ``values`` (as ``sum_<col>``) and a row count per key."""
    aggs = [F.sum(v).alias(f"sum_{v}") for v in values]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_as))


def group_counts(df: DataFrame, keys: Sequence[Key], count_as: str = "n") -> DataFrame:
    """Row count per single or composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))


def group_mean(df: DataFrame, keys: Sequence[Key], values: Sequence[str]) -> DataFrame:
    """Mean of each column of ``values`` (as ``avg_<col>``) per key."""
    return df.groupBy(*keys).agg(*[F.avg(v).alias(f"avg_{v}") for v in values])


def group_stddev_pop(df: DataFrame, keys: Sequence[Key], values: Sequence[str]) -> DataFrame:
    """Population standard deviation ``sqrt(sum((x - mean)^2) / n)`` per key, in one pass; 0 for one row."""
    return df.groupBy(*keys).agg(*[F.stddev_pop(v).alias(f"stddev_{v}") for v in values])


def ratio_of_sums(a: str, b: str, c: str) -> Column:
    """Aggregate ``sum(a) / (sum(b) - sum(c))``; null when the denominator is 0."""
    return F.try_divide(F.sum(a), F.sum(b) - F.sum(c))


def group_ratio_of_sums(df: DataFrame, keys: Sequence[Key], a: str, b: str, c: str,
                        ratio_as: str = "ratio", count_as: str = "n") -> DataFrame:
    """``sum(a) / (sum(b) - sum(c))`` and the row count per key."""
    return df.groupBy(*keys).agg(ratio_of_sums(a, b, c).alias(ratio_as), F.count(F.lit(1)).alias(count_as))


def share_of_group(df: DataFrame, keys: Sequence[str], category: str, count_as: str = "n",
                   total_as: str = "group_n", share_as: str = "share") -> DataFrame:
    """Each category's count, its group's count and the share ``n / group_n``.

    Counts are taken first, so the window that adds the group total runs over one
    row per (group, category), not over the fact rows.
    """
    counts = group_counts(df, [*keys, category], count_as)
    w = Window.partitionBy(*keys)
    return (
        counts.withColumn(total_as, F.sum(count_as).over(w))
        .withColumn(share_as, F.col(count_as) / F.col(total_as))
    )


def group_mode(df: DataFrame, keys: Sequence[str], value: str, mode_as: str | None = None,
               count_as: str = "mode_n") -> DataFrame:
    """The most frequent ``value`` per key, the lowest value winning ties, with its count and a tie flag.

    Counting per (key, value) is partial-aggregated; the pick runs over those
    counts only.  The window and the final aggregate share one partitioning by key.
    """
    mode_as = mode_as or value
    counts = group_counts(df, [*keys, value], "_n")
    w = Window.partitionBy(*keys)
    top = counts.withColumn("_max", F.max("_n").over(w)).where(F.col("_n") == F.col("_max"))
    return top.groupBy(*keys).agg(
        F.min(value).alias(mode_as),
        F.max("_max").alias(count_as),
        (F.count(F.lit(1)) > 1).alias("tied"),
    )


def collect_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                    as_name: str = "items") -> DataFrame:
    """A group's rows gathered into an array of structs sorted by ``order``.

    Only for bounded groups: collect after aggregating, never over raw fact rows.
    """
    fields = [*order, *[v for v in values if v not in order]]
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(as_name))
