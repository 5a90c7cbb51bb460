"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; repeated rows are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal.  Partial-aggregated before the shuffle."""
    return df.dropDuplicates()


def repeated_rows(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """Each row occurring more than once, with its number of occurrences; nulls compare equal."""
    from pyspark.sql import functions as F

    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) > 1)
