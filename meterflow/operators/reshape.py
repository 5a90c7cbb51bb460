"""Long-to-wide reshaping over a fixed, explicit domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_dense(df: DataFrame, keys: Sequence[str], category: str, value: str, domain: Sequence[int],
                prefix: str, fill: float = 0.0) -> DataFrame:
    """One column ``<prefix><c>`` per member ``c`` of ``domain``, zero-filled.

    The rows of a group are folded into a ``map<category, value>`` (bounded by the
    domain size) and the columns are map lookups in a single projection, which is
    cheaper than ``pivot`` over a wide domain.  Categories outside the domain are
    dropped from the columns only.
    """
    grouped = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(category), F.col(value)))).alias("_m")
    )
    cols = [f"coalesce(_m[{c!r}], CAST({fill!r} AS DOUBLE)) AS `{prefix}{c}`" for c in domain]
    return grouped.selectExpr(*[f"`{k}`" for k in keys], *cols)


def pivot_ranked(df: DataFrame, keys: Sequence[str], rank: str, measures: Sequence[tuple[str, str]], k: int) -> DataFrame:
    """``k`` ranked rows per key to one row with ``k`` columns per measure.

    ``measures`` pairs a source column with a column-name template holding ``{i}``,
    e.g. ``("label", "DO{i}")``; columns come measure by measure, rank by rank.  A
    missing rank gives nulls.
    """
    aggs = []
    for src, template in measures:
        for i in range(1, k + 1):
            aggs.append(F.max(F.when(F.col(rank) == i, F.col(src))).alias(template.format(i=i)))
    return df.groupBy(*keys).agg(*aggs)
