"""Joins and dimension lookups.

A lookup table is broadcast only after its row count is checked against a
bound; a larger table falls back to a shuffle join, where adaptive execution
can still switch to a broadcast at run time or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import zone_label

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows of ``df``; call it on dimension
    tables, not on fact tables.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_group_totals(counts: DataFrame, totals: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join of per-(group, item) counts to the per-group totals."""
    return counts.join(totals, list(on), "inner")


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence, salts: int = 32) -> DataFrame:
    """Each row of ``df`` with aggregates ``aggs`` of its group, without shuffling a hot group to one task.

    The statistics are aggregated first (partial + final: one row per group).
    For the join back, each fact row gets a salt in ``[0, salts)`` from its
    position in its input partition - identical copies get different salts, and
    a retried task re-reads its split in the same order and gets the same ones -
    and the statistics are repeated once per salt, so even a key or a group of
    copies holding a third of all rows spreads over ``salts`` partitions.  When the statistics are small,
    adaptive execution broadcasts them and the facts are not shuffled at all.
    """
    stats = df.groupBy(*keys).agg(*aggs)
    salted_stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    return salted.join(salted_stats, [*keys, "_salt"], "inner").drop("_salt")


def attach_group_mean(df: DataFrame, keys: Sequence[str], value: str, mean_as: str | None = None,
                      salts: int = 32) -> DataFrame:
    """Each row with the mean of ``value`` over its group (see :func:`attach_group_stats`)."""
    mean_as = mean_as or f"group_avg_{value}"
    return attach_group_stats(df, keys, [F.avg(value).alias(mean_as)], salts)


def join_metrics(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Chained inner equi-joins of per-key results."""
    return reduce(lambda a, b: a.join(b, list(on), "inner"), frames)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum; ties give several rows."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(value).over(w)).where(F.col(value) == F.col("_max")).drop("_max")


def zone_labels(zones: DataFrame) -> DataFrame:
    """``(zone_id, label)`` for every zone row."""
    return zones.select("zone_id", zone_label("borough", "zone", "service_zone").alias("label"))


def lookup_zone(df: DataFrame, id_col: str, zones: DataFrame, label_as: str = "label",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the label of the zone ``id_col`` names; null for an id missing from ``zones``."""
    labels = zone_labels(zones).withColumnRenamed("zone_id", "_zid").withColumnRenamed("label", label_as)
    labels = broadcast_if_small(labels, max_rows)
    return df.join(labels, F.col(id_col) == F.col("_zid"), "left").drop("_zid")


def lookup_payment(df: DataFrame, code_col: str, payment_types: DataFrame, label_as: str = "label",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the payment label of ``code_col``; null for a code without entry."""
    labels = payment_types.select(F.col("payment_type").alias("_code"), F.col("label").alias(label_as))
    labels = broadcast_if_small(labels, max_rows)
    return df.join(labels, F.col(code_col) == F.col("_code"), "left").drop("_code")
