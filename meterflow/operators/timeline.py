"""Sweeps along time that no busy key or day can turn into one long task.

Each works in two levels.  Changes at the same moment are added up first, so
copies and rush hours shrink to one row per moment.  Then every stretch of
``slot_seconds`` is swept on its own, and only its summary - a few figures -
takes part in the sweep over a key's stretches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import duration_seconds, ntz_literal

_EPOCH = "1970-01-01 00:00:00"


def time_slot(at: str, seconds: int) -> Column:
    """The number of the stretch of the given length that a moment lies in."""
    return F.floor(duration_seconds(ntz_literal(_EPOCH), at) / F.lit(seconds)).cast("bigint")


def running_extremes(changes: DataFrame, keys: Sequence[str], at: str, change: str, totals: Sequence[str] = (),
                     slot_seconds: int = 900) -> DataFrame:
    """Per key: the highest running sum of ``change``, its first moment, and the lowest running sum.

    The sum starts at zero, and changes at one moment take effect together.
    Columns: the keys, ``highest``, ``highest_at``, ``lowest`` and the sums of ``totals``.
    """
    zero = ntz_literal(_EPOCH)
    moments = changes.groupBy(*keys, at).agg(F.sum(change).alias("_change"), *[F.sum(c).alias(c) for c in totals])
    moments = moments.withColumn("_slot", time_slot(at, slot_seconds))
    level = F.sum("_change").over(Window.partitionBy(*keys, "_slot").orderBy(at))
    # The earlier of two equal levels has the greater distance back from the epoch's side.
    slots = (
        moments.withColumn("_level", level).groupBy(*keys, "_slot")
        .agg(F.sum("_change").alias("_change"), F.max(F.struct("_level", (zero - F.col(at)).alias("_back"))).alias("_high"),
             F.min("_level").alias("_low"), *[F.sum(c).alias(c) for c in totals])
    )
    before = F.coalesce(F.sum("_change").over(
        Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    high = F.struct((F.col("_before") + F.col("_high._level")).alias("level"), F.col("_high._back").alias("back"))
    return (
        slots.withColumn("_before", before).groupBy(*keys)
        .agg(F.max(high).alias("_high"), F.min(F.col("_before") + F.col("_low")).alias("lowest"), *[F.sum(c).alias(c) for c in totals])
        .select(*keys, F.col("_high.level").alias("highest"), (zero - F.col("_high.back")).alias("highest_at"), "lowest", *totals)
    )


def close_chains(rows: DataFrame, keys: Sequence[str], at: str, gap_seconds: int, slot_seconds: int = 3600) -> DataFrame:
    """Per key the chains of rows in which each follows the one before within ``gap_seconds``.

    Columns: the keys, ``first_at``, ``last_at`` and ``n``, the rows of the chain.  Chains are
    found within each stretch of time, then joined over its edges; as chains lie
    apart by the gap, a key never has more of them than the calendar has room for.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))

    def joined(parts: DataFrame, by: Sequence[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("first_at")
        opens = F.coalesce(F.col("first_at") - F.lag("last_at").over(order) > gap, F.lit(True))
        return (
            parts.withColumn("_opens", opens.cast("int")).withColumn("_chain", F.sum("_opens").over(order))
            .groupBy(*by, "_chain").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"))
            .drop("_chain")
        )

    moments = rows.groupBy(*keys, F.col(at).alias("first_at")).agg(F.count(F.lit(1)).alias("n")).withColumn("last_at", F.col("first_at"))
    within = joined(moments.withColumn("_slot", time_slot("first_at", slot_seconds)), [*keys, "_slot"])
    return joined(within.drop("_slot"), keys)
