"""Iterative graph ranking on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.joins import BROADCAST_MAX_ROWS


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w", damping: float = 0.85,
             rel_error: float = 1e-7, max_iter: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph, as ``(node, score)`` with scores summing to 1.

    A node without out-edges spreads its score evenly over all nodes.  Each step
    joins the current scores to the normalised edges and sums the contributions
    per target; the teleport and sink mass come back as one constant,
    ``(1 - sum(contributions)) / N``.  Scores are cached each step and
    checkpointed every ``checkpoint_every`` steps to cut the lineage.

    Stopping: when no score changes by more than ``tol`` relative in a step, the
    step moved the vector by at most ``tol`` in L1 norm, so its L1 distance to
    the fixed point is at most ``tol * damping / (1 - damping)``.  Every score is
    at least ``(1 - damping) / N``, so each score is then within
    ``tol * damping * N / (1 - damping)^2`` relative of the fixed point; ``tol``
    is set from ``rel_error`` by that bound.
    """
    e = edges.groupBy(F.col(src).alias("a"), F.col(dst).alias("b")).agg(F.sum(weight).cast("double").alias("w"))
    e = e.withColumn("p", F.col("w") / F.sum("w").over(Window.partitionBy("a"))).select("a", "b", "p")
    e = e.checkpoint()
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"))
    small = n <= BROADCAST_MAX_ROWS
    tol = rel_error * (1.0 - damping) ** 2 / (damping * n)
    scores = nodes.select("node", F.lit(1.0 / n).alias("score")).cache()
    for step in range(1, max_iter + 1):
        s = F.broadcast(scores) if small else scores
        contrib = (e.join(s.withColumnRenamed("node", "a"), "a", "inner")
                   .groupBy(F.col("b").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        u = nodes.join(contrib, "node", "left").select("node", (F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("u"))
        new = u.select("node", (F.col("u") + (F.lit(1.0) - F.sum("u").over(Window.partitionBy())) / F.lit(n)).alias("score"))
        if step % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.cache()
        old = scores.withColumnRenamed("score", "old")
        change = new.join(old, "node").agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("old"))).first()[0]
        scores.unpersist()
        scores = new
        if change is not None and change < tol:
            break
    return scores
