"""The trip flow graph: zones as nodes, trips as weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.graph import pagerank
from meterflow.operators.ranking import sort_report
from meterflow.plans import inputs
from meterflow.session import checkpoint_root


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones with an edge per (pickup, drop-off) pair weighted by its trips."""
    edges = trips.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("zone_id"), "score").transform(sort_report, "zone_id")


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank score of every zone id seen in the clean trips."""
    checkpoint_root(spark)
    return flow_rank(inputs.clean_trips(spark, tables_dir))
