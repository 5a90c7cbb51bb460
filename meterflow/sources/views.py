"""Exposing tables and intermediate results to SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.joins import broadcast_if_small, zone_labels


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword frame available as ``{name}``; no session-wide view is left behind."""
    return spark.sql(sql, **tables)


def register_views(**tables: DataFrame) -> None:
    """Register each frame as a session temporary view under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_zone_label_function(spark: SparkSession, zones: DataFrame, name: str = "zone_label",
                                 view: str = "zone_label_lookup") -> None:
    """A SQL function ``name(id STRING) -> STRING`` giving a zone's label, null for an unknown id.

    The body is a scalar subquery over a view of the labels; Catalyst turns each
    call into a left join with that small view (broadcast after a size check),
    so no Python worker is involved.
    """
    broadcast_if_small(zone_labels(zones)).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id STRING) RETURNS STRING "
        f"RETURN (SELECT max(label) FROM {view} WHERE zone_id = CAST(id AS BIGINT))"
    )
