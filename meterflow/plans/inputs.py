"""The inputs of every query: raw rows, clean trips and the two lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.ingest import load_clean_trips
from meterflow.sources.scan import read_payment_types, read_raw_trips, read_zones, table_path, trip_paths


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw trip rows with the twenty declared columns."""
    return read_raw_trips(spark, *trip_paths(tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Clean trips: the ten clean columns, or the raw columns named in ``keep``."""
    return load_clean_trips(spark, trip_paths(tables_dir), keep=keep)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, table_path(tables_dir, "zones"))


def payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payment_types(spark, table_path(tables_dir, "payment_types"))
