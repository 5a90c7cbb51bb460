"""Small, made-up trip tables for hand-checked tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schema import RAW_COLUMNS, RAW_SCHEMA

CASE_COLUMNS = ["pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "payment_type", "fare_amount",
                "tip_amount", "tolls_amount", "total_amount", "passenger_count"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Made-up trips covering ties, a short day, a null, an unknown zone and a zero denominator.
HAND_CASE = [
    ("2021-12-31 23:05:00", "2021-12-31 23:20:00", 1, 10, 1, 8.0, 2.0, 0.0, 10.0, 1.0),
    ("2021-12-31 23:10:00", "2021-12-31 23:40:00", 1, 10, 1, 34.0, 6.0, 5.0, 45.0, 3.0),
    ("2021-12-31 23:15:00", "2021-12-31 23:30:00", 2, 30, 2, 12.0, 0.0, 0.0, 12.0, 1.0),
    ("2021-12-31 23:20:00", "2021-12-31 23:45:00", 265, 20, 2, 20.0, 0.0, 0.0, 20.0, 2.0),
    ("2022-01-15 08:00:00", "2022-01-15 08:10:00", 3, 999, 1, 0.0, 0.0, 5.0, 5.0, 1.0),
    ("2022-01-31 23:50:00", "2022-02-01 00:10:00", 4, 10, 1, 15.0, 5.0, 0.0, 20.0, 2.0),
    ("2022-02-10 12:00:00", "2022-02-10 12:10:00", 4, 10, 1, 9.0, 1.0, 0.0, 10.0, None),
    ("2022-02-28 23:50:00", "2022-03-01 00:00:00", 4, 10, 1, 9.0, 1.0, 0.0, 10.0, 1.0),
]


def raw_rows(spark: SparkSession, rows, file_month: str | None = None, **extra) -> DataFrame:
    """Raw twenty-column rows from ten-column tuples; other columns null unless given in ``extra``."""
    data = []
    for r in rows:
        values = dict(zip(CASE_COLUMNS, r))
        values["pickup_ts"] = ts(values["pickup_ts"])
        values["dropoff_ts"] = ts(values["dropoff_ts"])
        values["file_month"] = file_month or values["pickup_ts"].strftime("%Y-%m")
        values.update(extra)
        data.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(data, RAW_SCHEMA)


def synthetic_zones(spark: SparkSession) -> DataFrame:
    """Zones 1..265 with invented names; 57 repeats the label of 50."""
    ids = spark.range(1, 266).select(F.col("id").alias("zone_id"))
    return ids.select(
        "zone_id",
        F.concat(F.lit("B"), (F.col("zone_id") % 7).cast("string")).alias("borough"),
        F.when(F.col("zone_id") == 57, F.lit("Zone 50")).otherwise(
            F.concat(F.lit("Zone "), F.col("zone_id").cast("string"))).alias("zone"),
        F.when(F.col("zone_id") % 7 == 1, F.lit("Core")).otherwise(F.lit("Outer")).alias("service_zone"),
    )


def write_tables(spark: SparkSession, folder: str, raw: DataFrame, zones: DataFrame | None = None) -> str:
    """Write a table folder with trip_records, zones and payment_types."""
    raw.coalesce(1).write.mode("overwrite").parquet(f"{folder}/trip_records.parquet")
    (zones if zones is not None else synthetic_zones(spark)).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/zones.parquet")
    pay = spark.createDataFrame([(1, "card"), (2, "cash"), (3, "no charge"), (4, "dispute"), (5, "unknown"),
                                 (6, "voided trip")], "payment_type bigint, label string")
    pay.coalesce(1).write.mode("overwrite").parquet(f"{folder}/payment_types.parquet")
    return folder
