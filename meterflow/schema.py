"""Schemas and fixed parameters of the trip data."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of a raw monthly trip file, in file order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.LongType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("rate_code_id", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.LongType()),
    ("do_location_id", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("file_month", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# The ten columns of a clean trip, in the order of the clean table.
CLEAN_COLUMNS = [
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "passenger_count",
]
CLEAN_SCHEMA = T.StructType([RAW_SCHEMA[c] for c in CLEAN_COLUMNS])

# A clean trip has a value in every one of these columns.
REQUIRED_COLUMNS = list(CLEAN_COLUMNS)

# Both pickup and drop-off must fall in [PERIOD_START, PERIOD_END).
PERIOD_START = "2021-12-01 00:00:00"
PERIOD_END = "2022-03-01 00:00:00"
# The drop-off months of the period, as yyyy-MM labels.
PERIOD_MONTHS = ["2021-12", "2022-01", "2022-02"]

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
PAYMENT_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.LongType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

# Zone ids the hourly wide report gives a column each: perc_PU1 .. perc_PU265.
ZONE_DOMAIN = list(range(1, 266))
# Payment code of a card trip.
CARD = 1
