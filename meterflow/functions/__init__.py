"""Column expressions used by the reports.

All are built-in Spark expressions, so they run inside whole-stage code
generation.  Time functions never depend on the session time zone: trip times
are wall-clock ``timestamp_ntz`` values and their labels are cut from the
canonical text form or from extracted fields.
"""

from meterflow.functions.time import (
    day_bucket,
    day_label,
    duration_seconds,
    hour_bucket,
    hour_of_day,
    month_bucket,
    month_name,
    ntz_literal,
    utc_wall_clock,
    weekday,
)
from meterflow.functions.text import (
    array_element,
    array_to_text,
    cast_values,
    decode_pairs,
    encode_pairs,
    format_fixed,
    null_to_zero,
    zone_label,
)
from meterflow.functions.math import deviation_math, safe_ratio

__all__ = [
    "array_element",
    "array_to_text",
    "cast_values",
    "day_bucket",
    "day_label",
    "decode_pairs",
    "deviation_math",
    "duration_seconds",
    "encode_pairs",
    "format_fixed",
    "hour_bucket",
    "hour_of_day",
    "month_bucket",
    "month_name",
    "ntz_literal",
    "null_to_zero",
    "safe_ratio",
    "utc_wall_clock",
    "weekday",
    "zone_label",
]
