"""Text, array and map expressions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed(x: ColumnOrName, decimals: int = 6) -> Column:
    """A number as text with exactly ``decimals`` places, rounded half away from zero.

    Rounding works on the decimal value of the double, as Java's formatter does;
    a null stays null instead of becoming the text ``null``.
    """
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))


def encode_pairs(k: ColumnOrName, v: ColumnOrName, decimals: int | None = 6) -> Column:
    """``k:v`` text for one pair; the value with fixed decimals unless ``decimals`` is None."""
    value = _col(v).cast("string") if decimals is None else format_fixed(v, decimals)
    return F.concat_ws(":", _col(k).cast("string"), value)


def decode_pairs(items: ColumnOrName) -> Column:
    """An array of ``k:v`` texts back to ``map<bigint,double>``."""
    text_map = F.str_to_map(F.array_join(_col(items), ","), F.lit(","), F.lit(":"))
    return F.transform_values(
        F.transform_keys(text_map, lambda k, v: k.cast("bigint")), lambda k, v: v.cast("double")
    )


def array_to_text(arr: ColumnOrName, sep: str | None = None) -> Column:
    """Render an array as ``[a, b]``, or join its items with ``sep``."""
    c = _col(arr)
    if sep is None:
        return c.cast("string")
    return F.array_join(c, sep)


def array_element(arr: ColumnOrName, i: int | Column) -> Column:
    """1-based element access; null past the end instead of an error."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.try_element_at(_col(arr), idx)


def null_to_zero(x: ColumnOrName) -> Column:
    """A missing measure read as 0.0."""
    return F.coalesce(_col(x).cast("double"), F.lit(0.0))


def cast_values(c: ColumnOrName, type_name: str, checked: bool = True) -> Column:
    """Cast a column; ``checked`` gives null where the value does not fit."""
    col = _col(c)
    return col.try_cast(type_name) if checked else col.cast(type_name)


def zone_label(borough: ColumnOrName = "borough", zone: ColumnOrName = "zone",
               service_zone: ColumnOrName = "service_zone") -> Column:
    """``borough,zone,service_zone`` with the text unchanged and a null part written as empty."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (borough, zone, service_zone)]
    return F.concat_ws(",", *parts)
