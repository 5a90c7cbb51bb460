"""Time buckets over wall-clock timestamps.

``date_format`` and ``timestampdiff`` route ``timestamp_ntz`` values through the
session time zone, which moves a wall-clock time that falls into a daylight
saving gap.  These helpers cut labels from the zone-free text form
``yyyy-MM-dd HH:mm:ss`` and take durations from timestamp differences, so a
report reads the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text; folds to a constant."""
    return F.lit(text).cast("timestamp_ntz")


def _text(ts: ColumnOrName) -> Column:
    return _col(ts).cast("timestamp_ntz").cast("string")


def month_bucket(ts: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """Month label of a timestamp: ``yyyy-MM`` (2021-12) or ``y/MM`` (2021/12)."""
    text = _text(ts)
    if pattern == "yyyy-MM":
        return F.substring(text, 1, 7)
    if pattern in ("y/MM", "yyyy/MM"):
        return F.concat(F.substring(text, 1, 4), F.lit("/"), F.substring(text, 6, 2))
    raise ValueError(f"unsupported month pattern {pattern!r}")


def day_bucket(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp as a ``DATE``."""
    return _col(ts).cast("timestamp_ntz").cast("date")


def day_label(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.substring(_text(ts), 1, 10)


def hour_bucket(ts: ColumnOrName, pattern: str = "yyyy-MM-dd-HH") -> Column:
    """Calendar hour label: ``yyyy-MM-dd-HH`` or ``yyyy-MM-dd HH``."""
    text = _text(ts)
    if pattern == "yyyy-MM-dd-HH":
        sep = "-"
    elif pattern in ("yyyy-MM-dd HH", "y-MM-dd HH"):
        sep = " "
    else:
        raise ValueError(f"unsupported hour pattern {pattern!r}")
    return F.concat(F.substring(text, 1, 10), F.lit(sep), F.substring(text, 12, 2))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Hour of day 0..23 as ``bigint``."""
    return F.hour(_col(ts).cast("timestamp_ntz")).cast("bigint")


def weekday(ts: ColumnOrName) -> Column:
    """ISO weekday, 1 (Monday) to 7 (Sunday), as ``bigint``."""
    return (F.weekday(day_bucket(ts)) + 1).cast("bigint")


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return (_col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")).cast("bigint")


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """An instant as its UTC wall-clock time, cut to whole seconds, as ``timestamp_ntz``.

    A ``timestamp_ntz`` input is only cut to whole seconds.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = duration_seconds(epoch, ts)
    instant = F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000)).cast("bigint")
    seconds = F.when(F.typeof(_col(ts)) == "timestamp_ntz", wall).otherwise(instant)
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


_MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def month_name(n: ColumnOrName) -> Column:
    """English name of a month number 1..12; null for any other value."""
    c = _col(n)
    # The range check wraps the lookup: element_at on a literal array does not give null for a null index.
    names = F.array(*[F.lit(m) for m in _MONTH_NAMES])
    return F.when((c >= 1) & (c <= 12), F.element_at(names, c.cast("int")))


# Grouping keys.  Formatting a timestamp as text costs more per row than integer
# arithmetic, so aggregations group on these keys and label only their results.
_EPOCH = "1970-01-01 00:00:00"


def month_key(ts: ColumnOrName) -> Column:
    """``year * 100 + month`` of a timestamp, as ``int``; orders like the month."""
    c = _col(ts).cast("timestamp_ntz")
    return F.year(c) * 100 + F.month(c)


def month_label(key: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """The label of a :func:`month_key`: ``yyyy-MM`` or ``y/MM``."""
    k = _col(key)
    sep = {"yyyy-MM": "-", "y/MM": "/", "yyyy/MM": "/"}[pattern]
    return F.format_string(f"%04d{sep}%02d", (k / 100).cast("int"), k % 100)


def hour_key(ts: ColumnOrName) -> Column:
    """Whole hours since 1970-01-01 00:00 wall-clock time, as ``bigint``; orders like the hour."""
    seconds = (_col(ts).cast("timestamp_ntz") - ntz_literal(_EPOCH)).cast("bigint")
    return F.floor(seconds / F.lit(3600)).cast("bigint")


def hour_label(key: ColumnOrName, pattern: str = "yyyy-MM-dd-HH") -> Column:
    """The label of an :func:`hour_key`: ``yyyy-MM-dd-HH`` or ``yyyy-MM-dd HH``."""
    start = ntz_literal(_EPOCH) + F.make_dt_interval(F.lit(0), _col(key).cast("int"))
    return hour_bucket(start, pattern)
