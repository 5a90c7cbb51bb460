"""Arithmetic helpers that stay null-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.try_divide(_col(num), _col(den))


def deviation_math(x: ColumnOrName, mean: ColumnOrName, n: ColumnOrName | None = None) -> Column:
    """Squared deviation ``(x - mean)^2``, or its root-mean ``sqrt(sum/n)`` form when ``n`` is given.

    With ``n``, ``x`` is read as a sum of squared deviations.
    """
    if n is None:
        return F.pow(_col(x) - _col(mean), F.lit(2.0))
    return F.sqrt(F.try_divide(_col(x), _col(n)))
