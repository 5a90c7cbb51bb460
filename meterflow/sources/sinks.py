"""Report sinks.  Executors write; nothing passes through the driver.

Reports are aggregated and small (one row per month, hour or day), so the
single-file sinks coalesce them to one partition; the clean-table and
quarantine writers never do.  Every sink replaces earlier output at its path
by default (Spark's ``overwrite`` save mode); pass ``mode="errorifexists"`` to
refuse instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.text import format_fixed


# Spark's CSV writer trims leading and trailing spaces by default; zone names carry such spaces.
_UNCHANGED_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def sink_csv(df: DataFrame, path: str, single_file: bool = True, sep: str = ",", mode: str = "overwrite") -> None:
    """Comma-separated file(s) with a header, replacing earlier output."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("sep", sep)
     .options(**_UNCHANGED_TEXT).csv(path))


def _fixed_columns(df: DataFrame, decimals: int | None, exclude: Sequence[str]) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if decimals is not None and f.name not in exclude and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = format_fixed(c, decimals)
        cols.append(c.alias(f.name))
    return cols


def report_frame(df: DataFrame, headers: Sequence[str] | None = None, decimals: int | None = None,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """The report with display headers and fixed-decimal numbers, ready to write."""
    out = df.select(*_fixed_columns(df, decimals, exclude))
    if headers is not None:
        if len(headers) != len(out.columns):
            raise ValueError(f"{len(headers)} headers for {len(out.columns)} columns")
        out = out.toDF(*headers)
    return out


def sink_report_csv(df: DataFrame, path: str, headers: Sequence[str] | None = None, decimals: int | None = None,
                    exclude: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Semicolon-separated report in one file with display headers, replacing earlier output.

    Doubles are written with ``decimals`` places when given (half away from zero),
    otherwise in full precision; nulls are empty fields.
    """
    out = report_frame(df, headers, decimals, exclude)
    (out.coalesce(1).write.mode(mode).option("header", True).option("sep", ";")
     .option("nullValue", "").option("emptyValue", "").options(**_UNCHANGED_TEXT).csv(path))


def sink_text(df: DataFrame, path: str, line: Column, mode: str = "overwrite") -> None:
    """One text line per row, built by the ``line`` expression."""
    df.select(line.alias("value")).coalesce(1).write.mode(mode).text(path)


def sink_documents(df: DataFrame, target: str, format: str = "json", mode: str = "overwrite", **options: str) -> None:
    """One flat document per row in a collection that each run replaces.

    JSON Lines by default; any installed connector works through ``format`` and
    ``options`` (for example a document-store format with its collection option).
    """
    writer = df.write.mode(mode).format(format)
    if format == "json":
        # Every document carries every field, null or not.
        writer = writer.option("ignoreNullFields", "false")
    for k, v in options.items():
        writer = writer.option(k, v)
    if format in ("json", "parquet", "csv", "text", "orc"):
        writer.save(target)
    else:
        writer.save()


def tuple_text(*parts: Column) -> Column:
    """Scala-tuple style text ``(a,(b,c))`` from the given columns: first, then the rest nested."""
    texts = [F.coalesce(p.cast("string"), F.lit("null")) for p in parts]
    if len(texts) == 1:
        return F.concat(F.lit("("), texts[0], F.lit(")"))
    rest = F.concat_ws(",", *texts[1:])
    return F.concat(F.lit("("), texts[0], F.lit(",("), rest, F.lit("))"))
