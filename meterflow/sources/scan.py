"""Reading trip files and lookup tables with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.time import utc_wall_clock
from meterflow.operators.sets import union_batches
from meterflow.schema import PAYMENT_TYPES_SCHEMA, RAW_SCHEMA, ZONES_SCHEMA

# Stored types a declared type also accepts; they are converted on conform.
_ACCEPTED = {
    T.TimestampNTZType(): (T.TimestampType(),),
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(),),
}


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with an unusable type."""


def check_schema(actual: T.StructType, expected: T.StructType, where: str = "input") -> None:
    """Raise ``SchemaMismatch`` naming every missing or mistyped column."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
            continue
        got = found[f.name]
        if got != f.dataType and got not in _ACCEPTED.get(f.dataType, ()):
            problems.append(f"column {f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def conform_schema(df: DataFrame, mapping: Mapping[str | int, tuple[str, T.DataType]] | T.StructType) -> DataFrame:
    """Pick columns by name or position and give them the declared names and types.

    ``mapping`` is a ``StructType`` (columns by name) or a mapping from a source
    name or 0-based position to ``(name, type)``.  Zoned timestamps become UTC
    wall-clock ``timestamp_ntz`` values.
    """
    if isinstance(mapping, T.StructType):
        items = [(f.name, (f.name, f.dataType)) for f in mapping.fields]
    else:
        items = list(mapping.items())
    cols = []
    for src, (name, dtype) in items:
        c = F.col(df.columns[src]) if isinstance(src, int) else F.col(src)
        src_type = df.schema[df.columns[src] if isinstance(src, int) else src].dataType
        if isinstance(dtype, T.TimestampNTZType) and isinstance(src_type, T.TimestampType):
            c = utc_wall_clock(c)
        elif src_type != dtype:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def scan_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one or more Parquet paths (files or folders, local or distributed)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def file_schemas(spark: SparkSession, path: str, at_once: int = 16) -> dict[str, T.StructType]:
    """The stored schema of every Parquet file at or below ``path``, partition columns included.

    Spark tasks read the footers, several files at a time; only schemas reach the driver.
    """
    whole = spark.read.parquet(path)
    files = [unquote(f) for f in whole.inputFiles()]
    if len(files) < 2:
        return {f: whole.schema for f in files}
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(files, pool.map(lambda f: spark.read.option("basePath", path).parquet(f).schema, files)))


def check_trip_files(spark: SparkSession, folder: str) -> None:
    """Raise ``SchemaMismatch`` naming the first raw trip file in ``folder`` with a missing or mistyped column; no files are fine."""
    if spark.read.schema(RAW_SCHEMA).parquet(folder).inputFiles():
        for file, schema in file_schemas(spark, folder).items():
            check_schema(schema, RAW_SCHEMA, where=file)


def read_raw_trips(spark: SparkSession, *paths: str, validate: bool = True, every_file: bool = False) -> DataFrame:
    """Raw trip rows of all ``paths`` with the declared twenty-column schema.

    With ``validate`` the stored schema of one file of each path is checked first (footer
    metadata only), so a missing or mistyped column fails the job instead of
    reading as null; ``every_file`` checks all files and names the bad one.  The
    rows come from a single scan, unless files store a column in different
    accepted types: then from one scan for each way of storing them.
    """
    if not validate:
        return scan_parquet(spark, *paths, schema=RAW_SCHEMA)
    if every_file:
        alike: dict[str, tuple[T.StructType, str, list[str]]] = {}
        for path in paths:
            for file, schema in file_schemas(spark, path).items():
                check_schema(schema, RAW_SCHEMA, where=file)
                stored_as = T.StructType([schema[name] for name in RAW_SCHEMA.names])
                alike.setdefault(f"{stored_as.simpleString()} {path}", (stored_as, path, []))[2].append(file)
        if len({kind.simpleString() for kind, *_ in alike.values()}) > 1:
            scans = [conform_schema(spark.read.option("basePath", path).schema(kind).parquet(*files), RAW_SCHEMA)
                     for kind, path, files in alike.values()]
            return union_batches(scans)
    stored = spark.read.parquet(*paths)
    if len(paths) == 1:
        check_schema(stored.schema, RAW_SCHEMA, where=paths[0])
    else:
        for p in paths:
            check_schema(spark.read.parquet(p).schema, RAW_SCHEMA, where=p)
    if stored.schema == RAW_SCHEMA:
        return scan_parquet(spark, *paths, schema=RAW_SCHEMA)
    return conform_schema(stored, RAW_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup ``(zone_id, borough, zone, service_zone)``."""
    return conform_schema(spark.read.parquet(path), ZONES_SCHEMA)


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """The payment lookup ``(payment_type, label)``."""
    return conform_schema(spark.read.parquet(path), PAYMENT_TYPES_SCHEMA)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trip_paths(tables_dir: str) -> Sequence[str]:
    """The raw trip input of a table folder."""
    return [table_path(tables_dir, "trip_records")]
