"""Replacing a delivered file, and schema checks of every file, on made-up trips."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA
from meterflow.sources.file_table import FILE_COLUMN, FileTable
from meterflow.sources.ingest import ingest_trips, read_clean_table, store_files
from meterflow.sources.scan import SchemaMismatch, file_schemas
from tests.builders import HAND_CASE, raw_rows

SCHEMA = T.StructType([*CLEAN_SCHEMA, RAW_SCHEMA[FILE_COLUMN]])


def rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


@pytest.fixture()
def stored_files(spark, scratch):
    """A table with December's and January's files; the December file holds a January trip."""
    table = FileTable(spark, scratch, SCHEMA)
    raw = raw_rows(spark, HAND_CASE[:5], "2021-12").unionByName(raw_rows(spark, HAND_CASE[4:7], "2022-01"))
    store_files(raw, table, ["2021-12", "2022-01"])
    return table


def test_correction_replaces_one_file_only(spark, stored_files):
    before = rows(stored_files)
    assert len(before) == 7
    correction = raw_rows(spark, HAND_CASE[5:7], "2022-01").fillna({"passenger_count": 1.0})
    store_files(correction, stored_files, ["2022-01"])
    after = rows(stored_files)
    assert [r for r in after if r[-1] == "2021-12"] == [r for r in before if r[-1] == "2021-12"]
    assert [r[-2] for r in after if r[-1] == "2022-01"] == [1.0, 2.0] or [r[-2] for r in after if r[-1] == "2022-01"] == [2.0, 1.0]
    store_files(correction, stored_files, ["2022-01"])
    assert rows(stored_files) == after


def test_failed_replacement_leaves_the_table(spark, stored_files):
    before, version = rows(stored_files), stored_files.read()
    broken = raw_rows(spark, HAND_CASE, "2022-01").withColumn(
        "fare_amount", F.when(F.col("payment_type") == 2, F.raise_error(F.lit("unreadable")).cast("double")).otherwise(F.col("fare_amount")))
    with pytest.raises(Exception, match="unreadable"):
        store_files(broken, stored_files, ["2022-01"])
    assert rows(stored_files) == before
    # A version that was begun but never finished doesn't count either.
    spark.range(1).selectExpr("'2022-01' file", "'none' load").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{stored_files.path}/versions/9")
    assert rows(stored_files) == before
    store_files(raw_rows(spark, HAND_CASE[:0], "2022-01"), stored_files, ["2022-01"])
    assert {r[-1] for r in rows(stored_files)} == {"2021-12"}
    assert version.count() == 7  # a reader that began earlier keeps its files


def test_rows_of_other_files_are_refused(spark, stored_files):
    with pytest.raises(Exception, match="row of another file: 2022-02"):
        stored_files.load(raw_rows(spark, HAND_CASE[:1], "2022-02").select(*SCHEMA.names), ["2022-01"])


def test_empty_table(spark, scratch):
    assert FileTable(spark, scratch, SCHEMA).read().schema == SCHEMA


def test_one_bad_file_stops_the_ingest(spark, scratch):
    raw = raw_rows(spark, HAND_CASE).coalesce(1)
    raw.write.parquet(f"{scratch}/raw/month=1")
    raw.withColumn("vendor_id", F.col("vendor_id").cast("int")).write.parquet(f"{scratch}/raw/month=2")
    assert len(file_schemas(spark, f"{scratch}/raw")) == 2
    ingest_trips(spark, [f"{scratch}/raw"], f"{scratch}/clean")
    clean = read_clean_table(spark, f"{scratch}/clean")
    assert (clean.count(), clean.columns) == (12, CLEAN_COLUMNS)
    raw.drop("tip_amount").write.parquet(f"{scratch}/raw/month=3")
    with pytest.raises(SchemaMismatch, match="month=3.*missing column tip_amount"):
        ingest_trips(spark, [f"{scratch}/raw"], f"{scratch}/again")
