"""Exact duplicate removal that stays balanced however large a group of copies is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.joins import broadcast_if_small
from meterflow.session import stored


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """Per input row: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their normalised forms are identical, and the smallest id
    of a group stays.  Copies are combined in three steps, each grouping on the
    digest and the full text: within a task (the partial aggregate), within a
    salt that spreads the tasks over ``salts`` groups, and over the salts.  No
    group ever receives more than one row per task and salt, so a text that makes
    up a third of the table costs no more than any other.  Only digests, never
    texts, travel back to the rows, and only those of repeated texts; adaptive
    execution splits that join where one digest is frequent.

    Null and empty texts are copies of each other.  Rows that repeat an id are
    counted one by one and share the decision.  A null id stays only in a group
    without any other id.  Other columns of the input are ignored.
    """
    rows = (
        docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
        .select("id", "norm", F.unhex(F.sha2("norm", 256)).alias("digest"))
    )
    per_salt = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "norm", "salt")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    )
    groups = per_salt.groupBy("digest", "norm").agg(F.min("id").alias("keep"), F.sum("n").alias("size"))
    repeated = groups.filter("size > 1").select("digest", "keep", "size")
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return (
        rows.select("id", "digest").join(repeated, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            keep.alias("keep_id"),
            F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
            F.col("id").eqNullSafe(keep).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, without copies of another row's text.

    The row with the smallest id stays.  A dropped row is known by its id and its text,
    so another text under the same id is safe.  Of rows that repeat both, one stays.
    """
    marks = stored(mark_copies(docs, id_col, text_col).filter("group_size > 1").select(
        F.col(id_col).alias("__id"), "kept", F.unhex("text_sha256").alias("digest")), "copies")

    def among(some: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        # The digests of an id are a list, so that a text is only hashed where its id is in question.
        listed = broadcast_if_small(stored(some.groupBy("__id").agg(F.collect_set("digest").alias("__digests")), "copied-ids"))
        same = F.array_contains("__digests", F.unhex(F.sha2(normalised(F.col(text_col)), 256)))
        return rows.join(listed, F.col(id_col).eqNullSafe(F.col("__id")) & same, how)

    rest = among(marks.filter("not kept"), "left_anti", docs)
    again = marks.filter("kept").groupBy("__id", "digest").count().filter("count > 1")
    if again.isEmpty():
        return rest
    repeated = among(again, "left_semi", rest).withColumn("__norm", normalised(F.col(text_col))).dropDuplicates([id_col, "__norm"])
    return among(again, "left_anti", rest).unionByName(repeated.drop("__norm"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
