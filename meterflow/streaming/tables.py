"""A result table that streaming micro-batches update by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class ReplacingTable:
    """Rows published per micro-batch; the current table holds, per key, the rows of the latest batch.

    Each micro-batch writes its rows to ``<path>/log/batch=<id>`` in overwrite
    mode, which makes a replay after a failure idempotent.  Readers take, for
    every key, the rows of the highest batch that published that key, so a batch
    replaces all earlier rows of the keys it carries (one or several rows each).

    Every ``compact_every`` batches the current table is written once more as
    ``<path>/snapshot/upto=<id>``; readers start from the newest snapshot and
    add only the batches after it, so reading stays proportional to the table
    and the recent batches rather than to the whole history.  Nothing is deleted.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}/snapshot"

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.log_path}/{BATCH_COLUMN}={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table as of ``batch_id`` as a snapshot."""
        current = self._current(spark, None, upto=batch_id)
        current.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.snapshot_root}/upto={batch_id}")

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        if not path_exists(spark, self.snapshot_root):
            return None
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("upto=") and path_exists(
                    spark, f"{self.snapshot_root}/{name}/_SUCCESS"):
                ids.append(int(name[len("upto="):]))
        ids = [i for i in ids if upto is None or i < upto]
        return max(ids) if ids else None

    def _current(self, spark: SparkSession, only: DataFrame | None, upto: int | None = None) -> DataFrame:
        snap = self._latest_snapshot(spark, upto)
        log = spark.read.parquet(self.log_path)
        if snap is not None:
            log = log.where(F.col(BATCH_COLUMN) > snap)
        if upto is not None:
            log = log.where(F.col(BATCH_COLUMN) <= upto)
        if snap is not None:
            base = spark.read.parquet(f"{self.snapshot_root}/upto={snap}")
            log = base.unionByName(log)
        if only is not None:
            log = log.join(only, list(only.columns), "left_semi")
        latest = F.max(BATCH_COLUMN).over(Window.partitionBy(*self.keys))
        return log.withColumn("_latest", latest).where(F.col(BATCH_COLUMN) == F.col("_latest")).drop(
            "_latest", BATCH_COLUMN)

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``only`` (a frame of key columns) just the rows of those keys.

        Restricting first means the latest-batch window runs over the matching keys only.
        """
        return self._current(spark, only)
