"""A stored table of delivered files in which one file's rows are replaced in a single step."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMN = "file_month"


class FileTable:
    """Rows by the file they came in, below one folder.

    Every load writes its rows to a new folder, ``data/load=<id>/file_month=<file>``, and then a
    new version: a small table that names the load holding each file.  Readers
    take the newest version that Spark has marked as complete.  A load that fails
    leaves at most unused files behind, a repeated load points to equal rows, and
    readers of an older version keep their files, as nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        """``schema`` has the stored columns, :data:`FILE_COLUMN` (a string) among them."""
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _versions(self) -> tuple[int, int]:
        """(newest complete version, newest version begun); 0 for none."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return 0, 0
        begun = [s.getPath() for s in fs.listStatus(root)]
        complete = [int(p.getName()) for p in begun if fs.exists(p.suffix("/_SUCCESS"))]
        return max(complete, default=0), max((int(p.getName()) for p in begun), default=0)

    def files(self) -> dict[str, str]:
        """The load that holds each file, in the current version."""
        version, _ = self._versions()
        if not version:
            return {}
        return {r.file: r.load for r in self.spark.read.schema("file string, load string").parquet(f"{self.path}/versions/{version}").collect()}

    def load(self, rows: DataFrame, files: Sequence[str]) -> None:
        """Put ``rows`` in place of everything held for ``files``; all other files keep their rows.

        ``rows`` may hold rows of these files only.  A file without rows is then empty.
        """
        load = uuid.uuid4().hex
        known = F.col(FILE_COLUMN).isin(list(files))
        stray = F.raise_error(F.concat(F.lit("row of another file: "), F.coalesce(FILE_COLUMN, F.lit("null"))))
        rows = rows.select(*self.schema.names).withColumn(FILE_COLUMN, F.when(known, F.col(FILE_COLUMN)).otherwise(stray))
        rows.write.partitionBy(FILE_COLUMN).parquet(f"{self.path}/data/load={load}")
        listed = {**self.files(), **dict.fromkeys(files, load)}
        version = self.spark.createDataFrame(sorted(listed.items()), "file string, load string")
        version.coalesce(1).write.parquet(f"{self.path}/versions/{self._versions()[1] + 1}")

    def read(self) -> DataFrame:
        """The rows of the current version; filters on the file column skip the other files' folders."""
        by_load: dict[str, list[str]] = {}
        for file, load in self.files().items():
            by_load.setdefault(load, []).append(file)
        if not by_load:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.path}/data"
        rows = (self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("load", T.StringType())]))
                .option("basePath", data).parquet(*[f"{data}/load={load}" for load in by_load]))
        current = reduce(lambda a, b: a | b, [(F.col("load") == load) & F.col(FILE_COLUMN).isin(files) for load, files in by_load.items()])
        return rows.where(current).select(*self.schema.names)
