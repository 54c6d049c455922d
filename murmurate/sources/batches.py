"""Tables kept as one folder for each batch: ``<table>/batch_id=N``.

A folder counts once its job has committed it, and a batch written again replaces
its folder, so readers never see half a batch and a replay doubles nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def batch_path(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent write of one batch: its own partition, overwritten."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder if there is none, so that a stream can wait for files in it."""
    files, folder = _file_system(spark, path)
    files.mkdirs(folder)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a job has written all of a folder."""
    files, mark = _file_system(spark, posixpath.join(path, "_SUCCESS"))
    return files.exists(mark)


def finished_batches(spark: SparkSession, table: str) -> list[int]:
    """The ids of all committed batches of a table, in order."""
    files, folder = _file_system(spark, table)
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    ids = sorted(int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))
    return [i for i in ids if is_committed(spark, batch_path(table, i))]


def read_batches(spark: SparkSession, table: str, schema: str, keep_id: bool = False) -> DataFrame:
    """All batches of a table; with ``keep_id`` each row has its ``batch_id``."""
    if not finished_batches(spark, table):
        rows = spark.createDataFrame([], schema + ", batch_id long")
    else:
        rows = spark.read.option("basePath", table).schema(schema + ", batch_id long").parquet(table)
    return rows if keep_id else rows.drop("batch_id")


class Snapshots:
    """A table that each batch replaces as a whole.

    The newest committed folder is the table. The one before stays for readers
    that have begun on it and for a replay; older ones go if this object wrote them.
    """

    def __init__(self, spark: SparkSession, table: str, schema: str) -> None:
        self.spark, self.table, self.schema, self._written = spark, table, schema, []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.table, batch_id)
        self._written = [i for i in self._written if i != batch_id] + [batch_id]
        while len(self._written) > 2:
            files, folder = _file_system(self.spark, batch_path(self.table, self._written.pop(0)))
            files.delete(folder, True)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the newest batch, or of the newest before a given one."""
        ids = [i for i in finished_batches(self.spark, self.table) if before is None or i < before]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(batch_path(self.table, ids[-1]))
