"""Raw landed tables and the output warehouse.

Raw tables are read as they arrive (every column text); nothing is cleaned
on read.  Derived tables are written as Parquet under one warehouse folder.
By default that folder lies inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees it and lineage can be cut
by reading a written table back.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of ``source_dir`` (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or pass a warehouse folder"
        )
    return folder.rstrip("/")


def files_of(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers and writers see them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    path, fs = files_of(spark, path)
    return fs.exists(path)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written as a whole and to the end; a stopped write doesn't count."""
    return exists(spark, f"{path}/_SUCCESS")


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replaces the partitions of ``path`` that ``df`` has rows of; ``df`` may read from them.

    Replacing takes several steps, and a stop between them leaves partitions
    missing.  The new rows are therefore stored beside the table first.
    ``finish_replacement`` puts them in place after such a stop.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    stored = f"{path}.new/{name}"
    df.write.partitionBy(by).parquet(stored)
    _put_in_place(spark, path, name, by)
    folder, fs = files_of(spark, stored)
    fs.delete(folder, True)


def finish_replacement(spark: SparkSession, path: str, by: str) -> None:
    """Repeats the replacement of partitions that a stop has interrupted, if any; call it before reading ``path``."""
    folder, fs = files_of(spark, f"{path}.new")
    if fs.exists(folder):
        for name in sorted(entry.getPath().getName() for entry in fs.listStatus(folder)):
            if written(spark, f"{path}.new/{name}") and not exists(spark, f"{path}.done/{name}"):
                _put_in_place(spark, path, name, by)


def _put_in_place(spark: SparkSession, path: str, name: str, by: str) -> None:
    rows = spark.read.parquet(f"{path}.new/{name}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    mark, fs = files_of(spark, f"{path}.done/{name}")
    fs.mkdirs(mark.getParent())
    fs.createNewFile(mark)


@dataclass(frozen=True)
class Warehouse:
    """A folder of named Parquet tables.

    ``write`` replaces a table in place.  A table that readers depend on is
    replaced in one step instead: ``stage`` writes a new version beside the
    one in use, and ``publish`` makes it the one that ``read`` returns.  Older
    versions stay where they are, for readers that still use them and for
    going back; delete their folders once nobody needs them.
    """

    spark: SparkSession
    root: str

    @staticmethod
    def for_source(spark: SparkSession, source_dir: str, root: str | None = None) -> "Warehouse":
        """Warehouse for tables derived from ``source_dir``.

        Without an explicit root, tables go to a folder of the shared
        checkpoint folder named after a digest of the source folder, so that
        tables derived from different inputs never overwrite each other.
        """
        if root is None:
            digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
            root = f"{shared_folder(spark)}/quartet/{digest}"
        return Warehouse(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back.

        Reading back cuts the lineage, so later stages start from the written files.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def write_text(self, name: str) -> None:
        """A copy of table ``name`` as compressed delimited text with a header, in the folder ``text``."""
        writer = self.read(name).write.mode("overwrite").options(header=True, compression="gzip")
        writer.csv(self.path(f"text/{name}"))

    def stage(self, df: DataFrame, name: str) -> str:
        """Writes ``df`` as a version of table ``name`` that nobody reads yet, and returns the version."""
        version = uuid.uuid4().hex
        df.write.parquet(self.path(f"{name}/versions/{version}"))
        return version

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}/versions/{version}"))

    def publish(self, name: str, version: str) -> None:
        """Makes a staged version the current one, by creating one empty file."""
        published = self._published(name)
        number = int(published[-1].split("-")[0]) + 1 if published else 1
        mark, fs = files_of(self.spark, self.path(f"{name}/published/{number:012d}-{version}"))
        fs.mkdirs(mark.getParent())
        fs.createNewFile(mark)

    def _published(self, name: str) -> list[str]:
        folder, fs = files_of(self.spark, self.path(f"{name}/published"))
        return sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []

    def current(self, name: str) -> str:
        """The folder of the table's rows: its published version, or the table itself if it has none."""
        published = self._published(name)
        return self.path(f"{name}/versions/{published[-1].split('-')[1]}" if published else name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def exists(self, name: str) -> bool:
        """Whether table ``name`` was written to the end; a stopped write doesn't count."""
        return written(self.spark, self.current(name))
