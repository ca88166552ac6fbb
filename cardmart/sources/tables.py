"""Raw export tables and a versioned store for the modelled tables.

Parquet has no MERGE or atomic replace, so the store writes every table
version into a folder of its own and reads the newest folder that Spark's
committer has finished (it holds ``_SUCCESS``).  A reader therefore never sees
a half-written table, and rerunning a job with the same run time rewrites the
same folders.  It assumes one writer per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.config import work_root

#: Raw tables that a folder of exports may hold.
RAW_TABLES = ("pay_stores", "pay_devices", "pay_transactions", "txn_reexport", "txn_export_lines",
              "raw_workbooks", "daily_workbooks")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back: later steps neither
    repeat its work nor depend on the executors that did it, and read only the columns they need."""
    path = f"{work_root(df.sparkSession)}/cardmart/shared/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class RawExports:
    """The three raw exports (plus the later re-export) held in one folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def file_state(self) -> list[tuple]:
        """Number, total size and a hash of path, size and modification time of
        each raw table's files; it changes whenever a file does."""
        fs, states = FileSystem(self.spark, self.folder), []
        for name in RAW_TABLES:
            if fs.exists(f"{self.folder.rstrip('/')}/{name}.parquet"):
                file = read_table(self.spark, self.folder, name).select(
                    "_metadata.file_path", "_metadata.file_size",
                    "_metadata.file_modification_time").distinct()
                mark = F.xxhash64("file_path", "file_size", "file_modification_time")
                states.append((name, *file.agg(F.count("*"), F.sum("file_size"), F.bit_xor(mark)).first()))
        return states

    @property
    def stores(self) -> DataFrame:
        return self._read("pay_stores", schemas.RAW_STORE)

    @property
    def devices(self) -> DataFrame:
        return self._read("pay_devices", schemas.RAW_DEVICE)

    @property
    def transactions(self) -> DataFrame:
        return self._read("pay_transactions", schemas.RAW_TRANSACTION)

    @property
    def reexport(self) -> DataFrame:
        return self._read("txn_reexport", schemas.RAW_TRANSACTION)

    @property
    def export_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "txn_export_lines")

    @property
    def workbooks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "raw_workbooks")

    @property
    def daily_workbooks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "daily_workbooks")


class FileSystem:
    """Thin access to the Hadoop file system that holds a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._to_text = jvm.org.apache.commons.io.IOUtils.toString
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory())

    def list_files(self, path: str) -> list[str]:
        """Names of the files in a folder, without those still being written."""
        p = self._Path(path)
        names = [s.getPath().getName() for s in self.fs.listStatus(p) if s.isFile()] if self.fs.exists(p) else []
        return sorted(name for name in names if name[0] not in "._")

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file that appears whole or not at all."""
        folder, name = path.rsplit("/", 1)
        self.write_text(f"{folder}/_{name}", text)
        if not self.fs.rename(self._Path(f"{folder}/_{name}"), self._Path(path)):
            raise FileExistsError(f"{path} exists already; did two runs write at a time?")

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            return self._to_text(stream, "UTF-8")
        finally:
            stream.close()


class TableStore:
    """Named tables under one root, each kept as versions ``<root>/<name>/<version>``.

    ``version`` is any text that sorts in time order (run stamps do).  The
    current table is the newest complete version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, self.root)

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def versions(self, name: str) -> list[str]:
        return [v for v in self._fs.list_dirs(f"{self.root}/{name}")
                if self._fs.exists(f"{self.root}/{name}/{v}/_SUCCESS")]

    def has(self, name: str, version: str) -> bool:
        return self._fs.exists(f"{self.path(name, version)}/_SUCCESS")

    def latest(self, name: str, before: str | None = None) -> str | None:
        """Newest complete version, or the newest strictly before ``before``."""
        found = [v for v in self.versions(name) if before is None or v < before]
        return found[-1] if found else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(self.path(name, version))

    def write(self, df: DataFrame, name: str, version: str, *, skip_if_done: bool = False,
              partition_by: list[str] | None = None, ordered_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as a version of ``name`` and return the stored table.

        The version becomes visible only once all files are committed.  With
        ``skip_if_done`` an already complete version is kept as it is, which
        lets an interrupted run resume where it stopped.  ``ordered_by`` gives each
        file a range of these columns' values, so that filters on the first of them skip the others.
        """
        target = self.path(name, version)
        if not (skip_if_done and self.has(name, version)):
            if ordered_by:
                df = df.repartitionByRange(*ordered_by).sortWithinPartitions(*ordered_by)
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)
        return self.spark.read.parquet(target)

    def put_text(self, name: str, text: str) -> None:
        self._fs.write_text(f"{self.root}/{name}", text)

    def get_text(self, name: str) -> str | None:
        path = f"{self.root}/{name}"
        return self._fs.read_text(path) if self._fs.exists(path) else None
