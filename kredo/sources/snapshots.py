"""Whole-table snapshots on plain Parquet.

Plain Parquet has no UPDATE, DELETE or MERGE, and overwriting a path that a
plan is still reading destroys the data.  So every table the jobs maintain
(features, scored ratings, latest ratings, reports, current shipments) is published as a new, immutable version folder::

    <root>/<table>/v00000003_2024-08-31/part-*.parquet, _SUCCESS

A version is complete once Spark's job commit has written ``_SUCCESS``;
readers only ever see complete versions, so a job that stops half-way leaves
the previous version readable and the torn folder ignored.  The tag after
the version number records the run date that produced it.  One writer per
table is assumed.  Folders are listed through the Hadoop FileSystem API, so
the same code works on a local disk, HDFS or an object store.

The rating log is a ``SegmentTable``: there a version holds only what it adds.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^v(\d{8})_(.+)$")
SEED_TAG = "0000-00-00"


@dataclass(frozen=True)
class Version:
    number: int
    tag: str
    path: str

    @property
    def name(self) -> str:
        return f"v{self.number:08d}_{self.tag}"

    @property
    def day(self) -> dt.date | None:
        try:
            return dt.date.fromisoformat(self.tag)
        except ValueError:
            return None


class _FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def files(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isFile()]

    def touch(self, path: str) -> None:
        self._fs.create(self._Path(path), True).close()

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FileSystem(spark, path).exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs = _FileSystem(spark, path)
    return bool(fs._fs.getFileStatus(fs._Path(path)).isDirectory())


class SnapshotTable:
    """One versioned table under ``<root>/<name>``."""

    #: What a version's folder name starts with.
    prefix = ""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self._fs = _FileSystem(spark, root)

    def _all(self) -> list[Version]:
        out = []
        for child in self._fs.children(self.path):
            m = _NAME.match(child.removeprefix(self.prefix))
            if m and child.startswith(self.prefix):
                out.append(Version(int(m.group(1)), m.group(2), f"{self.path}/{child}"))
        return sorted(out, key=lambda v: v.number)

    def versions(self) -> list[Version]:
        """Complete versions, oldest first; torn or in-progress folders are skipped."""
        return [v for v in self._all() if self._fs.exists(f"{v.path}/_SUCCESS")]

    def latest(self, before: dt.date | None = None) -> Version | None:
        """Complete version of the latest run day, optionally only among those tagged before a day.

        Of several versions of a day the newest counts, so a rerun of an older day never becomes the base of a later one.
        """
        usable = [
            v for v in self.versions() if before is None or v.tag == SEED_TAG or (v.day is not None and v.day < before)
        ]
        return max(usable, key=lambda v: (v.day or dt.date.min, v.number), default=None)

    def newest(self) -> Version | None:
        """The complete version that was published last, whatever its run day."""
        return (self.versions() or [None])[-1]

    def publish(self, df: DataFrame, tag: str, partition_by: list[str] | None = None) -> Version:
        """Write ``df`` as the next version; it becomes visible only when complete."""
        existing = self._all()
        number = existing[-1].number + 1 if existing else 1
        version = Version(number, tag, f"{self.path}/{self.prefix}v{number:08d}_{tag}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version.path)
        return version

    def read(self, version: Version, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(version.path)


class SegmentTable(SnapshotTable):
    """A table that only grows: each version adds rows, and those of earlier versions stay where they are.

    A version's name is the partition column ``segment``, so that one scan reads all of them.
    """

    prefix = "segment="

    def read_all(self, schema: T.StructType) -> DataFrame:
        """Rows of all segments, also of incomplete ones: filter ``segment`` by the names of ``versions()``."""
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("segment", T.StringType())])).parquet(self.path)


class Marker:
    """Small named marker files, e.g. the last completed day of a backfill."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._fs = _FileSystem(spark, folder)

    def set(self, name: str) -> None:
        self._fs.mkdirs(self.folder)
        self._fs.touch(f"{self.folder}/{name}")

    def names(self) -> list[str]:
        return sorted(self._fs.files(self.folder))
