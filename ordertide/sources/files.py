"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import math
import time
from collections.abc import Sequence
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Session config: maximum input bytes per micro-batch, so that a large backlog is committed incrementally.
BATCH_BYTES_CONF = "spark.ordertide.batchBytes"
_DEFAULT_BATCH_BYTES = str(2**40)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write is not visible and is safe to retry."""


class Folder:
    """A path accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)

    def locate(self, name: str = ".") -> str:
        """Return the fully qualified path of `name`, which may be relative or absolute."""
        return self._child(name).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of the file or folder `name`."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def count(self, pattern: str) -> int:
        return len(self._list(pattern))

    def names(self, pattern: str, older_than: timedelta | None = None) -> list[str]:
        cutoff_millis = (
            math.inf
            if older_than is None
            else (time.time() - older_than.total_seconds()) * 1000
        )
        entries = (
            entry
            for entry in self._list(pattern)
            if entry.getModificationTime() <= cutoff_millis
        )
        return [entry.getPath().getName() for entry in entries]

    def _list(self, pattern: str) -> Sequence:
        return (
            self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))
            if self.has(".")
            else []
        )

    def create(self, name: str = ".") -> None:
        self._fs.mkdirs(self._child(name))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staging_path: str, name: str) -> None:
        """Atomically rename the fully written file or folder at `staging_path` to `name`."""
        if not self.has(name) and self._fs.rename(
            self._child(staging_path), self._child(name)
        ):
            return
        if self.has(name):
            raise ConcurrentWriteError(
                f"{self.locate(name)} was written by another job"
            )
        raise OSError(f"Could not rename {self.locate(staging_path)} to {name}")

    def supersede(self, staging_path: str, name: str) -> None:
        """Replace `name` with `staging_path`, archiving the old contents under `_superseded`, which readers ignore."""
        if self.has(name):
            archive_path = f"_superseded/{uuid4().hex}"
            self.create(archive_path)
            self.publish(name, f"{archive_path}/{name}")
        self.publish(staging_path, name)


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent`. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class CommitLog:
    """A log of sequentially numbered JSON entries, each committed atomically. The latest holds the current state."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._length = self._folder.count("*.json")

    def __len__(self) -> int:
        while self._folder.has(self._name(self._length + 1)):
            self._length += 1
        return self._length

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"

    def entry(self, number: int) -> dict:
        return self._folder.read_json(self._name(number))

    def latest(self, default: dict) -> dict:
        length = len(self)
        return self.entry(length) if length else default

    def append(self, entry: dict, after: int | None = None) -> None:
        """Append `entry`. Raise ConcurrentWriteError if `after` is given and is no longer the latest entry number."""
        staging_path = f"_draft-{uuid4().hex}"
        self._folder.write_json(staging_path, entry)
        self._folder.publish(
            staging_path, self._name((len(self) if after is None else after) + 1)
        )


def export_parquet(df: DataFrame, location: str) -> DataFrame:
    """Overwrite `location` with `df` as plain Parquet and read it back. A failed write leaves existing data intact."""
    parent, _, name = location.rstrip("/").rpartition("/")
    folder = Folder(df.sparkSession, parent or ".")
    staging_path = f"_drafts/{uuid4().hex}"
    df.write.parquet(folder.locate(staging_path))
    folder.supersede(staging_path, name)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def stream_files(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a folder or a single file as a stream, starting with the existing data."""
    if Folder(spark, location).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        parent, _, name = location.rpartition("/")
        location = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).format(file_format)
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)
    ).load(location)
