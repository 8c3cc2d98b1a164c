"""Read and write small control files on any file system Spark supports (local, HDFS, object store)."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
"""Parquet write options for tables. Version 2 pages delta-encode ascending keys and timestamps."""


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, valid in any session and working directory."""
        return Folder(
            self.spark, self.file_system.makeQualified(self.hadoop_path(".")).toString()
        )

    def has(self, name: str) -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = self.hadoop_path(f".draft-{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(
            temp_path, self.hadoop_path(name)
        ):
            raise FileExistsError(self.locate(name))

    def hadoop_path(self, name: str):
        return self._path_class(self.locate(name))

    @cached_property
    def file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._path_class(self.path).getFileSystem(hadoop_conf)

    def _matches(self, pattern: str):
        return self.file_system.globStatus(self.hadoop_path(pattern)) or []

    @cached_property
    def _path_class(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path
