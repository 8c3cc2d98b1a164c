"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardmart.session import is_local
from wardmart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the cluster's configured checkpoint folder.

    Only a local session, whose executors share one disk, may fall back to a temporary folder.
    """
    location = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not location and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Folder(spark, location or _get_temp_folder())


@cache
def _get_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='wardmart-')}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return get_checkpoint_folder(spark).locate(f"wardmart-{purpose}-{uuid4().hex}")


class ScratchDir:
    """A unique folder for intermediate tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, **write_options: str):
        self._write_options = write_options
        self._parent = get_checkpoint_folder(spark)
        self._name = f"wardmart-scratch-{uuid4().hex}"

    def new_path(self) -> str:
        """Return a unique path inside this folder."""
        return self._parent.locate(f"{self._name}/{uuid4().hex}")

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the written files.

        This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is
        columnar and has size statistics, so later steps can prune it and choose a join strategy.
        """
        path = self.new_path()
        rows.write.options(**self._write_options).parquet(path)
        return self._parent.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parent.file_system.delete(self._parent.hadoop_path(self._name), True)


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for a lazily evaluated result. The files must outlive the call, so they are not deleted."""
    return ScratchDir(rows.sparkSession).stage(rows)
