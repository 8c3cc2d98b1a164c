"""Batch and streaming readers for the source extracts, using their declared schemas."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmart.functions.dates import date_literal
from wardmart.operators.sets import union_all
from wardmart.session import run_concurrently
from wardmart.sources.files import Folder
from wardmart.sources.footers import group_files_by_schema
from wardmart.sources.schemas import SOURCE_COLUMNS, get_source_schema

Source = Mapping[str, DataFrame]
"""Source tables by name: an :class:`Extract`, or a plain dict of DataFrames from any reader."""


class ExtractError(ValueError):
    """Raised when an extract is missing a table or column, or a column has the wrong type."""


class Extract(Mapping[str, DataFrame]):
    """The source tables in a folder, each a Parquet file or a folder named ``<table>.parquet``.

    Tables are opened lazily on every access, so a job requires only the tables it reads and a
    long-running job picks up newly arrived files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_source_schema(table)).parquet(
            self._path(table)
        )

    def __contains__(self, table: object) -> bool:
        return table in SOURCE_COLUMNS and self._folder.has(f"{table}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (table for table in SOURCE_COLUMNS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def validated(self, *tables: str) -> Extract:
        """Validate every file of ``tables`` against its declared schema and return this extract.

        Spark silently reads a missing Parquet column as null, so loads validate up front.
        """
        errors_by_table = run_concurrently(
            self.spark, [partial(self._mismatches, name) for name in tables]
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise ExtractError(
                f"unusable extract in {self._folder.path}: " + "; ".join(errors)
            )
        return self

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a file stream that processes each new file once."""
        reader = self.spark.readStream.schema(get_source_schema(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams accept a folder or a glob, not a single file; this glob matches a file or a folder.
        return reader.parquet(self._folder.locate(f"{{{table}.parquet}}"))

    def _path(self, table: str) -> str:
        return self._folder.locate(f"{table}.parquet")

    def _mismatches(self, table: str) -> list[str]:
        if table not in self:
            return [f"table {table} is missing"]
        errors = []
        for first_file, *other_files in group_files_by_schema(
            self._folder, f"{table}.parquet"
        ):
            actual_types = dict(
                self.spark.read.option("basePath", self._base(table, first_file))
                .parquet(first_file)
                .dtypes
            )
            files_label = first_file + (
                f" and {len(other_files)} more files" if other_files else ""
            )
            errors += [
                f"{table}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}, in {files_label}"
                for name, expected_type in SOURCE_COLUMNS[table].items()
                if actual_types.get(name) != expected_type
            ]
        return errors

    def _base(self, table: str, file: str) -> str:
        """Return the ``basePath`` to use for partition discovery when reading ``file``."""
        return (
            self._folder.path
            if file.endswith(f"/{table}.parquet")
            else self._path(table)
        )


def validate(source: Source, *tables: str) -> None:
    """Validate ``tables`` if ``source`` is an :class:`Extract`. Other readers supply their own schemas."""
    if isinstance(source, Extract):
        source.validated(*tables)


def override_tables(source: Source, **tables: DataFrame) -> Source:
    """Return ``source`` with the named tables replaced by the given DataFrames."""
    return ChainMap(tables, source)


def get_extract_dates(*tables: DataFrame) -> list[date]:
    """Return the distinct extract dates in ``tables``, in ascending order."""
    dates_df = union_all(table.select("extract_date") for table in tables).distinct()
    return sorted(row.extract_date for row in dates_df.collect())


def delivered_on(rows: DataFrame, day: date) -> DataFrame:
    return rows.where(col("extract_date") == date_literal(day))


def delivered_through(rows: DataFrame, day: date) -> DataFrame:
    return rows.where(col("extract_date") <= date_literal(day))


def filter_extracted_after(rows: DataFrame, day: date) -> DataFrame:
    return rows.where(col("extract_date") > date_literal(day))
