"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from wardmart.sources.scratch import ScratchDir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table_name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with empty strings."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def only(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose ``doc_id`` is in ``selected_docs``, using a left semi join."""
    selected_ids = selected_docs.select("doc_id").alias("chosen")
    return docs.alias("docs").join(
        selected_ids, col("docs.doc_id") == col("chosen.doc_id"), "left_semi"
    )


def hash_uniform(key_col: str, seed: int, salt: str) -> Column:
    """Hash ``key_col`` to a uniform value in (0, 1). Each ``salt`` gives an independent draw."""
    return (
        shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), key_col), 12) + 0.5
    ) / 2.0**52


def bounded_sample(
    rows: DataFrame, key_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, or all rows if they fit the limit."""
    uniform = hash_uniform(key_col, seed, "sample")
    # Pre-filter so that each task does not send ``max_rows`` rows to the final sort.
    return (
        rows.where(uniform <= 2 * max_rows / max(rows.count(), 1))
        .orderBy(uniform, key_col)
        .limit(max_rows)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ScratchSpace(ScratchDir):
    """Scratch space for steps whose shuffle size is comparable to the corpus size.

    Spark keeps shuffle files until their plan is garbage collected. Once a step's output is staged
    they are no longer needed for retries, so they are deleted before the next step writes its own.
    """

    def stage(self, rows: DataFrame) -> DataFrame:
        with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().stage(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in scratch space. The files are not cleaned up, as the result reads them lazily."""
    return ScratchSpace(rows.sparkSession).stage(rows)
