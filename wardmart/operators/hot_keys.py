"""Detect hot (skewed) keys that have too many rows for a single task.

Operators that split hot keys still process every row. The sample taken here only determines how
the work is split and never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, xxhash64

from wardmart.session import get_shuffle_partitions

HOT_KEY_THRESHOLD_SETTING = "spark.wardmart.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
SAMPLES_PER_HOT_KEY = 64


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a column's hot keys and their estimated total row count."""

    column: str
    hashes: tuple[int, ...]
    rows: float

    def match(self, key: str | None = None) -> Column:
        """Return a hot-key predicate on the column, or on a ``key`` of the same type. Null can be hot."""
        return expr(
            f"xxhash64({key or self.column}) IN ({', '.join(map(str, self.hashes))})"
        )


def hash_to_unit_interval(id_columns: Sequence[str]) -> Column:
    """Hash ``id_columns`` to a pseudorandom number in [0, 1] that is stable across task retries."""
    return xxhash64(*id_columns) / 2.0**64 + 0.5


def find_hot_keys(
    rows: DataFrame, by: str, id_columns: Sequence[str], work_per_row: int = 1
) -> HotKeys | None:
    """Return the values of ``by`` with more rows than an average partition, or None if there are none.

    ``work_per_row`` lowers the threshold for rows that will fan out. The number of hot keys never
    exceeds the number of shuffle partitions; all other keys are small enough to process unsplit.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = (
        int(spark.conf.get(HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)))
        / work_per_row
    )
    sample_fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        rows.where(hash_to_unit_interval(id_columns) < sample_fraction)
        .select(xxhash64(by).alias("key"))
        .rollup("key")
        .agg((count("*") / sample_fraction).alias("size"))
        .where(col("size") >= min_rows)
        .orderBy(desc("size"))
        .take(num_partitions + 1)
    )
    key_sizes = {row.key: row.size for row in top_keys}
    skew_threshold = key_sizes.pop(None, 0) / num_partitions / work_per_row
    hot_key_sizes = {
        key: size for key, size in key_sizes.items() if size >= skew_threshold
    }
    return (
        HotKeys(by, tuple(hot_key_sizes), sum(hot_key_sizes.values()))
        if hot_key_sizes
        else None
    )
