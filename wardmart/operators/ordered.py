"""Skew-resistant running values over ordered groups of any size.

A window sends each group to one task, which fails when a placeholder patient holds a third of all
visits. :func:`with_running_values` returns the same results as a window without that limit:

1. A small sample detects hot keys, which hold more than one task's share of the rows.
2. Sampled rows of those keys become range boundaries that split each key into consecutive slices.
3. The window runs per key and slice. Each slice is also aggregated to one summary row, and a second
   window over the few summaries computes each slice's carry-in from the preceding slices.

Sampling only determines the boundaries. Every row is processed, and any boundaries give the same
result. Without hot keys the plan is a single ordinary window.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from wardmart.operators.hot_keys import HotKeys, find_hot_keys, hash_to_unit_interval
from wardmart.operators.joins import join_lookup, shuffle_key_sql
from wardmart.operators.placement import get_colocation_keys
from wardmart.session import get_shuffle_partitions

SLICES_PER_PARTITION = 8
# Boundaries become literals in the query plan, so their number is capped. Fewer only make slices larger.
MAX_BOUNDARIES = 30_000
# Sampling several rows per boundary makes slice sizes more even.
SAMPLES_PER_BOUNDARY = 8

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningValue(ABC):
    """A window function that can be computed from partial results over consecutive slices of a group."""

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Return the partial value computed within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column, descending: bool) -> Column:
        """Return the aggregate that summarizes a slice, ordered by ``sort_key``, for subsequent slices."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carry-in, computed from the summaries of the preceding slices."""

    def combined(self, partial: Column, carry: Column) -> Column:
        """Combine the partial value with the carry-in. ``carry`` is null if there is no carry-in."""
        return partial + zeroifnull(carry)


class RowNumber(RunningValue):
    """The 1-based row number within the group."""

    def within(self, rows: WindowSpec) -> Column:
        return row_number().over(rows).cast("bigint")

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return count("*")

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_rows_frame(slice_window))


@dataclass(frozen=True)
class PrecedingSum(RunningValue):
    """The sum of ``value`` over the preceding rows, 0 if there are none."""

    value: Column | str

    def within(self, rows: WindowSpec) -> Column:
        return coalesce(F.sum(self.value).over(_preceding_rows_frame(rows)), lit(0))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_rows_frame(slice_window))


@dataclass(frozen=True)
class PrecedingLastValue(RunningValue):
    """The last non-null ``value`` among the preceding rows."""

    value: Column | str

    def within(self, rows: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_preceding_rows_frame(rows))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        last_by = min_by if descending else max_by
        return last_by(self.value, when(isnotnull(self.value), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_rows_frame(slice_window))

    def combined(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)


def with_running_values(
    rows: DataFrame,
    by: str,
    order_by: Sequence[str],
    values: Mapping[str, RunningValue],
    *,
    descending: bool = False,
    row_id: str | None = None,
    is_gathered: bool = False,
) -> DataFrame:
    """Add ``values`` to ``rows``, partitioned on ``by`` and sorted on ``order_by``. Null keys form one group.

    ``order_by`` must have no ties within a group. If one column identifies the source rows, pass it as
    ``row_id``: sampling is then pushed down to the scan, ahead of any deduplication on that column.
    Set ``is_gathered`` if ``rows`` has no hot keys and is already partitioned on ``by``.
    """
    direction = desc if descending else asc
    sort_cols = [direction(name) for name in order_by]
    id_cols = [row_id] if row_id else [by, *order_by]
    hot_keys = None if is_gathered else find_hot_keys(rows, by, id_cols)

    if not hot_keys:
        # Without hot keys, a lookup join on the same key can safely reuse this window's shuffle.
        is_bigint_key = rows.schema[by].dataType.simpleString() == "bigint"
        partition_cols = (
            get_colocation_keys(rows, by)
            if is_gathered
            else [expr(shuffle_key_sql(by) if is_bigint_key else by)]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return rows.withColumns(
            {name: value.within(window) for name, value in values.items()}
        )

    sliced_df = _with_slice_id(rows, hot_keys, order_by, id_cols)
    sort_key = struct(*order_by)
    summaries_df = (
        sliced_df.where(hot_keys.match())
        .groupBy(col(by).alias("_carry_key"), col("_slice").alias("_carry_slice"))
        .agg(
            *(
                value.summary(sort_key, descending).alias(name)
                for name, value in values.items()
            )
        )
    )
    slice_window = Window.partitionBy("_carry_key").orderBy(direction("_carry_slice"))
    carry_df = summaries_df.select(
        "_carry_key",
        "_carry_slice",
        *(
            value.carried(col(name), slice_window).alias(f"_carried_{name}")
            for name, value in values.items()
        ),
    )
    window = Window.partitionBy(by, "_slice").orderBy(*sort_cols)
    combined_cols = {
        name: value.combined(col(name), col(f"_carried_{name}"))
        for name, value in values.items()
    }
    # Safe to broadcast: one row per hot key and per boundary, at most a fixed multiple of the shuffle partitions.
    return (
        sliced_df.withColumns(
            {name: value.within(window) for name, value in values.items()}
        )
        .join(
            broadcast(carry_df),
            expr(f"_slice = _carry_slice AND {by} <=> _carry_key"),
            "left",
        )
        .withColumns(combined_cols)
        .drop("_slice", *carry_df.columns)
    )


def rank_descending(
    rows: DataFrame, by: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same key and a greater ``value_col``."""
    value_counts_df = rows.groupBy(by, value_col).agg(count("*").alias("_ties"))
    cumulative_df = with_running_values(
        value_counts_df,
        by,
        [value_col],
        {"_ahead": PrecedingSum("_ties")},
        descending=True,
    )
    # join_lookup requires an integer first key, so prepend a hash of the actual join keys.
    hash_key_sql = f"xxhash64({by}, {value_col}) AS _level"
    ranks_df = cumulative_df.selectExpr(
        hash_key_sql, by, value_col, f"_ahead + 1 AS {rank_col}"
    )
    return join_lookup(
        rows.selectExpr("*", hash_key_sql), ranks_df, ["_level", by, value_col]
    ).drop("_level")


def _with_slice_id(
    rows: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before a hot-key row, and 0 for all other rows."""
    sort_key = struct(hot_keys.column, *order_by)
    boundaries = _sample_boundaries(rows, hot_keys, sort_key, id_cols)
    level_type = ArrayType(rows.select(sort_key).schema[0].dataType)

    # Binary search with one projection per tree level, which keeps it in generated code.
    rows = rows.withColumns(
        {"_place": when(hot_keys.match(), sort_key), "_slice": lit(0)}
    )
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = json.dumps(boundaries[2**height - 1 :: 2 ** (height + 1)])
        level_boundaries = from_json(
            lit(level_json), level_type, _TIMESTAMP_FORMAT_OPTIONS
        )
        is_at_or_after_boundary = get(level_boundaries, "_slice") <= col("_place")
        rows = rows.withColumn(
            "_slice", col("_slice") * 2 + when(is_at_or_after_boundary, 1).otherwise(0)
        )
    return rows.drop("_place")


def _sample_boundaries(
    rows: DataFrame, hot_keys: HotKeys, sort_key: Column, id_cols: Sequence[str]
) -> list[dict]:
    """Sample evenly spaced, ascending ``sort_key`` values from hot-key rows; at most ``2 * MAX_BOUNDARIES``."""
    num_boundaries = min(
        get_shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION, MAX_BOUNDARIES
    )
    sample_size = num_boundaries * SAMPLES_PER_BOUNDARY
    sample_df = rows.where(
        hot_keys.match()
        & (hash_to_unit_interval(id_cols) < sample_size / hot_keys.rows)
    ).limit(2 * sample_size)
    sorted_keys = sort_array(collect_list(sort_key))
    boundaries = F.filter(
        sorted_keys,
        lambda _, index: index % SAMPLES_PER_BOUNDARY == SAMPLES_PER_BOUNDARY - 1,
    )
    return json.loads(
        sample_df.agg(to_json(boundaries, _TIMESTAMP_FORMAT_OPTIONS)).first()[0]
    )
