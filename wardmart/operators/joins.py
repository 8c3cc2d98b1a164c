"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wardmart.functions.dates import is_within_days_after, time_bucket
from wardmart.operators.hot_keys import HotKeys, find_hot_keys
from wardmart.session import can_split_skewed_joins, get_shuffle_partitions

# Assumed number of matches per row when detecting hot keys in a many-to-many join.
ASSUMED_JOIN_FANOUT = 100


def shuffle_key_sql(column: str) -> str:
    """Return SQL for a one-to-one mapping of an integer column. See :func:`join_lookup` for the rationale."""
    return f"~{column}"


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed or mostly null, to ``lookup_df``, which has one row per key.

    ``on`` names the join keys, or maps their names in ``rows`` to those in ``lookup_df``. The first
    key must be an integer. The result keeps the key columns of ``rows``.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it measures it to be small.
    Otherwise adaptive query execution (AQE) splits each skewed partition of ``rows`` across tasks.
    AQE only does so when neither of the join's shuffles is shared, so it skips a join that reuses
    the partitioning of an aggregation on the same key, or whose partitioning is reused by one.
    Joining on :func:`shuffle_key_sql` matches the same rows and prevents both cases. If the session
    is not configured to split skewed joins, hot keys are detected and salted instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_mapping = (
        dict(on) if isinstance(on, Mapping) else {name: name for name in join_keys}
    )
    first_key = join_keys[0]
    if not can_split_skewed_joins(rows.sparkSession):
        hot_keys = find_hot_keys(rows, first_key, rows.columns)
        if hot_keys:
            rows, lookup_df = _add_salt(
                rows, lookup_df, hot_keys, key_mapping[first_key], rows.columns
            )
            key_mapping["_salt"] = "_salt"

    aliases = {name: f"_their_{name}" for name in key_mapping}
    conditions = [
        f"{shuffle_key_sql(first_key)} = {shuffle_key_sql(aliases[first_key])}"
    ]
    conditions += [
        f"{name} = {aliases[name]}" for name in key_mapping if name != first_key
    ]
    renamed_df = lookup_df.withColumnsRenamed(
        {key_mapping[name]: aliases[name] for name in key_mapping}
    )
    return rows.join(renamed_df, expr(" AND ".join(conditions)), how).drop(
        "_salt", *aliases.values()
    )


def join_many_to_many(
    small_df: DataFrame, large_df: DataFrame, on: str, row_id: str
) -> DataFrame:
    """Inner join with multiple rows per key on both sides; ``row_id`` identifies the rows of ``large_df``.

    AQE detects skew from a join's input size, but here a modest input can produce a huge
    output, so hot keys are always salted.
    """
    hot_keys = find_hot_keys(large_df, on, [row_id], work_per_row=ASSUMED_JOIN_FANOUT)
    if not hot_keys:
        return small_df.join(large_df, on)
    salted_df, replicated_df = _add_salt(large_df, small_df, hot_keys, on, [row_id])
    return replicated_df.join(salted_df, [on, "_salt"]).drop("_salt")


def join_within_days(
    earlier_df: DataFrame,
    later_df: DataFrame,
    on: str,
    start_col: str,
    time_col: str,
    days: int,
    row_id: str,
) -> DataFrame:
    """Join rows by key where ``time_col`` in ``later_df`` is within ``days`` after ``start_col`` in ``earlier_df``.

    A plain range join would compare every pair of rows with the same key. Instead, time is split
    into buckets of ``days``, and an earlier row is joined only to its own bucket and the next. The cost then
    scales with the output size. Hot buckets are salted by ``row_id``, which identifies the rows of ``later_df``.
    """

    def build_bucket_key(bucket: Column) -> Column:
        return struct(col(on).alias("owner"), bucket.alias("block"))

    bucket = time_bucket(start_col, days)
    has_key = col(on).isNotNull()
    exploded_df = earlier_df.where(has_key).withColumn(
        "_cell", explode(array(build_bucket_key(bucket), build_bucket_key(bucket + 1)))
    )
    bucketed_df = later_df.where(has_key & col(time_col).isNotNull()).withColumn(
        "_cell", build_bucket_key(time_bucket(time_col, days))
    )
    pairs_df = join_many_to_many(exploded_df, bucketed_df.drop(on), "_cell", row_id)
    return pairs_df.where(is_within_days_after(start_col, time_col, days)).drop("_cell")


def _add_salt(
    large_df: DataFrame,
    small_df: DataFrame,
    hot_keys: HotKeys,
    small_key: str,
    id_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt``: hot-key rows get one hashed salt in ``large_df`` and are replicated per salt in ``small_df``."""
    num_partitions = get_shuffle_partitions(large_df.sparkSession)
    hashed_salt = when(
        hot_keys.match(), pmod(F.hash(*id_cols), num_partitions)
    ).otherwise(0)
    is_hot = hot_keys.match(
        f"CAST({small_key} AS {large_df.schema[hot_keys.column].dataType.simpleString()})"
    )
    exploded_salt = explode(
        sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    )
    return large_df.withColumn("_salt", hashed_salt), small_df.withColumn(
        "_salt", exploded_salt
    )
