"""Generate surrogate keys without a centralized counter."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardmart.operators.ordered import RowNumber, with_running_values
from wardmart.session import estimate_task_count
from wardmart.sources.scratch import ScratchDir


def assign_keys(
    rows: DataFrame,
    key: str,
    business_key: Sequence[str],
    scratch: ScratchDir,
    last_key: int = 0,
) -> DataFrame:
    """Assign sequential surrogate keys after ``last_key`` to rows without a ``key``, preserving existing keys.

    ``business_key`` must be unique per row. Keys are assigned in its order without gaps, so they
    do not depend on row order, file splits, cluster size or task retries. A row whose business id
    is null cannot be matched in later loads and gets no key. ``rows`` is computed once, and only
    the rows that need a key are sorted.
    """
    if key not in rows.columns:
        rows = rows.withColumn(key, expr("CAST(NULL AS BIGINT)"))
    flagged_df = scratch.stage(
        rows.withColumn(
            "_is_new", expr(f"{key} IS NULL AND {business_key[0]} IS NOT NULL")
        )
    )
    numbered_df = with_running_values(
        flagged_df.where("_is_new"),
        "_is_new",
        business_key,
        {"_number": RowNumber()},
        row_id=business_key[0],
    )
    keyed_df = numbered_df.withColumn(key, col("_number") + last_key).drop("_number")
    return keyed_df.unionByName(flagged_df.where("NOT _is_new")).drop("_is_new")


def deduplicate_and_assign_keys(
    rows: DataFrame,
    key: str,
    member_id: str,
    scratch: ScratchDir,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate and stage ``rows``, assigning the same keys as :func:`assign_keys` starting from 1.

    A single range shuffle on the id serves both to deduplicate and to number each partition. Partition
    sizes are then read from the staged copy, so task retries cannot change a key.
    ``merge`` replaces the default deduplication; it may group by the id, but must not otherwise repartition rows.
    """
    num_partitions = estimate_task_count(rows.sparkSession, rows.count())
    sort_order = asc_nulls_last(member_id)
    partitioned_df = rows.repartitionByRange(num_partitions, sort_order)
    partitioned_df = (
        merge(partitioned_df) if merge else partitioned_df.distinct()
    ).sortWithinPartitions(sort_order)
    staged_df = scratch.stage(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), key: monotonically_increasing_id()}
        )
    )
    by_partition = staged_df.dropna(subset=member_id).groupBy("_range")
    partition_stats = sorted(by_partition.agg(F.min(key), count("*")).collect())
    offsets = [0] * num_partitions
    for (partition_id, min_key, _), start_key in zip(
        partition_stats, accumulate((size for *_, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = start_key - min_key
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return staged_df.withColumn(
        key, expr(f"IF({member_id} IS NULL, NULL, {key} + {offset_sql})")
    ).drop("_range")


def derive_child_key(parent_key: str, position: str) -> Column:
    """Derive a child row's key from a positive ``parent_key`` and its 1-based ``position``.

    The key depends only on these two values. The position uses only as many bits as it needs, plus
    five that store its bit length, so one parent may have a billion rows while another has a very large
    key. If the product of the two exceeds about 2**57, the load fails rather than produce a duplicate key.
    """
    bit_length_sql = f"length(bin({position}))"
    packed_key_sql = f"try_multiply({parent_key}, shiftleft(32L, {bit_length_sql})) + {position} * 32L + {bit_length_sql} - 1"
    return expr(
        f"coalesce({packed_key_sql}, raise_error('a key does not fit into 64 bits'))"
    )
