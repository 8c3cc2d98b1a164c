"""Insert rows into a table with multiple unique keys, skipping conflicts (``INSERT IGNORE`` semantics)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, xxhash64

from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import union_all
from wardmart.sources.scratch import ScratchDir


def insert_ignore(
    target_df: DataFrame,
    source_df: DataFrame,
    unique_cols: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Return the rows of ``source_df`` that ``target_df`` would accept if inserted one by one in ``order_by`` order.

    A row is accepted unless the target already contains its value in one of ``unique_cols`` by then. A
    skipped row causes no conflicts, so a row's outcome can depend on a long chain of earlier rows.
    ``unique_cols`` must be non-null, and rows that tie on ``order_by`` must be duplicates.

    Each iteration accepts every pending row with no earlier conflict. A row with exactly one is accepted
    if and only if that conflicting row is not, and pointer doubling resolves chains of such rows in a
    logarithmic number of steps. Rows that conflict with accepted rows are dropped, until none are pending.
    """
    pending_df = scratch.stage(
        _exclude_conflicts(source_df.distinct(), target_df, unique_cols).withColumn(
            "_place", struct(*order_by)
        )
    )
    accepted_dfs = [pending_df.where("false")]
    while not pending_df.isEmpty():
        accepted_dfs.append(
            scratch.stage(
                pending_df.join(
                    _find_accepted_positions(pending_df, unique_cols, scratch),
                    "_place",
                    "left_semi",
                )
            )
        )
        pending_df = scratch.stage(
            _exclude_conflicts(pending_df, accepted_dfs[-1], unique_cols)
        )
    return union_all(accepted_dfs).select(*source_df.columns)


def _exclude_conflicts(
    rows: DataFrame, existing_df: DataFrame, unique_cols: Sequence[str]
) -> DataFrame:
    for column in unique_cols:
        rows = rows.join(existing_df.select(column), column, "left_anti")
    return rows


def _find_accepted_positions(
    pending_df: DataFrame, unique_cols: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return the positions (``_place``) of the rows that this iteration resolves as accepted.

    ``hangs_on`` points to the row that a row depends on, and ``agrees`` is whether their outcomes are the same.
    Without a dependency, ``agrees`` is whether the row is accepted, or null if multiple conflicts leave it unresolved.
    """
    dependencies_df = (
        union_all(_find_earlier_conflicts(pending_df, column) for column in unique_cols)
        .groupBy("_place")
        .agg(
            F.min("rival").alias("rival"),
            expr("bool_or(has_several) OR min(rival) != max(rival) AS is_open"),
        )
        .selectExpr(
            "_place",
            "IF(is_open, NULL, rival) AS hangs_on",
            "IF(is_open, NULL, rival IS NULL) AS agrees",
        )
    )
    while not (
        dependents_df := (dependencies_df := scratch.stage(dependencies_df)).where(
            "hangs_on IS NOT NULL"
        )
    ).isEmpty():
        parents_df = dependencies_df.toDF("hangs_on", "further", "also_agrees")
        doubled_df = dependents_df.join(parents_df, "hangs_on").selectExpr(
            "_place", "further", "agrees = also_agrees"
        )
        dependencies_df = (
            dependencies_df.where("hangs_on IS NULL")
            .union(doubled_df)
            .hint("rebalance")
        )
    return dependencies_df.where("agrees").select("_place")


def _find_earlier_conflicts(pending_df: DataFrame, column: str) -> DataFrame:
    """Return each row's first earlier conflict on ``column`` (``rival``) and whether there are more (``has_several``)."""
    join_keys = ["_hash", column]
    hashed_df = pending_df.select(xxhash64(column).alias("_hash"), column, "_place")
    hashed_df = join_lookup(
        hashed_df,
        hashed_df.groupBy(join_keys).agg(F.min("_place").alias("_first")),
        join_keys,
    )
    second_positions_df = (
        hashed_df.where("_place != _first")
        .groupBy(join_keys)
        .agg(F.min("_place").alias("_second"))
    )
    return join_lookup(hashed_df, second_positions_df, join_keys).selectExpr(
        "_place",
        "nullif(_first, _place) AS rival",
        "(_place > _second) IS TRUE AS has_several",
    )
