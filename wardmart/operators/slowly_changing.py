"""Slowly changing dimension (SCD) merges: Type 0 (insert only), Type 1 (overwrite) and Type 2 (history).

``last_key`` is the highest surrogate key ever assigned in the dimension. The Type 0 and Type 1
merges return the rows to write; the Type 2 merge returns the full updated dimension. All merges
are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from wardmart.functions.dates import MAX_DATE, date_literal
from wardmart.operators.keys import assign_keys
from wardmart.operators.sets import get_latest_by_key
from wardmart.sources.scratch import ScratchDir

# Any change record takes precedence over a full-extract row, whose change id is null.
VERSION_ORDER_SQL = "struct(change_id)"


def new_members(
    stored: DataFrame,
    delivered: DataFrame,
    member_id: str,
    key: str,
    last_key: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the members missing from ``stored``, with surrogate keys. Appending them completes a Type 0 merge."""
    new_members_df = delivered.dropDuplicates([member_id]).join(
        stored, member_id, "left_anti"
    )
    return assign_keys(new_members_df, key, [member_id], scratch, last_key)


def merge_type1(
    stored: DataFrame,
    delivered: DataFrame,
    member_id: str,
    key: str,
    last_key: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the rows to upsert: the latest by ``change_id`` for each member in ``delivered``, with its surrogate key.

    Rows are replaced in full, so a null overwrites an existing value, and a change that arrives after
    a newer one has no effect. Without change ids, the delivered row takes precedence.
    """
    existing_df = stored.join(delivered.select(member_id), member_id, "left_semi")
    candidates_df = existing_df.unionByName(
        delivered.withColumn("_is_delivered", lit(True)), allowMissingColumns=True
    )
    version_sql = (
        "struct(change_id, _is_delivered)"
        if "change_id" in stored.columns
        else "struct(_is_delivered)"
    )
    latest_df = get_latest_by_key(
        candidates_df, [member_id], version_sql, F.max(key).alias("_stored_key")
    )
    upserts_df = latest_df.withColumn(key, col("_stored_key")).select(*stored.columns)
    return assign_keys(upserts_df, key, [member_id], scratch, last_key)


def get_latest_daily_changes(
    changes: DataFrame, member_id: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the latest change for each member and effective date."""
    projected_df = changes.select(member_id, "effective_date", "change_id", *tracked)
    return get_latest_by_key(
        projected_df, [member_id, "effective_date"], VERSION_ORDER_SQL
    )


def build_type2_versions(
    changes: DataFrame, member_id: str, tracked: Sequence[str]
) -> DataFrame:
    """Build one version row per period in which a member's ``tracked`` columns are unchanged.

    End dates are inclusive. Changes are first deduplicated to one per day, so each member's window
    partition is bounded by the number of days, however many changes that member has.
    """
    member_window = Window.partitionBy(member_id).orderBy("effective_date")
    tracked_values = struct(*tracked)
    next_start = lead("effective_date").over(member_window)
    return (
        get_latest_daily_changes(changes, member_id, tracked)
        .withColumn(
            "_is_repeat",
            tracked_values.eqNullSafe(lag(tracked_values).over(member_window)),
        )
        .where("NOT _is_repeat")
        .select(
            member_id,
            "effective_date",
            coalesce(date_sub(next_start, 1), date_literal(MAX_DATE)).alias("end_date"),
            row_number().over(member_window).alias("version_number"),
            isnull(next_start).alias("is_current"),
            *tracked,
        )
    )


def merge_type2(
    stored: DataFrame,
    change_history: DataFrame,
    delivered: DataFrame,
    member_id: str,
    key: str,
    tracked: Sequence[str],
    last_key: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Rebuild the versions of the members in ``delivered``, leaving other members unchanged.

    ``change_history`` holds the changes merged so far. The stored versions alone are not enough: a
    backdated change can turn a previous no-op change into the start of a version. A surrogate key is
    preserved as long as the member still has a version starting on that effective date.
    """
    new_changes_df = get_latest_daily_changes(delivered, member_id, tracked)
    affected_ids_df = delivered.select(member_id).distinct()
    prior_changes_df = change_history.select(*new_changes_df.columns).join(
        affected_ids_df, member_id, "left_semi"
    )
    business_key = [member_id, "effective_date"]
    existing_keys_df = stored.select(*business_key, key).join(
        affected_ids_df, member_id, "left_semi"
    )
    versions_df = build_type2_versions(
        prior_changes_df.unionByName(new_changes_df), member_id, tracked
    )
    keyed_df = assign_keys(
        versions_df.join(existing_keys_df, business_key, "left"),
        key,
        business_key,
        scratch,
        last_key,
    )
    return (
        stored.join(affected_ids_df, member_id, "left_anti")
        .unionByName(keyed_df)
        .select(*stored.columns)
    )
