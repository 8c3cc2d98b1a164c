"""Classify incoming encounter changes as inserts, updates or deletes against the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from wardmart.model.declarations import Field, Table
from wardmart.model.tables import FACT
from wardmart.model.visits import RAW_VISIT_COLUMNS, map_encounters_to_visits
from wardmart.operators.id_sets import IdSet
from wardmart.operators.sets import get_latest_by_key
from wardmart.warehouse.fact_repairs import build_before_image_sql
from wardmart.warehouse.store import Batch, Snapshot, filter_by_months

APPLIED_CHANGES = Table(
    "etl_applied_changes",
    fields=(Field("encounter_id", "bigint"), Field("change_id", "bigint")),
)
"""Log of all applied changes, including deletes, so that an out-of-order change cannot undo a newer one."""


def classify_changes(batch: Batch, changes: DataFrame) -> DataFrame:
    """Return the latest unapplied changes as visits with their existing key, ``before`` image and ``action``.

    The action is null for a no-op change.
    """
    pending_df = _get_latest_unapplied_changes(batch, changes)
    raw_struct_sql = f"struct({', '.join(RAW_VISIT_COLUMNS)})"
    existing_df = _read_stored_facts(batch, pending_df)
    before_df = existing_df.selectExpr(
        "encounter_id",
        "encounter_key",
        f"{raw_struct_sql} AS _stored",
        build_before_image_sql(existing_df),
    )
    action_sql = f"""
        CASE WHEN is_deleted OR encounter_date IS NULL THEN IF(before IS NULL, NULL, 'delete')
             WHEN before IS NULL THEN 'insert'
             WHEN _stored != {raw_struct_sql} THEN 'update'
        END"""
    return (
        map_encounters_to_visits(pending_df)
        .join(before_df, "encounter_id", "left")
        .withColumn("action", expr(action_sql))
        .drop("_stored", "is_deleted", "extract_date")
    )


def add_restatements(
    batch: Batch, edits_df: DataFrame, affected_df: DataFrame
) -> DataFrame:
    """Return ``edits_df`` plus an update for every other fact in ``affected_df``, so its measures are recomputed."""
    existing_df = _read_stored_facts(
        batch, affected_df.join(edits_df, "encounter_id", "left_anti")
    )
    columns = edits_df.drop("before", "action").columns
    return edits_df.unionByName(
        existing_df.selectExpr(
            *columns, build_before_image_sql(existing_df), "'update' AS action"
        )
    )


def _get_latest_unapplied_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return the latest change for each encounter, unless it or a newer one has already been applied."""
    applied_df = snapshot.read(APPLIED_CHANGES).toDF(
        "applied_encounter_id", "applied_change_id"
    )
    is_stale = expr(
        "encounter_id = applied_encounter_id AND change_id <= applied_change_id"
    )
    return get_latest_by_key(changes, ["encounter_id"], "change_id").join(
        applied_df, is_stale, "left_anti"
    )


def _read_stored_facts(batch: Batch, encounters_df: DataFrame) -> DataFrame:
    """Read the stored facts for the encounters in ``encounters_df``.

    Their months are looked up by ID first, so full rows are read only from those partitions.
    """
    facts_df = batch.read(FACT)
    encounter_ids = IdSet(encounters_df, "encounter_id", batch.scratch)
    (months,) = encounter_ids.inside(facts_df).agg(collect_set("month_key")).first()
    return encounter_ids.inside(filter_by_months(facts_df, months))
