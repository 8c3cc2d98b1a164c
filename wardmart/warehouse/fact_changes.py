"""Merge a batch of changes into the fact table and propagate them to the bridge tables.

The full change set is computed first and persisted as :data:`FACT_CHANGES`. The bridges and the
summary can then be updated from stored tables alone, which lets an interrupted load resume.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.clinical import with_performer_key
from wardmart.model.declarations import Table
from wardmart.model.facts import build_facts, with_audit_columns
from wardmart.model.summary import get_summary_input_columns
from wardmart.model.tables import DIM_PROVIDER, FACT, PROCEDURE_BRIDGE
from wardmart.operators.id_sets import IdSet
from wardmart.operators.sets import union_all
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Source
from wardmart.sources.schemas import ENCOUNTER_DETAIL_TABLES
from wardmart.warehouse.fact_edits import (
    APPLIED_CHANGES,
    classify_changes,
    add_restatements,
)
from wardmart.warehouse.fact_loads import build_bridge_rows
from wardmart.warehouse.fact_repairs import (
    compute_fact_changes,
    build_change_filter_sql,
    get_repairable_columns,
)
from wardmart.warehouse.store import Batch, Snapshot

FACT_CHANGES = Table("etl_fact_changes")
"""The last batch's changes to the fact table. Each row has the ``action`` (insert, update, delete or repair),
the current month, dimension keys and history columns, and their previous values in the ``before`` struct."""

_CHANGED_DETAIL_TABLES = {
    name: Table(f"etl_changed_{name}") for name in ENCOUNTER_DETAIL_TABLES
}

STAGING_TABLES = (FACT_CHANGES, *_CHANGED_DETAIL_TABLES.values())


def merge_facts(
    batch: Batch,
    source: Source,
    changes: DataFrame,
    restated_dfs: Collection[DataFrame],
) -> None:
    """Apply ``changes`` and the batch's new dimension members to the fact table, whichever columns it stores.

    Measures are recomputed for the encounters in ``restated_dfs``. ``source`` must contain all
    diagnoses, procedures and bills of the restated and changed encounters. Only edited or repaired
    facts are written.
    """
    classified_df = batch.scratch.stage(classify_changes(batch, changes))
    edits_df = classified_df.where("action IS NOT NULL").drop("change_id")
    affected_df = union_all(
        df.select("encounter_id") for df in (edits_df, *restated_dfs)
    )
    if restated_dfs:
        affected_df = batch.scratch.stage(affected_df.distinct())
        edits_df = batch.scratch.stage(add_restatements(batch, edits_df, affected_df))
    affected_ids = IdSet(affected_df, "encounter_id", batch.scratch)

    def copy_details(name: str) -> None:
        batch.replace(_CHANGED_DETAIL_TABLES[name], affected_ids.inside(source[name]))

    run_concurrently(
        batch.spark,
        [
            lambda: batch.replace(FACT_CHANGES, compute_fact_changes(batch, edits_df)),
            partial(batch.append, APPLIED_CHANGES, classified_df),
            *(
                partial(copy_details, name)
                for name in _CHANGED_DETAIL_TABLES
                if name in source
            ),
        ],
    )
    upserts_df = _build_repaired_facts(batch).unionByName(
        _build_upserted_facts(batch, edits_df)
    )
    stale_keys_df = (
        batch.read(FACT_CHANGES).where("action != 'insert'").select("encounter_key")
    )
    batch.upsert(FACT.only(*upserts_df.columns), upserts_df, stale_keys_df)


def read_changed_details(snapshot: Snapshot) -> Source:
    """Read the diagnoses, procedures and bills of the encounters affected by the last :func:`merge_facts`.

    They are extracted from the large source tables once and reused for the fact, bridge and quarantine tables.
    """
    return {
        name: snapshot.read(table)
        for name, table in _CHANGED_DETAIL_TABLES.items()
        if snapshot.has(table)
    }


def get_stale_summary_months(snapshot: Snapshot) -> list[int]:
    """Return the summary months invalidated by the last :func:`merge_facts`. The calendar bounds the result size."""
    changes_df = snapshot.read(FACT_CHANGES)
    relevant_df = changes_df.where(
        build_change_filter_sql(
            name for name in get_summary_input_columns() if name in changes_df.columns
        )
    )
    old_months, new_months = relevant_df.selectExpr(
        "collect_set(before.month_key)", "collect_set(month_key)"
    ).first()
    return sorted({*old_months, *new_months} - {UNKNOWN_KEY})


def merge_bridge(batch: Batch, bridge: Table) -> None:
    """Propagate the last :func:`merge_facts` to ``bridge`` by rewriting the rows of the edited encounters."""
    edits_df = batch.read(FACT_CHANGES).where("action != 'repair'")
    upserts_df = build_bridge_rows(
        batch, read_changed_details(batch), edits_df.where("action != 'delete'"), bridge
    )
    stale_keys_df = edits_df.where("action != 'insert'").select("encounter_key")
    if bridge is PROCEDURE_BRIDGE and batch.has_grown(DIM_PROVIDER):
        repaired_df = batch.scratch.stage(
            _get_lines_with_late_performers(batch, stale_keys_df)
        )
        upserts_df = bridge.conform(upserts_df).unionByName(repaired_df)
        stale_keys_df = stale_keys_df.union(
            repaired_df.select("encounter_key").distinct()
        )
    batch.upsert(bridge, upserts_df, stale_keys_df)


def _build_repaired_facts(batch: Batch) -> DataFrame:
    """Return the full rows of the stored facts that need repair, with the repairs applied."""
    existing_df = batch.read(FACT)
    repairable_columns = get_repairable_columns(existing_df)
    join_keys = ["encounter_key", "month_key"]
    repairs_df = (
        batch.read(FACT_CHANGES)
        .where("action = 'repair'")
        .select(*join_keys, *repairable_columns)
    )
    return (
        IdSet(repairs_df, "encounter_key", batch.scratch)
        .inside(existing_df)
        .drop(*repairable_columns)
        .join(repairs_df, join_keys)
    )


def _build_upserted_facts(batch: Batch, edits_df: DataFrame) -> DataFrame:
    """Build the full rows of the inserted and updated facts. Updates keep their original load timestamp."""
    existing_df = batch.read(FACT)
    precomputed_columns = [
        "encounter_id",
        "encounter_key",
        *get_repairable_columns(existing_df),
    ]
    upserts_df = edits_df.where("action != 'delete'").drop("encounter_key")
    visits_df = upserts_df.join(
        batch.read(FACT_CHANGES, *precomputed_columns), "encounter_id"
    )
    facts_df = build_facts(
        visits_df,
        read_changed_details(batch),
        batch,
        set(existing_df.columns) - set(precomputed_columns),
    )
    return (
        with_audit_columns(facts_df, batch.id, batch.clock)
        .withColumn(
            "etl_loaded_date", coalesce("before.etl_loaded_date", "etl_loaded_date")
        )
        .selectExpr(*existing_df.columns)
    )


def _get_lines_with_late_performers(
    batch: Batch, edited_keys_df: DataFrame
) -> DataFrame:
    """Return all re-keyed procedure lines of unedited encounters that have a late-arriving performing provider."""
    lines_df = batch.read(PROCEDURE_BRIDGE)
    rekeyed_df = with_performer_key(
        lines_df.where(f"performing_provider_key = {UNKNOWN_KEY}"), batch
    )
    resolved_keys_df = (
        rekeyed_df.where(f"performing_provider_key != {UNKNOWN_KEY}")
        .select("encounter_key")
        .subtract(edited_keys_df)
    )
    return with_performer_key(
        IdSet(resolved_keys_df, "encounter_key", batch.scratch).inside(lines_df), batch
    )
