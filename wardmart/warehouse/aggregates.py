"""Precomputed aggregates over the bridge tables, including archived months."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardmart.model.declarations import Table
from wardmart.model.tables import BRIDGES, DIAGNOSIS_BRIDGE
from wardmart.operators.id_sets import IdSet
from wardmart.reports import clinical
from wardmart.reports.clinical import DIAGNOSIS_PROCEDURE_PAIRS
from wardmart.session import run_concurrently
from wardmart.warehouse.fact_changes import FACT_CHANGES
from wardmart.warehouse.store import Batch, Snapshot

MONTHLY_DIAGNOSIS_TREND = clinical.DIAGNOSIS_TRENDS["month"]
AGGREGATE_BUILDERS = {
    DIAGNOSIS_PROCEDURE_PAIRS: clinical.pairings,
    MONTHLY_DIAGNOSIS_TREND: clinical.diagnosis_trend,
}
"""Initial build function for each aggregate table. Once built, every delivery updates it incrementally."""


def build_missing(batch: Batch) -> None:
    batch.replace_all(
        {
            table: build(batch)
            for table, build in AGGREGATE_BUILDERS.items()
            if not batch.has(table)
        }
    )


def follow_changes(batch: Batch) -> None:
    """Update the aggregates for this batch's changed encounters: retract old bridge rows and add new ones."""
    if not any(map(batch.has, AGGREGATE_BUILDERS)):
        return
    changed_keys_df = (
        batch.read(FACT_CHANGES).where("action != 'repair'").select("encounter_key")
    )
    changed_key_set = IdSet(changed_keys_df, "encounter_key", batch.scratch)

    def read_changed_rows(snapshot: Snapshot, bridge: Table) -> DataFrame:
        return changed_key_set.inside(snapshot.read(bridge))

    def update_pairs() -> None:
        bridge_dfs = run_concurrently(
            batch.spark,
            [
                partial(batch.scratch.stage, read_changed_rows(batch, bridge))
                for bridge in BRIDGES
            ],
        )
        batch.upsert(
            DIAGNOSIS_PROCEDURE_PAIRS,
            clinical.build_diagnosis_procedure_pairs(*bridge_dfs),
            changed_keys_df,
        )

    def update_trend() -> None:
        old_counts = clinical.count_diagnoses(
            read_changed_rows(batch.before, DIAGNOSIS_BRIDGE), "month_key"
        )
        new_counts = clinical.count_diagnoses(
            read_changed_rows(batch, DIAGNOSIS_BRIDGE), "month_key"
        )
        group_columns = old_counts.columns[:2]
        count_columns = old_counts.columns[2:]
        trend_with_deltas = (
            batch.read(MONTHLY_DIAGNOSIS_TREND)
            .union(new_counts)
            .union(
                old_counts.select(
                    *group_columns, *(-col(name) for name in count_columns)
                )
            )
        )
        totals = trend_with_deltas.groupBy(group_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        batch.replace(MONTHLY_DIAGNOSIS_TREND, totals.where("encounter_count > 0"))

    jobs = {
        DIAGNOSIS_PROCEDURE_PAIRS: update_pairs,
        MONTHLY_DIAGNOSIS_TREND: update_trend,
    }
    run_concurrently(
        batch.spark, [job for table, job in jobs.items() if batch.has(table)]
    )
