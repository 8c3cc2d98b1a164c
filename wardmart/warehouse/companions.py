"""Optional tables alongside the star schema: aggregates, norms, and patient and provider history."""

from __future__ import annotations

from datetime import date
from functools import partial

from wardmart.model.as_delivered import (
    DEMOGRAPHIC_COLUMNS,
    PATIENT_HISTORY,
    PROVIDER_ASSIGNMENT_COLUMNS,
    PROVIDER_HISTORY,
)
from wardmart.model.declarations import Table
from wardmart.model.providers import build_initial_versions
from wardmart.model.tables import DIM_ENCOUNTER_TYPE
from wardmart.operators.sets import compute_fingerprint
from wardmart.reports import estimates
from wardmart.reports.norms import NORM_COLUMNS, compute_visit_type_norms
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Source, delivered_on, delivered_through
from wardmart.warehouse.aggregates import AGGREGATE_BUILDERS
from wardmart.warehouse.dimension_loads import merge_history
from wardmart.warehouse.loads import get_nightly_load_time
from wardmart.warehouse.store import Batch, Snapshot, Warehouse

ENCOUNTER_TYPE_NORM_STATS = Table("etl_encounter_type_norms")
"""The most recently computed norms, with the visit and claim sample sizes for each."""


def refresh_aggregates(warehouse: Warehouse) -> Snapshot:
    """Rebuild the diagnosis-procedure pairs, monthly diagnosis trend and patient sketches from live and archived data."""

    def rebuild(batch: Batch) -> None:
        builders = {
            **AGGREGATE_BUILDERS,
            estimates.PATIENT_SKETCHES: estimates.patient_sketches,
        }
        batch.replace_all({table: build(batch) for table, build in builders.items()})

    return warehouse.run_batch("aggregates", rebuild)


def refresh_norms(warehouse: Warehouse) -> Snapshot:
    """Recompute each visit type's expected duration and typical claim range from the fact table."""

    def update_norms(batch: Batch) -> None:
        batch.replace(ENCOUNTER_TYPE_NORM_STATS, compute_visit_type_norms(batch))
        join_key = DIM_ENCOUNTER_TYPE.key
        encounter_types = batch.read(DIM_ENCOUNTER_TYPE)
        batch.replace(
            DIM_ENCOUNTER_TYPE,
            encounter_types.drop(*NORM_COLUMNS).join(
                batch.read(ENCOUNTER_TYPE_NORM_STATS), join_key, "left"
            ),
        )

    return warehouse.run_batch("norms", update_norms)


def merge_dimension_history(
    warehouse: Warehouse, source: Source, day: date
) -> Snapshot:
    """Merge a day's patient and provider changes into their SCD Type 2 history tables.

    The first run backfills everything extracted on or before ``day``.
    """

    def merge_changes(batch: Batch) -> None:
        is_initial_load = not batch.has(PATIENT_HISTORY)
        filter_by_date = delivered_through if is_initial_load else delivered_on
        patients = filter_by_date(source["patients"], day)
        providers = filter_by_date(source["provider_changes"], day)
        if is_initial_load:
            providers = providers.unionByName(
                build_initial_versions(source["providers"]), allowMissingColumns=True
            )
        merges = [
            partial(
                merge_history, batch, PATIENT_HISTORY, patients, DEMOGRAPHIC_COLUMNS
            ),
            partial(
                merge_history,
                batch,
                PROVIDER_HISTORY,
                providers,
                PROVIDER_ASSIGNMENT_COLUMNS,
            ),
        ]
        run_concurrently(batch.spark, merges)

    fingerprint = compute_fingerprint(
        *(delivered_on(source[name], day) for name in ("patients", "provider_changes"))
    )
    return warehouse.run_batch(
        f"history-{day}-{fingerprint}",
        merge_changes,
        clock=get_nightly_load_time(day),
        once=True,
    )
