"""Full loads for the fact, bridge and summary tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from wardmart.functions.dates import timestamp_ntz_literal
from wardmart.model.billing import BILLING_COLUMNS
from wardmart.model.clinical import (
    DIAGNOSIS_COLUMNS,
    build_grouped_links,
    with_link_keys,
)
from wardmart.model.declarations import Dimension, Table
from wardmart.model.facts import build_facts, with_audit_columns
from wardmart.model.history import (
    READMISSION_COLUMNS,
    VISIT_HISTORY_COLUMNS,
    flag_readmissions,
    find_prior_discharges,
)
from wardmart.model.summary import build_summary, get_summary_input_columns
from wardmart.model.tables import DIM_PATIENT, DIMENSIONS, FACT, MONTHLY_SUMMARY
from wardmart.model.visits import (
    DATE_KEY_COLUMNS,
    IS_INPATIENT,
    STAY_COLUMNS,
    map_encounters_to_visits,
    with_date_keys,
)
from wardmart.operators.hot_keys import find_hot_keys
from wardmart.operators.id_sets import IdSet
from wardmart.operators.keys import deduplicate_and_assign_keys
from wardmart.operators.placement import TASK, GroupPartitioner
from wardmart.quality.screening import QUARANTINE, get_rejected_rows, flag_invalid_rows
from wardmart.session import run_concurrently, estimate_task_count
from wardmart.sources.extracts import Source
from wardmart.warehouse.dimension_loads import load_dimensions
from wardmart.warehouse.store import Batch, filter_by_months

# Fact columns grouped by what they derive from: a detail table, the patient's other rows, or the row itself.
_COLUMNS_BY_DETAIL_TABLE = {
    "billing": BILLING_COLUMNS,
    "encounter_diagnoses": DIAGNOSIS_COLUMNS,
    "encounter_procedures": ("procedure_count",),
}
_PATIENT_DERIVED_COLUMNS = (*VISIT_HISTORY_COLUMNS, "patient_key")
_ROW_DERIVED_COLUMNS = (*DATE_KEY_COLUMNS, *STAY_COLUMNS)
# Approximate number of detail rows a task holds alongside each fact.
_ROWS_PER_FACT = 3


def assign_surrogate_keys(
    batch: Batch,
    source: Source,
    as_of: date,
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Load ``dimensions`` and concurrently assign surrogate keys to the encounters that become facts.

    Returns the keyed visits, staged once for reuse by the fact, bridge and quarantine loads.
    """

    def build_keyed_visits() -> DataFrame:
        valid_df = source["encounters"].where("encounter_date IS NOT NULL")
        return map_encounters_to_visits(
            deduplicate_and_assign_keys(
                valid_df, "encounter_key", "encounter_id", batch.scratch
            )
        )

    jobs = [
        build_keyed_visits,
        partial(load_dimensions, batch, source, as_of, dimensions),
    ]
    visits, _ = run_concurrently(batch.spark, jobs)
    return with_date_keys(visits)


def plan_month_partitions(batch: Batch, visits: DataFrame) -> GroupPartitioner:
    """Map each visit from :func:`assign_surrogate_keys` to one of the tasks that write its month."""
    return GroupPartitioner(
        visits, "encounter_id", "month_key", batch.scratch, _ROWS_PER_FACT
    )


def load_facts(
    batch: Batch,
    source: Source,
    visits: DataFrame,
    table: Table = FACT,
    placement: GroupPartitioner | None = None,
) -> None:
    """Write the fact table, or a ``table`` with a subset of its columns, for visits from :func:`assign_surrogate_keys`.

    Visits and details are co-partitioned in the task that writes their month, which avoids shuffling full fact rows.
    Per-patient steps run separately on only the four columns they need.
    """
    columns, placement = set(table.columns), placement or plan_month_partitions(
        batch, visits
    )

    def has_hot_keys(name: str) -> bool:
        return bool(find_hot_keys(source[name], "encounter_id", source[name].columns))

    def partition_details(name: str) -> DataFrame:
        """Co-partition a detail table with the visits. Skewed tables only get a task ID, as they must be aggregated first."""
        return (
            placement.assign(source[name])
            if is_skewed[name]
            else placement.deal(source[name])
        )

    def finalize_facts(facts: DataFrame) -> DataFrame:
        return with_audit_columns(
            build_facts(facts, {}, batch, columns.intersection(_ROW_DERIVED_COLUMNS)),
            batch.id,
            batch.clock,
        )

    detail_tables = [
        name
        for name, measures in _COLUMNS_BY_DETAIL_TABLE.items()
        if columns.intersection(measures)
    ]
    is_skewed = dict(
        zip(
            detail_tables,
            run_concurrently(
                batch.spark, [partial(has_hot_keys, name) for name in detail_tables]
            ),
        )
    )
    facts = placement.deal(visits)
    if patient_columns := [
        name for name in _PATIENT_DERIVED_COLUMNS if name in columns
    ]:
        # Look up the patient key first so the visit history can reuse the lookup's shuffle.
        keyed_df = build_facts(visits, {}, batch, columns.intersection(["patient_key"]))
        history_df = build_facts(
            keyed_df, {}, batch, columns.intersection(VISIT_HISTORY_COLUMNS)
        )
        patient_columns_df = placement.deal(
            history_df.select("encounter_id", "encounter_key", *patient_columns)
        )
        # Join on encounter_key as well to distinguish visits that share an encounter_id.
        facts = facts.join(
            patient_columns_df, ["encounter_id", TASK, "encounter_key"], "left"
        )
    if columns.intersection(READMISSION_COLUMNS):
        facts = flag_readmissions(
            facts, placement.deal(find_prior_discharges(visits.where(IS_INPATIENT)))
        )
    remaining_columns = columns.difference(
        _PATIENT_DERIVED_COLUMNS, READMISSION_COLUMNS, _ROW_DERIVED_COLUMNS
    )
    facts = build_facts(
        facts,
        {name: partition_details(name) for name in detail_tables},
        batch,
        remaining_columns,
    )
    batch.replace(
        table,
        facts,
        finalize_facts,
        _preserves_month_partitioning(batch, placement) and not any(is_skewed.values()),
    )


def build_bridge_rows(
    batch: Batch, source: Source, facts: DataFrame, bridge: Table
) -> DataFrame:
    """Build the ``bridge`` rows for ``facts``, stamped with the batch's load time."""
    return _finalize_bridge_rows(
        batch, bridge, build_grouped_links(bridge, source, facts, batch)
    )


def load_bridge(
    batch: Batch,
    source: Source,
    visits: DataFrame,
    bridge: Table,
    placement: GroupPartitioner | None = None,
) -> None:
    """Write one of the two bridge tables for visits from :func:`assign_surrogate_keys`."""
    placement = placement or plan_month_partitions(batch, visits)
    links = build_grouped_links(bridge, source, visits, batch, placement)
    batch.replace(
        bridge,
        links,
        partial(_finalize_bridge_rows, batch, bridge),
        _preserves_month_partitioning(batch, placement),
    )


def quarantine(
    batch: Batch, source: Source, facts: DataFrame, tables: Collection[str]
) -> None:
    """Quarantine the rows of ``tables`` that cannot be loaded with ``facts``, skipping any already quarantined."""
    rejected_df = get_rejected_rows(
        flag_invalid_rows(source, tables, facts, batch.scratch), batch.id
    )
    dedup_key_sql = "struct(* EXCEPT (copies, etl_batch_id)) AS _entry"
    existing_df = batch.read(QUARANTINE)
    if batch.contents(QUARANTINE).folders:
        # Only existing rows with the same (or a null) encounter_id can be duplicates, so avoid shuffling the rest.
        rejected_df = batch.scratch.stage(rejected_df)
        encounter_id_or_zero = zeroifnull("encounter_id")
        rejected_ids = IdSet(
            rejected_df.withColumn("_owner", encounter_id_or_zero),
            "_owner",
            batch.scratch,
        )
        existing_df = rejected_ids.inside(
            existing_df.withColumn("_owner", encounter_id_or_zero)
        ).drop("_owner")
    batch.append(
        QUARANTINE,
        rejected_df.selectExpr("*", dedup_key_sql).join(
            existing_df.selectExpr(dedup_key_sql), "_entry", "left_anti"
        ),
    )


def summarize(batch: Batch, months: Collection[int] | None = None) -> None:
    """Rebuild the monthly summary from the fact table for ``months``, or for all months if ``None``."""
    facts = batch.facts(*get_summary_input_columns())
    if months is None:
        batch.replace(MONTHLY_SUMMARY, build_summary(facts, batch.id, batch.clock))
    elif months:
        summary_df = build_summary(
            filter_by_months(facts, months), batch.id, batch.clock
        )
        batch.replace_months(MONTHLY_SUMMARY, months, summary_df)


def _preserves_month_partitioning(batch: Batch, placement: GroupPartitioner) -> bool:
    """Return whether rows stay partitioned by month until the write. Only the patient lookup precedes repartitioning."""
    downstream_dims = [
        dimension
        for dimension in DIMENSIONS
        if dimension.source and dimension is not DIM_PATIENT
    ]
    return placement.keeps_groups and all(map(batch.is_small, downstream_dims))


def _finalize_bridge_rows(batch: Batch, bridge: Table, links: DataFrame) -> DataFrame:
    return with_link_keys(links, bridge, bridge.columns).withColumn(
        "etl_loaded_date", timestamp_ntz_literal(batch.clock)
    )
