"""End-to-end load jobs: warehouse installation, full loads and daily incremental loads."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model import tables
from wardmart.model.declarations import Dimension
from wardmart.model.facts import AUDIT_COLUMNS
from wardmart.model.history import READMISSION_COLUMNS, VISIT_HISTORY_COLUMNS
from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import union_all
from wardmart.plans.common import (
    FULL_EXTRACT_DAY,
    REPORTING_DAY,
    UPSERT_COLUMNS,
    make_fact_step,
    run_initial_batch,
    load_warehouse,
    open_warehouse,
    split_source_by_day,
    cast_visit_number_to_int,
    with_procedure_link_count,
)
from wardmart.quality import integrity
from wardmart.quality.control_totals import compute_control_totals
from wardmart.reports.measures import denormalize_facts
from wardmart.reports.views import VIEWS, register_views
from wardmart.sources.extracts import Extract, get_extract_dates
from wardmart.sources.schemas import CORE_TABLES
from wardmart.warehouse import loads
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.dimension_loads import load_dimensions
from wardmart.warehouse.store import Snapshot

_VISITS_ONLY = ("encounter_changes",)
_PEOPLE_AND_VISITS = ("patients", "provider_changes", *_VISITS_ONLY)


class SimulatedLoadFailure(Exception):
    """Raised to interrupt a load deliberately and test failure recovery."""


def install_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Install, load two dimensions and reinstall; return table and view row counts before and after the reinstall."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loads.install(warehouse)
    load_step = partial(
        load_dimensions,
        source=Extract(spark, source_dir),
        as_of=REPORTING_DAY,
        dimensions=(tables.DIM_SPECIALTY, tables.DIM_DEPARTMENT),
    )
    snapshot = warehouse.run_batch("organization", load_step)
    register_views(snapshot)
    counts_before = _count_table_and_view_rows(snapshot)
    counts_after = _count_table_and_view_rows(loads.install(warehouse))
    return counts_before.selectExpr(
        "object_name", "object_type", "row_count AS rows_before"
    ).join(counts_after, ["object_name", "object_type"])


def full_warehouse_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all twelve tables from a full extract and return monthly control totals."""
    return compute_control_totals(
        load_warehouse(spark, source_dir, warehouse_dir).snapshot(),
        "fact_rows",
        "diagnosis_links",
        "procedure_links",
        "total_claimed",
        "total_allowed",
        "unknown_patient_rows",
        "unknown_provider_rows",
        "readmissions",
        "summary_encounters",
    )


def warehouse_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and count the rows of its twelve tables."""
    return integrity.count_table_rows(load_warehouse(spark, source_dir).snapshot())


def daily_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_extract_day: date = FULL_EXTRACT_DAY,
) -> DataFrame:
    """Load the full extract, merge daily patient, provider and encounter changes, and return the facts."""
    source = Extract(spark, source_dir).validated(*CORE_TABLES)
    full_extract, daily_extracts = split_source_by_day(source, full_extract_day)
    warehouse = open_warehouse(spark, warehouse_dir)
    snapshot = loads.full_load(
        warehouse, full_extract, clock=loads.get_nightly_load_time(full_extract_day)
    )
    for day in get_extract_dates(
        *(daily_extracts[table] for table in _PEOPLE_AND_VISITS)
    ):
        snapshot = loads.daily_load(
            warehouse, daily_extracts, day, tables=_PEOPLE_AND_VISITS
        )
    base_columns = [
        "encounter_id",
        "encounter_date",
        "patient_id",
        "provider_id",
        "allowed_amount",
    ]
    history_columns = ["encounter_sequence_number", "is_readmission_30day"]
    facts = cast_visit_number_to_int(
        denormalize_facts(snapshot, "encounter_key", *base_columns, *history_columns)
    )
    return with_procedure_link_count(facts, snapshot).select(
        *base_columns, "procedure_links", *history_columns
    )


def restart_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test recovery and idempotency: fail the last daily load after its fact step, restart it, then rerun it."""

    def fail_after_facts(step: str) -> None:
        if step == "facts":
            raise SimulatedLoadFailure

    source = Extract(spark, source_dir)
    warehouse = load_warehouse(spark, source_dir)
    days = get_extract_dates(source["encounter_changes"])
    for day in days[:-1]:
        loads.daily_load(warehouse, source, day, tables=_VISITS_ONLY)
    for day in days[-1:]:
        with suppress(SimulatedLoadFailure):
            loads.daily_load(
                warehouse, source, day, tables=_VISITS_ONLY, after_step=fail_after_facts
            )
        # Reopen from the path alone to simulate a new process with no in-memory state.
        warehouse = open_warehouse(spark, warehouse.folder.path)
        loads.daily_load(warehouse, source, day, tables=_VISITS_ONLY)
        loads.daily_load(warehouse, source, day, tables=_VISITS_ONLY)
    snapshot = warehouse.snapshot()
    integrity.verify_foreign_keys(snapshot, tables.BRIDGES)
    total_columns = (
        "fact_rows",
        "distinct_keys",
        "procedure_links",
        "total_allowed",
        "summary_encounters",
    )
    return compute_control_totals(snapshot, *total_columns)


def upsert_fact_with_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert daily encounter changes and return each fact's load and last-update timestamps."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)
    snapshot = run_initial_batch(warehouse, make_fact_step(source, UPSERT_COLUMNS))
    changes = {"encounter_changes": source["encounter_changes"]}
    for day in get_extract_dates(*changes.values()):
        snapshot = loads.daily_load(warehouse, changes, day, tables=_VISITS_ONLY)
    return snapshot.facts("encounter_key", "encounter_id", *AUDIT_COLUMNS)


def repair_history_after_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the encounter changes and return the other encounters whose history columns changed as a result."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)
    columns = [*UPSERT_COLUMNS, *VISIT_HISTORY_COLUMNS, *READMISSION_COLUMNS]
    changes = {"encounter_changes": source["encounter_changes"]}
    snapshots = {
        "old": run_initial_batch(warehouse, make_fact_step(source, columns)),
        "new": warehouse.run_batch("changes", Delivery(changes, source={}).steps()),
    }

    def get_history(version: str) -> DataFrame:
        facts = snapshots[version].facts()
        id_lookup = facts.selectExpr(
            "encounter_key AS previous_encounter_key", "encounter_id AS previous"
        )
        return join_lookup(facts, id_lookup, "previous_encounter_key").selectExpr(
            "encounter_id",
            "source_patient_id AS patient_id",
            f"""struct(int(encounter_sequence_number) AS sequence_number,
                       previous AS previous_encounter_id, is_readmission_30day) AS {version}""",
        )

    history_fields = (
        "sequence_number",
        "previous_encounter_id",
        "is_readmission_30day",
    )
    return (
        get_history("old")
        .join(get_history("new").drop("patient_id"), "encounter_id")
        .join(
            source["encounter_changes"].select("encounter_id").distinct(),
            "encounter_id",
            "anti",
        )
        .where("old != new")
        .selectExpr(
            "encounter_id",
            "patient_id",
            *(
                f"{version}.{field} AS {version}_{field}"
                for field in history_fields
                for version in snapshots
            ),
        )
    )


def rekey_late_members(
    spark: SparkSession, source_dir: str, full_extract_day: date = FULL_EXTRACT_DAY
) -> DataFrame:
    """Load late-arriving patients and providers and return the facts rekeyed from the unknown member."""
    full_extract, daily_extracts = split_source_by_day(
        Extract(spark, source_dir), full_extract_day
    )
    late_feeds = {
        table: daily_extracts[table] for table in ("patients", "provider_changes")
    }
    warehouse = open_warehouse(spark)
    before = run_initial_batch(
        warehouse,
        make_fact_step(full_extract, [*UPSERT_COLUMNS, "patient_key", "provider_key"]),
    )
    after = warehouse.run_batch("late-members", Delivery(late_feeds, source={}).steps())

    def get_rekeyed_facts(
        dimension_name: str, dimension: Dimension, late_members: DataFrame
    ) -> DataFrame:
        unresolved_facts = before.facts().where(f"{dimension.key} = {UNKNOWN_KEY}")
        resolved_facts = after.facts().where(f"{dimension.key} != {UNKNOWN_KEY}")
        rekeyed_facts = after.identify(
            resolved_facts.join(unresolved_facts, "encounter_key", "left_semi"),
            dimension,
        )
        arrival_dates = late_members.groupBy(dimension.member_id).agg(
            F.min("extract_date").alias("arrived_on")
        )
        return join_lookup(
            rekeyed_facts, arrival_dates, dimension.member_id
        ).selectExpr(
            "encounter_id",
            f"'{dimension_name}' AS dimension",
            f"{dimension.member_id} AS member_id",
            "arrived_on",
            "month_key",
        )

    patient_facts = get_rekeyed_facts(
        "patient", tables.DIM_PATIENT, late_feeds["patients"]
    )
    return patient_facts.unionByName(
        get_rekeyed_facts(
            "provider", tables.DIM_PROVIDER, late_feeds["provider_changes"]
        )
    )


def _count_table_and_view_rows(snapshot: Snapshot) -> DataFrame:
    """Count the rows in every table and view, and the unknown members in every dimension."""
    objects = [(table.name, "table", snapshot.read(table)) for table in tables.TABLES]
    objects += [(name, "view", snapshot.spark.table(name)) for name in VIEWS]
    unknown_count_exprs = {
        dim.name: f"count_if({dim.key} = {UNKNOWN_KEY})" for dim in tables.DIMENSIONS
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS object_name",
            f"'{object_type}' AS object_type",
            "count(*) AS row_count",
            f"bigint({unknown_count_exprs.get(name, 'NULL')}) AS unknown_count",
        )
        for name, object_type, df in objects
    )
