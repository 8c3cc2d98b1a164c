"""Incremental dimension loads from the daily extracts: stable surrogate keys, SCD Type 1 and Type 2."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.model.as_delivered import (
    DELIVERED_PATIENTS,
    DELIVERED_PROVIDERS,
    DEMOGRAPHIC_COLUMNS,
    PATIENT_HISTORY,
    PATIENT_STATE_COLUMNS,
    PROVIDER_ASSIGNMENT_COLUMNS,
    PROVIDER_HISTORY,
    PROVIDER_STATE_COLUMNS,
)
from wardmart.model.declarations import Dimension, Table
from wardmart.model.dimensions import (
    build_unknown_member,
    with_specialty_and_department,
)
from wardmart.model.providers import build_initial_versions
from wardmart.model.tables import (
    DIM_DEPARTMENT,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
)
from wardmart.operators.sets import union_all
from wardmart.plans.common import (
    FULL_EXTRACT_DAY,
    REPORTING_DAY,
    derive_star,
    run_initial_batch,
    open_warehouse,
)
from wardmart.sources.extracts import (
    Extract,
    filter_extracted_after,
    delivered_on,
    delivered_through,
    get_extract_dates,
)
from wardmart.warehouse import dimension_loads
from wardmart.warehouse.loads import get_nightly_load_time
from wardmart.warehouse.store import Batch, Snapshot, Warehouse

PATIENT_KEYS = Dimension("etl_patient_keys", key="patient_key", member_id="patient_id")
PATIENT_INDEX = Table(
    "patient_index",
    fields=DIM_PATIENT.only("patient_id", "mrn", "change_id").fields,
    unique=(("patient_id",), ("mrn",)),
)

MergeFunction = Callable[[Batch, DataFrame], None]


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign patient surrogate keys batch by batch, and return each patient's first and final key."""

    def insert_new_patients(batch: Batch, rows: DataFrame) -> None:
        last_key_expr = f"{batch.last_key(PATIENT_KEYS)}L AS keys_before"
        incoming_patients = rows.selectExpr(
            "patient_id", "extract_date AS first_extract", last_key_expr
        )
        dimension_loads.insert_new_members(batch, PATIENT_KEYS, incoming_patients)

    snapshots = _merge_daily_batches(
        open_warehouse(spark),
        Extract(spark, source_dir)["patients"],
        insert_new_patients,
    )
    last_keys = [0, *(snapshot.last_key(PATIENT_KEYS) for snapshot in snapshots)]
    first_keys = union_all(
        snapshot.read(PATIENT_KEYS).where(f"patient_key > {previous_last_key}")
        for snapshot, previous_last_key in zip(snapshots, last_keys)
    )
    final_keys = snapshots[-1].read(PATIENT_KEYS, "patient_id", "patient_key")
    return first_keys.withColumnRenamed("patient_key", "first_key").join(
        final_keys, "patient_id"
    )


def insert_ignore_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a patient index with unique constraints on patient ID and MRN, skipping conflicting rows."""
    candidates = Extract(spark, source_dir)["patients"].where("mrn IS NOT NULL")
    order_columns = ["extract_date", "change_id"]

    def insert(batch: Batch) -> None:
        batch.replace(PATIENT_INDEX, build_unknown_member(spark, DIM_PATIENT))
        rows = candidates.select("patient_id", "mrn", *order_columns)
        dimension_loads.insert_ignoring_conflicts(
            batch, PATIENT_INDEX, rows, order_columns
        )

    return run_initial_batch(open_warehouse(spark), insert).read(PATIENT_INDEX)


def merge_patients_type1(
    spark: SparkSession, source_dir: str, full_extract_day: date = FULL_EXTRACT_DAY
) -> DataFrame:
    """Upsert daily patient changes (SCD Type 1), and return each patient's action and before/after keys."""
    patients = Extract(spark, source_dir)["patients"]
    warehouse = open_warehouse(spark)

    def merge(batch: Batch, rows: DataFrame) -> None:
        dimension_loads.overwrite_members(batch, DELIVERED_PATIENTS, rows)

    start = run_initial_batch(
        warehouse, partial(merge, rows=delivered_through(patients, full_extract_day))
    )
    *_, end = _merge_daily_batches(
        warehouse, filter_extracted_after(patients, full_extract_day), merge
    )
    return _classify_merge_outcomes(
        start, end, DELIVERED_PATIENTS, PATIENT_STATE_COLUMNS
    )


def merge_providers_type1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert daily provider changes (SCD Type 1), keeping specialty and department names in sync."""
    star = derive_star(spark, source_dir)
    warehouse = open_warehouse(spark)

    def merge(batch: Batch, rows: DataFrame) -> None:
        enriched_providers = with_specialty_and_department(rows, star)
        dimension_loads.overwrite_members(
            batch, DELIVERED_PROVIDERS, enriched_providers
        )

    start = run_initial_batch(
        warehouse, partial(merge, rows=build_initial_versions(star.source["providers"]))
    )
    *_, end = _merge_daily_batches(warehouse, star.source["provider_changes"], merge)
    return _classify_merge_outcomes(
        start, end, DELIVERED_PROVIDERS, PROVIDER_STATE_COLUMNS
    ).drop("change_id")


def merge_organization_type1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert daily specialty and department changes (SCD Type 1), propagating the names to providers."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)
    columns_by_dimension = {
        DIM_SPECIALTY: ("specialty_name", "specialty_code", "specialty_category"),
        DIM_DEPARTMENT: ("department_name", "floor", "capacity"),
        DIM_PROVIDER: ("specialty_name", "specialty_code", "department_name"),
    }
    output_columns = (
        columns_by_dimension[DIM_SPECIALTY] + columns_by_dimension[DIM_DEPARTMENT]
    )

    def merge(batch: Batch, rows: DataFrame) -> None:
        dimension_loads.merge_organization(batch, {"organization_changes": rows})

    start = run_initial_batch(
        warehouse,
        lambda batch: dimension_loads.load_dimensions(
            batch, source, REPORTING_DAY, columns_by_dimension
        ),
    )
    *_, end = _merge_daily_batches(warehouse, source["organization_changes"], merge)

    def get_merge_outcomes(dimension: Dimension) -> DataFrame:
        attributes = [name for name in dimension.columns if name != "change_id"]
        return (
            _classify_merge_outcomes(start, end, dimension, attributes)
            .where("key_after > 0")
            .selectExpr(
                f"'{dimension.name.removeprefix('dim_')}' AS dimension",
                f"{dimension.member_id} AS member_id",
                *(
                    (
                        name
                        if name in columns_by_dimension[dimension]
                        else f"NULL AS {name}"
                    )
                    for name in output_columns
                ),
                "action",
                "key_before",
                "key_after",
            )
        )

    return union_all(map(get_merge_outcomes, columns_by_dimension))


def patient_history_type2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 patient history, adding a version only when name, birth date, gender or MRN changes."""

    def merge(batch: Batch, rows: DataFrame) -> None:
        dimension_loads.merge_history(batch, PATIENT_HISTORY, rows, DEMOGRAPHIC_COLUMNS)

    *_, end = _merge_daily_batches(
        open_warehouse(spark), Extract(spark, source_dir)["patients"], merge
    )
    return end.read(PATIENT_HISTORY)


def provider_history_type2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 provider history, adding a version for each specialty or department change."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)

    def merge(batch: Batch, rows: DataFrame) -> None:
        dimension_loads.merge_history(
            batch, PROVIDER_HISTORY, rows, PROVIDER_ASSIGNMENT_COLUMNS
        )

    run_initial_batch(
        warehouse, partial(merge, rows=build_initial_versions(source["providers"]))
    )
    *_, end = _merge_daily_batches(warehouse, source["provider_changes"], merge)
    return end.read(PROVIDER_HISTORY)


def refresh_patient_ages(
    spark: SparkSession,
    source_dir: str,
    loaded_on: date = REPORTING_DAY,
    refreshed_on: date = date(2027, 2, 28),
) -> DataFrame:
    """Recompute the stored ages as of ``refreshed_on``, and return the patients whose age changed."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)

    def load(batch: Batch) -> None:
        dimension_loads.load_dimensions(batch, source, loaded_on, [DIM_PATIENT])

    old_patients = run_initial_batch(warehouse, load).read(DIM_PATIENT)
    refresh_step = partial(dimension_loads.refresh_ages, as_of=refreshed_on)
    new_patients = warehouse.run_batch("ages", refresh_step).read(DIM_PATIENT)
    return (
        old_patients.alias("old")
        .join(new_patients.alias("new"), "patient_id")
        .where("old.age != new.age")
        .selectExpr(
            "patient_id",
            "new.date_of_birth",
            "old.age AS old_age",
            "new.age AS new_age",
            "old.age_group AS old_age_group",
            "new.age_group AS new_age_group",
            "new.age_decade AS new_age_decade",
        )
    )


def _merge_daily_batches(
    warehouse: Warehouse, rows: DataFrame, merge_fn: MergeFunction
) -> list[Snapshot]:
    """Merge ``rows`` in one batch per extract date, and return the snapshot after each batch.

    Empty input still runs one batch, so that the target table is created.
    """
    return [
        warehouse.run_batch(
            f"extract-{day}",
            partial(merge_fn, rows=delivered_on(rows, day)),
            clock=get_nightly_load_time(day),
            once=True,
        )
        for day in get_extract_dates(rows) or [FULL_EXTRACT_DAY]
    ]


def _classify_merge_outcomes(
    start: Snapshot, end: Snapshot, dimension: Dimension, tracked: Sequence[str]
) -> DataFrame:
    """Label each member in ``end`` as inserted, updated or unchanged since ``start``, with before/after keys."""
    tracked_struct = f"struct({', '.join(tracked)})"
    before = start.read(dimension).selectExpr(
        dimension.member_id,
        f"{dimension.key} AS key_before",
        f"{tracked_struct} AS old_state",
    )
    after = end.read(dimension)
    action_expr = f"nvl2(key_before, IF(old_state = {tracked_struct}, 'unchanged', 'updated'), 'inserted')"
    return after.join(before, dimension.member_id, "left").selectExpr(
        *after.drop(dimension.key).columns,
        f"{action_expr} AS action",
        "key_before",
        f"{dimension.key} AS key_after",
    )
