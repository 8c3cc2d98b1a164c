"""Full loads and incremental merges for dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from wardmart.model.declarations import Dimension, Table
from wardmart.model.dimensions import (
    build_dimension,
    members,
    patient_members,
    build_provider_rows,
    build_unknown_member,
    with_ages_on,
    with_current_organization,
)
from wardmart.model.tables import (
    DIM_DEPARTMENT,
    DIM_DIAGNOSIS,
    DIM_PATIENT,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    DIMENSIONS,
)
from wardmart.operators.keys import assign_keys, deduplicate_and_assign_keys
from wardmart.operators.slowly_changing import (
    get_latest_daily_changes,
    build_type2_versions,
    merge_type1,
    merge_type2,
    new_members,
)
from wardmart.operators.unique_insert import insert_ignore
from wardmart.quality.integrity import shared_record_numbers, count_unknown_members
from wardmart.session import run_concurrently
from wardmart.sources.changes import get_table_changes
from wardmart.sources.extracts import Source
from wardmart.sources.literals import create_literal_df
from wardmart.warehouse.store import Batch

log = logging.getLogger(__name__)

SHARED_RECORD_NUMBERS = Table("etl_shared_record_numbers")
INSERT_COUNTS = Table("etl_insert_counts")


def load_dimensions(
    batch: Batch,
    source: Source,
    as_of: date,
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> None:
    """Rebuild ``dimensions`` concurrently, each with surrogate keys starting at 1 and an unknown member."""

    def build_keyed_members(dimension: Dimension) -> DataFrame:
        if dimension is DIM_PATIENT:
            build_patients = partial(patient_members, as_of=as_of)
            return deduplicate_and_assign_keys(
                source["patients"],
                dimension.key,
                dimension.member_id,
                batch.scratch,
                build_patients,
            )
        df = members(dimension, source, batch, as_of)
        return (
            assign_keys(df, dimension.key, [dimension.member_id], batch.scratch)
            if dimension.member_id
            else df
        )

    def load_dimension(dimension: Dimension) -> None:
        members_df = build_keyed_members(dimension)
        batch.create(dimension)
        batch.replace(dimension, build_dimension(members_df, dimension))

    def load_concurrently(candidates: Collection[Dimension]) -> None:
        run_concurrently(
            batch.spark,
            [partial(load_dimension, dim) for dim in candidates if dim in dimensions],
        )

    def load_organization() -> None:
        load_concurrently([DIM_SPECIALTY, DIM_DEPARTMENT])
        load_concurrently([DIM_PROVIDER])

    independent_dims = set(dimensions) - {DIM_SPECIALTY, DIM_DEPARTMENT, DIM_PROVIDER}
    run_concurrently(
        batch.spark, [load_organization, partial(load_concurrently, independent_dims)]
    )


def report_shared_record_numbers(batch: Batch) -> None:
    """Store the record numbers shared by multiple patients, and log a warning if there are any."""
    batch.replace(SHARED_RECORD_NUMBERS, shared_record_numbers(batch))
    count = batch.read(SHARED_RECORD_NUMBERS).count()
    if count:
        log.warning(
            "record numbers held by several patients: %d, see %s",
            count,
            SHARED_RECORD_NUMBERS.name,
        )


def add_unknown_members(batch: Batch) -> None:
    """Append the unknown member to each dimension that is missing it, without rewriting existing rows."""
    missing_unknown = {
        row.table_name
        for row in count_unknown_members(batch).where("unknown_count = 0").collect()
    }
    jobs = [
        partial(batch.append, dimension, build_unknown_member(batch.spark, dimension))
        for dimension in DIMENSIONS
        if dimension.name in missing_unknown
    ]
    run_concurrently(batch.spark, jobs)


def insert_new_members(
    batch: Batch, dimension: Dimension, delivered: DataFrame
) -> None:
    """Append the new members in ``delivered`` and ignore changes to existing ones (SCD Type 0)."""
    batch.append(dimension, _apply_merge(new_members, batch, dimension, delivered))


def overwrite_members(batch: Batch, dimension: Dimension, delivered: DataFrame) -> None:
    """Upsert the ``delivered`` members, preserving existing surrogate keys (SCD Type 1)."""
    merged_df = _apply_merge(merge_type1, batch, dimension, delivered)
    batch.upsert(dimension, merged_df, merged_df.select(dimension.key))


def update_members(
    batch: Batch, dimension: Dimension, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to all members and write only the rows that changed."""
    existing_df = batch.read(dimension)
    row_struct = struct(*existing_df.columns)
    transformed_df = transform(existing_df.withColumn("_stored", row_struct))
    changed_df = batch.scratch.stage(
        transformed_df.where(row_struct != col("_stored")).select(*existing_df.columns)
    )
    batch.upsert(dimension, changed_df, changed_df.select(dimension.key))


def insert_ignoring_conflicts(
    batch: Batch, table: Table, incoming_df: DataFrame, order_by: Sequence[str]
) -> int:
    """Append the rows that violate none of the table's single-column unique keys, in ``order_by`` order.

    Returns the number of distinct rows skipped. Inserted and skipped counts are recorded in :data:`INSERT_COUNTS`.
    """
    unique_columns = [column for (column,) in table.unique]
    inserted_df = insert_ignore(
        batch.read(table), incoming_df, unique_columns, order_by, batch.scratch
    )
    distinct_df = incoming_df.select(*order_by).distinct()
    _, incoming_count, inserted_count = run_concurrently(
        batch.spark,
        [
            partial(batch.append, table, inserted_df),
            distinct_df.count,
            inserted_df.count,
        ],
    )
    skipped_count = incoming_count - inserted_count
    counts = {
        "table_name": table.name,
        "etl_batch_id": batch.id,
        "inserted": inserted_count,
        "skipped": skipped_count,
    }
    schema = "table_name string, etl_batch_id int, inserted bigint, skipped bigint"
    batch.append(INSERT_COUNTS, create_literal_df(batch.spark, schema, [counts]))
    log.info(
        "%s took %d rows and skipped %d", table.name, inserted_count, skipped_count
    )
    return skipped_count


def merge_patients(batch: Batch, patients: DataFrame) -> None:
    """Upsert ``patients`` and refresh the ages of all other patients."""
    overwrite_members(batch, DIM_PATIENT, patient_members(patients, batch.clock.date()))
    refresh_ages(batch, batch.clock.date())


def merge_providers(batch: Batch, provider_changes_df: DataFrame) -> None:
    """Upsert providers with their current specialty and department."""
    overwrite_members(
        batch, DIM_PROVIDER, build_provider_rows(provider_changes_df, batch)
    )


def merge_organization(batch: Batch, delivered: Source) -> None:
    """Upsert specialties and departments from any reference tables or change feed in ``delivered``.

    New names are propagated to providers, and references to the unknown member are resolved once the
    provider's specialty or department arrives.
    """

    def merge_dimension(dimension: Dimension) -> bool:
        incoming_dfs = (
            [delivered[dimension.source]] if dimension.source in delivered else []
        )
        if "organization_changes" in delivered:
            incoming_dfs.append(
                get_table_changes(dimension.source, delivered["organization_changes"])
            )
        for df in incoming_dfs:
            overwrite_members(batch, dimension, df)
        return bool(incoming_dfs)

    if any(
        run_concurrently(
            batch.spark,
            [partial(merge_dimension, dim) for dim in (DIM_SPECIALTY, DIM_DEPARTMENT)],
        )
    ):
        update_members(
            batch, DIM_PROVIDER, partial(with_current_organization, star=batch)
        )


def merge_code_release(batch: Batch, delivered: Source) -> None:
    """Insert any new diagnosis and procedure codes in ``delivered``. Existing codes are never updated."""

    def insert_codes(dimension: Dimension) -> None:
        insert_new_members(
            batch, dimension, members(dimension, delivered, batch, batch.clock.date())
        )

    delivered_dims = [
        dim for dim in (DIM_DIAGNOSIS, DIM_PROCEDURE) if dim.source in delivered
    ]
    run_concurrently(
        batch.spark, [partial(insert_codes, dimension) for dimension in delivered_dims]
    )


def refresh_ages(batch: Batch, as_of: date) -> None:
    """Recompute the stored patient ages and age bands for the ``as_of`` date."""
    update_members(batch, DIM_PATIENT, partial(with_ages_on, as_of=as_of))


def merge_history(
    batch: Batch, history: Dimension, changes: DataFrame, tracked: Sequence[str]
) -> None:
    """Merge ``changes`` into an SCD Type 2 dimension and append them to its state log."""
    states_table = Table(f"{history.name}_states")
    member_id, key = history.member_id, history.key
    if batch.has(history):
        existing_df = batch.read(history)
        states_df = batch.read(states_table)
        last_key = batch.last_key(history)
        versions_df = merge_type2(
            existing_df,
            states_df,
            changes,
            member_id,
            key,
            tracked,
            last_key,
            batch.scratch,
        )
    else:
        initial_df = build_type2_versions(changes, member_id, tracked)
        versions_df = assign_keys(
            initial_df, key, [member_id, "effective_date"], batch.scratch
        ).select(key, *initial_df.columns)
    run_concurrently(
        batch.spark,
        [
            partial(batch.replace, history, versions_df),
            partial(
                batch.append,
                states_table,
                get_latest_daily_changes(changes, member_id, tracked),
            ),
        ],
    )


def _apply_merge(
    merge_fn: Callable[..., DataFrame],
    batch: Batch,
    dimension: Dimension,
    delivered: DataFrame,
) -> DataFrame:
    """Apply ``merge_fn`` to the stored dimension, treating it as empty if it does not exist yet."""
    unkeyed_df = delivered.withColumn(dimension.key, expr("CAST(NULL AS BIGINT)"))
    if dimension.fields:
        unkeyed_df = dimension.conform(unkeyed_df, fill_nulls=True)
    existing_df = (
        batch.read(dimension) if batch.has(dimension) else unkeyed_df.where("false")
    )
    return merge_fn(
        existing_df,
        unkeyed_df,
        dimension.member_id,
        dimension.key,
        batch.last_key(dimension),
        batch.scratch,
    )
