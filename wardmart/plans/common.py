"""Default dates and the setup and output helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from wardmart.model.derived import DerivedStar
from wardmart.model.facts import AUDIT_COLUMNS
from wardmart.model.tables import (
    DIM_DIAGNOSIS,
    DIM_PROVIDER,
    DIMENSIONS,
    FACT,
    PROCEDURE_BRIDGE,
)
from wardmart.model.visits import RAW_VISIT_COLUMNS
from wardmart.sources.extracts import (
    Extract,
    Source,
    filter_extracted_after,
    delivered_through,
    get_extract_dates,
    override_tables,
)
from wardmart.sources.scratch import new_scratch_path
from wardmart.warehouse.fact_loads import assign_surrogate_keys, load_facts
from wardmart.warehouse.loads import daily_load, full_load, get_nightly_load_time
from wardmart.warehouse.store import Batch, Snapshot, Step, Warehouse

# The date of the full extract, and the as-of date for computing ages.
FULL_EXTRACT_DAY = date(2027, 1, 3)
REPORTING_DAY = date(2027, 1, 7)

# Columns the fact table needs in order to support upserts.
UPSERT_COLUMNS = (*RAW_VISIT_COLUMNS, "encounter_type_key", *AUDIT_COLUMNS)

# Fact columns that need a dimension lookup but are not foreign keys to that dimension.
_LOOKUP_DIMENSIONS = {
    "diagnosis_count": DIM_DIAGNOSIS.name,
    "specialty_key": DIM_PROVIDER.name,
}


def derive_star(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DerivedStar:
    """Derive the star schema from the extract in ``source_dir`` without writing it to a warehouse."""
    return DerivedStar(spark, Extract(spark, source_dir), as_of)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, or a new one in the shared checkpoint directory."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    verify: bool = True,
) -> Warehouse:
    """Run a full load from the extract in ``source_dir`` and return the warehouse."""
    warehouse = open_warehouse(spark, warehouse_dir)
    load_time = get_nightly_load_time(FULL_EXTRACT_DAY)
    full_load(
        warehouse,
        Extract(spark, source_dir),
        clock=load_time,
        as_of=REPORTING_DAY,
        verify=verify,
    )
    return warehouse


def read_existing_snapshot(spark: SparkSession, warehouse_dir: str) -> Snapshot:
    """Return a snapshot of an existing warehouse, including its archive.

    Raises ``LookupError`` if there is no fact table, so a mistyped path cannot pass as a clean warehouse.
    """
    snapshot = Warehouse(spark, warehouse_dir).snapshot().whole()
    if not snapshot.has(FACT):
        raise LookupError(f"there is no warehouse in {warehouse_dir}")
    return snapshot


def replay_encounter_changes(warehouse: Warehouse, source: Source) -> Snapshot:
    """Run the daily load on the encounter changes for each extract date, in order."""
    for day in get_extract_dates(source["encounter_changes"]):
        daily_load(warehouse, source, day, tables=["encounter_changes"])
    return warehouse.snapshot()


def split_source_by_day(source: Source, day: date) -> tuple[Source, Source]:
    """Split ``source`` in two: patient versions extracted on or before ``day``, and those after it."""
    patients = source["patients"]
    return (
        override_tables(source, patients=delivered_through(patients, day)),
        override_tables(source, patients=filter_extracted_after(patients, day)),
    )


def run_initial_batch(warehouse: Warehouse, *steps: Step) -> Snapshot:
    """Run ``steps`` sequentially as the initial batch, which loads the full extract."""
    named_steps = {f"step {number}": step for number, step in enumerate(steps, start=1)}
    return warehouse.run_batch(
        "first-load", named_steps, clock=get_nightly_load_time(FULL_EXTRACT_DAY)
    )


def make_fact_step(source: Source, columns: Collection[str]) -> Step:
    """Create a step that loads the fact table with only its keys and ``columns``, plus the required dimensions."""
    table = FACT.only("encounter_key", "encounter_id", "month_key", *columns)
    required_names = {
        name
        for field in table.fields
        for name in (field.parent, _LOOKUP_DIMENSIONS.get(field.name))
    }
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.name in required_names
    ]

    def load(batch: Batch) -> None:
        load_facts(
            batch,
            source,
            assign_surrogate_keys(batch, source, REPORTING_DAY, dimensions),
            table,
        )

    return load


def with_procedure_link_count(facts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``procedure_links``, the number of procedure bridge rows for each fact row."""
    return with_child_count(facts, snapshot.read(PROCEDURE_BRIDGE), "procedure_links")


def with_child_count(
    facts: DataFrame, child_df: DataFrame, count_column: str
) -> DataFrame:
    """Add ``count_column``, the number of ``child_df`` rows matching each fact's ``encounter_key``."""
    counts = child_df.groupBy("encounter_key").agg(count("*").alias(count_column))
    return facts.join(counts, "encounter_key", "left").fillna({count_column: 0})


def cast_visit_number_to_int(facts: DataFrame) -> DataFrame:
    """Cast ``encounter_sequence_number`` from its stored bigint type to int for output."""
    return facts.withColumn(
        "encounter_sequence_number", expr("int(encounter_sequence_number)")
    )
