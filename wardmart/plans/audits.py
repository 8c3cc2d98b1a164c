"""Data quality jobs: source profiling, constraint checks and source-to-warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmart.model.declarations import Table
from wardmart.model.visits import get_admitted_visits
from wardmart.plans.common import (
    derive_star,
    read_existing_snapshot,
    make_fact_step,
    run_initial_batch,
    load_warehouse,
    open_warehouse,
)
from wardmart.quality import integrity, screening, source_audits
from wardmart.sources.extracts import Extract
from wardmart.sources.schemas import CORE_TABLES, ENCOUNTER_TABLES
from wardmart.warehouse.loads import reconcile_loaded
from wardmart.warehouse.store import Batch, Snapshot


def read_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the extracts against their declared schemas, and count rows, duplicates and nulls."""
    return source_audits.profile_source_tables(
        Extract(spark, source_dir).validated(*CORE_TABLES)
    )


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys per relationship in the rows to be loaded."""
    return source_audits.orphans(Extract(spark, source_dir))


def uniqueness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates of each warehouse unique key in the rows to be loaded."""
    return source_audits.duplicates(Extract(spark, source_dir))


def column_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing values, length violations and undocumented codes in the rows to be loaded."""
    return source_audits.broken_rules(Extract(spark, source_dir))


def shared_record_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find medical record numbers (MRNs) shared by multiple patients."""
    return integrity.shared_record_numbers(derive_star(spark, source_dir))


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid rows with their rejection reasons, and write valid rows separately."""
    source = Extract(spark, source_dir)

    def validate_and_split(batch: Batch) -> None:
        encounter_ids = batch.scratch.stage(
            get_admitted_visits(source["encounters"]).select("encounter_id")
        )
        flagged_tables = screening.flag_invalid_rows(
            source, ENCOUNTER_TABLES, encounter_ids, batch.scratch
        )
        outputs = {
            Table(f"accepted_{name}"): screening.get_accepted_rows(df)
            for name, df in flagged_tables.items()
        }
        outputs[screening.QUARANTINE] = screening.get_rejected_rows(
            flagged_tables, batch.id
        )
        batch.replace_all(outputs)

    snapshot = run_initial_batch(open_warehouse(spark), validate_and_split)
    return snapshot.read(
        screening.QUARANTINE,
        "table_name",
        "encounter_id",
        "row_id",
        "reasons",
        "copies",
    )


def reconcile_source_and_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly volume and revenue between source and fact table, explaining each difference.

    Reads the fact table from ``warehouse_dir`` if given; otherwise loads one first.
    """
    source = Extract(spark, source_dir)
    if warehouse_dir:
        snapshot = read_existing_snapshot(spark, warehouse_dir)
    else:
        columns = ["source_provider_id", "claim_status", "allowed_amount"]
        snapshot = run_initial_batch(
            open_warehouse(spark), make_fact_step(source, columns)
        )
    return reconcile_loaded(source, snapshot).drop("unexplained_encounters")


def warehouse_foreign_key_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count null and orphaned values of each declared foreign key in a warehouse."""
    return integrity.check_foreign_keys(
        _load_audit_snapshot(spark, source_dir, warehouse_dir)
    )


def warehouse_uniqueness_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count duplicates of each declared primary and unique key in a warehouse."""
    return integrity.check_unique_keys(
        _load_audit_snapshot(spark, source_dir, warehouse_dir)
    )


def warehouse_column_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations of the declared column constraints in a warehouse."""
    return integrity.check_column_rules(
        _load_audit_snapshot(spark, source_dir, warehouse_dir)
    )


def _load_audit_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Snapshot:
    """Read ``warehouse_dir`` if given; otherwise run a trial load, unverified so violations do not abort it."""
    if warehouse_dir:
        return read_existing_snapshot(spark, warehouse_dir)
    return load_warehouse(spark, source_dir, verify=False).snapshot()
