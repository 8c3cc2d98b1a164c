"""Jobs that build pre-aggregated tables: monthly summary, trends, code pairs and patient sketches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.functions.decimals import total
from wardmart.model import tables
from wardmart.model.declarations import Table
from wardmart.model.derived import DerivedStar
from wardmart.model.summary import (
    SUMMARY_MEASURES,
    build_summary,
    get_summary_input_columns,
)
from wardmart.plans.common import (
    REPORTING_DAY,
    UPSERT_COLUMNS,
    derive_star,
    read_existing_snapshot,
    make_fact_step,
    run_initial_batch,
    open_warehouse,
)
from wardmart.reports import clinical, estimates, finance
from wardmart.sources.extracts import Extract, Source
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.dimension_loads import load_dimensions
from wardmart.warehouse.fact_loads import summarize
from wardmart.warehouse.loads import refresh_summary_month
from wardmart.warehouse.store import Batch, Snapshot


def build_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the monthly summary for all months in a single pass over the fact table."""

    def backfill(batch: Batch) -> None:
        facts = _prepare_summary_facts(batch, Extract(spark, source_dir))
        batch.replace(
            tables.MONTHLY_SUMMARY, build_summary(facts, batch.id, batch.clock)
        )

    return _summary_with_business_keys(
        run_initial_batch(open_warehouse(spark), backfill)
    )


def refresh_monthly_summary(
    spark: SparkSession,
    source_dir: str,
    months: Iterable[tuple[int, int]] = ((2026, 1), (2026, 2), (2026, 2)),
) -> DataFrame:
    """Refresh each (year, month) of an initially empty summary. Each refresh is idempotent."""

    def write_facts(batch: Batch) -> None:
        facts = _prepare_summary_facts(batch, Extract(spark, source_dir))
        batch.replace(tables.FACT.only(*facts.columns), facts)

    warehouse = open_warehouse(spark)
    run_initial_batch(warehouse, write_facts)
    for year, month in months:
        refresh_summary_month(warehouse, year, month)
    return _summary_with_business_keys(warehouse.snapshot())


def refresh_touched_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply encounter changes, refresh only the affected summary months, and return summary totals."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)
    run_initial_batch(
        warehouse,
        make_fact_step(source, [*UPSERT_COLUMNS, *get_summary_input_columns()]),
        summarize,
    )
    delivery = Delivery({"encounter_changes": source["encounter_changes"]}, source)
    snapshot = warehouse.run_batch("changes", delivery.steps())
    summary = snapshot.identify(
        snapshot.read(tables.MONTHLY_SUMMARY), tables.DIM_DEPARTMENT
    )
    return summary.groupBy("date_key", "department_id").agg(
        F.sum("encounter_count").alias("encounter_count"),
        total("total_allowed_amount").alias("total_allowed_amount"),
        F.sum("readmission_count").alias("readmission_count"),
    )


def report_from_summary(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = finance.QUARTER_AND_SPECIALTY,
) -> DataFrame:
    """Compute dashboard metrics from the monthly summary only, by default per quarter and specialty."""
    star = derive_star(spark, source_dir)
    summary = tables.MONTHLY_SUMMARY
    [grain] = summary.unique
    totals = star.read(summary, *grain, *finance.DASHBOARD_TOTALS)
    stored_tables = {
        summary: open_warehouse(spark).publish(Table(summary.name), totals)
    }
    return finance.from_summary(
        DerivedStar(spark, star.source, star.as_of, stored_tables), by
    )


def diagnosis_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize encounter counts per diagnosis and month."""
    return _store_diagnosis_trend(spark, source_dir, "month")


def diagnosis_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize encounter counts per diagnosis and day, for outbreak detection."""
    return _store_diagnosis_trend(spark, source_dir, "day")


def materialize_diagnosis_procedure_pairs(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Materialize every diagnosis-procedure pair within each encounter."""
    star = derive_star(spark, source_dir)
    stored_pairs = open_warehouse(spark).publish(
        clinical.DIAGNOSIS_PROCEDURE_PAIRS, clinical.pairings(star)
    )
    # In the derived star schema, encounter_key equals encounter_id.
    return star.identify(
        stored_pairs, tables.DIM_DIAGNOSIS, tables.DIM_PROCEDURE
    ).selectExpr(
        "encounter_key AS encounter_id",
        "diagnosis_id",
        "diagnosis_sequence",
        "line_id",
        "procedure_id",
    )


def top_pairs_from_stored_pairs(
    spark: SparkSession, source_dir: str, k: int = 20, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` (primary diagnosis, procedure) pairs from the materialized pairs table.

    Reads the table from ``warehouse_dir`` if given; otherwise materializes it first.
    """
    if warehouse_dir:
        snapshot = read_existing_snapshot(spark, warehouse_dir)
        return clinical.get_top_materialized_pairs(
            snapshot.read(clinical.DIAGNOSIS_PROCEDURE_PAIRS), snapshot, k
        )
    star = derive_star(spark, source_dir)
    stored_pairs = open_warehouse(spark).publish(
        clinical.DIAGNOSIS_PROCEDURE_PAIRS, clinical.pairings(star)
    )
    return clinical.get_top_materialized_pairs(stored_pairs, star, k)


def approx_unique_patients_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients per quarter, per year and overall from stored monthly sketches."""
    star = derive_star(spark, source_dir)
    sketches = estimates.patient_sketches(star)
    stored_sketches = open_warehouse(spark).publish(
        estimates.PATIENT_SKETCHES, sketches
    )
    return estimates.roll_up_unique_patients(stored_sketches, star)


def _store_diagnosis_trend(
    spark: SparkSession, source_dir: str, grain: str
) -> DataFrame:
    star = derive_star(spark, source_dir)
    trend = clinical.diagnosis_trend(star, grain)
    stored_trend = open_warehouse(spark).publish(
        clinical.DIAGNOSIS_TRENDS[grain], trend
    )
    period_column, _, *count_columns = trend.columns
    enriched_trend = star.describe(
        stored_trend, tables.DIM_DIAGNOSIS, "diagnosis_id", "icd10_code"
    )
    return enriched_trend.select(
        period_column, "diagnosis_id", "icd10_code", *count_columns
    )


def _prepare_summary_facts(batch: Batch, source: Source) -> DataFrame:
    """Load the dimensions the summary references, and use them to derive the facts to aggregate."""
    dimensions = (
        tables.DIM_SPECIALTY,
        tables.DIM_DEPARTMENT,
        tables.DIM_ENCOUNTER_TYPE,
    )
    load_dimensions(batch, source, REPORTING_DAY, dimensions)
    stored_dimensions = {dimension: batch.read(dimension) for dimension in dimensions}
    return DerivedStar(batch.spark, source, REPORTING_DAY, stored_dimensions).facts(
        *get_summary_input_columns()
    )


def _summary_with_business_keys(snapshot: Snapshot) -> DataFrame:
    """Read the summary, replacing surrogate keys with business keys and the encounter type name."""
    business_keys = {
        tables.DIM_SPECIALTY: "specialty_id",
        tables.DIM_DEPARTMENT: "department_id",
        tables.DIM_ENCOUNTER_TYPE: "encounter_type",
    }
    summary = snapshot.read(tables.MONTHLY_SUMMARY)
    for dimension, column in business_keys.items():
        summary = snapshot.describe(summary, dimension, column)
    return summary.selectExpr("date_key", *business_keys.values(), *SUMMARY_MEASURES)
