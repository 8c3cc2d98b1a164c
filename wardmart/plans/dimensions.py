"""Jobs that build and load each of the eight dimensions individually."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from wardmart.model import tables
from wardmart.model.declarations import Dimension
from wardmart.model.visits import (
    get_admitted_visits,
    map_encounters_to_visits,
    with_date_keys,
)
from wardmart.plans.common import (
    REPORTING_DAY,
    make_fact_step,
    run_initial_batch,
    open_warehouse,
)
from wardmart.quality import integrity
from wardmart.sources.extracts import Extract
from wardmart.warehouse.companions import ENCOUNTER_TYPE_NORM_STATS, refresh_norms
from wardmart.warehouse.dimension_loads import (
    add_unknown_members,
    load_dimensions,
    report_shared_record_numbers,
)
from wardmart.warehouse.store import Batch, Snapshot


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the date dimension and count admissions per day; out-of-range dates map to the unknown member."""
    dim_date = _load_dimensions(spark, source_dir, tables.DIM_DATE).read(
        tables.DIM_DATE
    )
    visits = with_date_keys(
        get_admitted_visits(Extract(spark, source_dir)["encounters"])
    )
    admission_counts = visits.groupBy("date_key").agg(
        count("*").alias("encounter_count")
    )
    return dim_date.join(admission_counts, "date_key", "left").fillna(
        {"encounter_count": 0}
    )


def load_dim_patient(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Load the patient dimension with full name, age and gender label, and record any shared MRNs."""

    def load(batch: Batch) -> None:
        load_dimensions(batch, Extract(spark, source_dir), as_of, [tables.DIM_PATIENT])

    snapshot = run_initial_batch(
        open_warehouse(spark), load, report_shared_record_numbers
    )
    return snapshot.read(tables.DIM_PATIENT).drop("change_id")


def load_dim_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the specialty dimension with categories and flags."""
    return (
        _load_dimensions(spark, source_dir, tables.DIM_SPECIALTY)
        .read(tables.DIM_SPECIALTY)
        .drop("change_id")
    )


def load_dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the department dimension with location, capacity and care settings."""
    return (
        _load_dimensions(spark, source_dir, tables.DIM_DEPARTMENT)
        .read(tables.DIM_DEPARTMENT)
        .drop("change_id")
    )


def load_dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the provider dimension with denormalized specialty and department attributes."""
    parent_dimensions = (tables.DIM_SPECIALTY, tables.DIM_DEPARTMENT)
    snapshot = _load_dimensions(
        spark, source_dir, *parent_dimensions, tables.DIM_PROVIDER
    )
    return snapshot.identify(
        snapshot.read(tables.DIM_PROVIDER), *parent_dimensions
    ).selectExpr(
        "provider_key",
        "provider_id",
        "first_name",
        "last_name",
        "full_name",
        "credential",
        "npi",
        "specialty_id",
        "specialty_name",
        "specialty_code",
        "department_id",
        "department_name",
        "provider_type",
        "is_active",
        "hire_date",
    )


def load_dim_encounter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the encounter type dimension, and count the encounters and raw spellings mapped to each type."""
    encounter_types = _load_dimensions(
        spark, source_dir, tables.DIM_ENCOUNTER_TYPE
    ).read(
        tables.DIM_ENCOUNTER_TYPE,
        "encounter_type_key",
        "encounter_type",
        "encounter_type_code",
        "encounter_type_category",
        "is_admission",
        "is_same_day",
    )
    mapping_counts = (
        map_encounters_to_visits(Extract(spark, source_dir)["encounters"])
        .groupBy("encounter_type_key", "source_encounter_type")
        .agg(count_distinct("encounter_id").alias("encounters"))
        .groupBy("encounter_type_key")
        .agg(
            F.sum("encounters").alias("encounter_count"),
            count("source_encounter_type").alias("spelling_count"),
        )
    )
    return encounter_types.join(mapping_counts, "encounter_type_key", "left").fillna(0)


def fill_encounter_type_norms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populate each encounter type's median duration and interquartile range of claim amounts."""
    warehouse = open_warehouse(spark)
    dimension = tables.DIM_ENCOUNTER_TYPE
    columns = [dimension.key, "encounter_date", "discharge_date", "claim_amount"]
    run_initial_batch(warehouse, make_fact_step(Extract(spark, source_dir), columns))
    snapshot = refresh_norms(warehouse)
    counts = snapshot.read(
        ENCOUNTER_TYPE_NORM_STATS, dimension.key, "duration_count", "claim_count"
    )
    return (
        snapshot.read(dimension)
        .join(counts, dimension.key, "left")
        .selectExpr(
            "encounter_type",
            "zeroifnull(duration_count) AS duration_count",
            "expected_duration_hours",
            "expected_duration_days",
            "zeroifnull(claim_count) AS claim_count",
            "typical_claim_range_min",
            "typical_claim_range_max",
        )
    )


def load_dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the diagnosis dimension with short ICD-10 codes (dots removed) and categories."""
    snapshot = _load_dimensions(spark, source_dir, tables.DIM_DIAGNOSIS)
    return snapshot.read(tables.DIM_DIAGNOSIS).selectExpr(
        "diagnosis_key",
        "diagnosis_id",
        "icd10_code",
        "icd10_description",
        "icd10_code_short",
        "diagnosis_category",
        "body_system",
        "severity_level",
        "is_chronic",
        "is_acute",
        "is_reportable",
        "is_preventable",
    )


def load_dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the procedure dimension with short CPT codes, relative value units and categories."""
    snapshot = _load_dimensions(spark, source_dir, tables.DIM_PROCEDURE)
    return snapshot.read(tables.DIM_PROCEDURE).selectExpr(
        "procedure_key",
        "procedure_id",
        "cpt_code",
        "cpt_description",
        "cpt_code_short",
        "procedure_category",
        "procedure_type",
        "body_region",
        "relative_value_units",
        "typical_reimbursement",
        "typical_duration_minutes",
        "requires_anesthesia",
        "is_surgical",
        "is_invasive",
        "requires_pre_auth",
    )


def seed_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed unknown members twice and count them, to show that each dimension still has exactly one."""
    load = partial(
        load_dimensions, source=Extract(spark, source_dir), as_of=REPORTING_DAY
    )
    snapshot = run_initial_batch(
        open_warehouse(spark), load, add_unknown_members, add_unknown_members
    )
    return integrity.count_unknown_members(snapshot)


def _load_dimensions(
    spark: SparkSession, source_dir: str, *dimensions: Dimension
) -> Snapshot:
    source = Extract(spark, source_dir)
    load = partial(
        load_dimensions, source=source, as_of=REPORTING_DAY, dimensions=dimensions
    )
    return run_initial_batch(open_warehouse(spark), load)
