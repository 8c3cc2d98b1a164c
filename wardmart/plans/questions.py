"""Reporting jobs: the four business queries on the source tables and the star schema, and the reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmart.model.codes import READMISSION_DAYS
from wardmart.plans.common import derive_star
from wardmart.reports import source_questions, star_questions, views
from wardmart.sources.extracts import Extract


def source_monthly_encounters(
    spark: SparkSession, source_dir: str, year: int = 2020
) -> DataFrame:
    """Count encounters and patients by specialty, month and encounter type, using the source tables."""
    return source_questions.monthly_encounters(Extract(spark, source_dir), year)


def source_top_pairs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent primary diagnosis and procedure pairs, using the source tables."""
    return source_questions.top_pairs(Extract(spark, source_dir), k)


def source_readmission_rate(
    spark: SparkSession, source_dir: str, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return the share of inpatient discharges followed by a readmission, by specialty."""
    return source_questions.readmission_rate(Extract(spark, source_dir), days)


def source_readmission_pairs(
    spark: SparkSession, source_dir: str, days: int = READMISSION_DAYS
) -> DataFrame:
    """Pair each inpatient discharge with every readmission that followed it."""
    return source_questions.readmission_pairs(Extract(spark, source_dir), days)


def source_revenue(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Sum billed and allowed amounts by specialty and month, using all paid and processing bills."""
    return source_questions.revenue(Extract(spark, source_dir), year)


def warehouse_monthly_encounters(
    spark: SparkSession, source_dir: str, year: int = 2026
) -> DataFrame:
    """Count encounters and patients by specialty, month and encounter type, using the fact table."""
    return star_questions.monthly_encounters(derive_star(spark, source_dir), year)


def warehouse_top_pairs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent primary diagnosis and procedure pairs, using the two bridge tables."""
    return star_questions.top_pairs(derive_star(spark, source_dir), k)


def warehouse_readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of inpatient discharges that were themselves readmissions, by specialty."""
    return star_questions.readmission_rate(derive_star(spark, source_dir))


def warehouse_revenue(
    spark: SparkSession, source_dir: str, year: int = 2026
) -> DataFrame:
    """Sum billed and allowed amounts by specialty and month, using each fact's current bill."""
    return star_questions.revenue(derive_star(spark, source_dir), year)


def encounter_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``vw_encounter_summary``: each encounter with all its attributes and measures."""
    return _read_view(spark, source_dir, "vw_encounter_summary")


def encounter_unit_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each encounter's allowed rate and its revenue per diagnosis and per procedure."""
    return encounter_summary_view(spark, source_dir).selectExpr(
        "encounter_id",
        "encounter_date",
        "discharge_date",
        "patient_id",
        "provider_id",
        "npi",
        "specialty_name",
        "specialty_code",
        "specialty_category",
        "department_name",
        "department_type",
        "floor",
        "diagnosis_count",
        "procedure_count",
        "claim_amount",
        "allowed_amount",
        "allowed_rate_pct",
        "allowed_per_diagnosis",
        "allowed_per_procedure",
    )


def readmission_analysis_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``vw_readmission_analysis``: 7, 30 and 90-day rates by month, specialty and department."""
    return _read_view(spark, source_dir, "vw_readmission_analysis")


def financial_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``vw_financial_summary``: volume and revenue by month, organization and claim status."""
    return _read_view(spark, source_dir, "vw_financial_summary")


def sql_over_views(
    spark: SparkSession, source_dir: str, sql: str = views.YEARLY_OVERVIEW_SQL
) -> DataFrame:
    """Run SQL against the three reporting views. The default query is a yearly overview using all three."""
    views.register_views(derive_star(spark, source_dir))
    return spark.sql(sql)


def _read_view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    views.register_views(derive_star(spark, source_dir), name)
    return spark.table(name)
