"""Financial, clinical and operational reports that supplement the four core business questions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmart.functions.dates import DateRange
from wardmart.model.codes import READMISSION_DAYS
from wardmart.model.providers import build_provider_history
from wardmart.plans.common import REPORTING_DAY, derive_star
from wardmart.reports import (
    clinical,
    estimates,
    finance,
    operations,
    providers,
    readmissions,
    receivables,
)

# ICD-10 code prefixes for type 2 diabetes and essential hypertension.
DIABETES_AND_HYPERTENSION = {"diabetes": ("E11",), "hypertension": ("I10",)}


def fiscal_period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up volume, patients and revenue by fiscal month, with quarter, year and grand totals."""
    return finance.fiscal_rollup(derive_star(spark, source_dir))


def allocate_revenue_to_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each encounter's revenue across its diagnoses, exact to the cent."""
    return finance.revenue_by_diagnosis_link(derive_star(spark, source_dir))


def allocate_revenue_to_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per procedure, allocating each encounter's revenue across its procedure lines."""
    return finance.revenue_by_procedure(derive_star(spark, source_dir))


def diagnosis_load_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return visit counts and average diagnoses per visit by specialty and month."""
    return clinical.diagnosis_load(derive_star(spark, source_dir))


def comorbidity_cohort(
    spark: SparkSession,
    source_dir: str,
    conditions: Mapping[str, Sequence[str]] = DIABETES_AND_HYPERTENSION,
) -> DataFrame:
    """Return the encounters diagnosed with all of the given ``conditions``."""
    return clinical.find_comorbidity_cohort(derive_star(spark, source_dir), conditions)


def outcomes_by_primary_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inpatient readmissions, length of stay and revenue by primary diagnosis."""
    return clinical.outcomes_by_primary_diagnosis(derive_star(spark, source_dir))


def readmitted_encounters(
    spark: SparkSession, source_dir: str, days: int = READMISSION_DAYS
) -> DataFrame:
    """List the stays flagged as readmissions, for case review."""
    return readmissions.readmitted_encounters(derive_star(spark, source_dir), days)


def compare_readmission_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare readmission rates attributed to the index stay's specialty versus the readmission's."""
    return readmissions.attribution_comparison(derive_star(spark, source_dir))


def readmission_chains(
    spark: SparkSession, source_dir: str, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return complete chains of stays linked by readmissions, with their length and revenue."""
    return readmissions.chains(derive_star(spark, source_dir), days)


def demographic_metrics(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return volume, revenue and length of stay by age group, gender and encounter type."""
    return operations.demographics(derive_star(spark, source_dir, as_of))


def department_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return volume, wait times, complications and patient days by department and year."""
    return operations.departments(derive_star(spark, source_dir))


def department_daily_census(
    spark: SparkSession, source_dir: str, year: int = 2026
) -> DataFrame:
    """Return each department's start-of-day inpatient census versus capacity for each day of ``year``."""
    return operations.daily_census(derive_star(spark, source_dir), DateRange.year(year))


def visit_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patient counts and revenue by year and number of visits per patient."""
    return operations.visit_frequency(derive_star(spark, source_dir))


def approx_stay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 length of stay by department and encounter type."""
    return estimates.stay_percentiles(derive_star(spark, source_dir))


def provider_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return visits, revenue, procedures and work units per provider, ranked within each specialty."""
    return providers.drilldown(derive_star(spark, source_dir))


def provider_version_at_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each encounter with its provider's specialty and department as of the admission date."""
    star = derive_star(spark, source_dir)
    provider_history = build_provider_history(
        star.source["providers"], star.source["provider_changes"]
    )
    return providers.get_assignments_at_admission(star, provider_history)


def compare_specialty_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare volume and revenue per specialty under as-loaded, current and point-in-time attribution."""
    star = derive_star(spark, source_dir)
    provider_history = build_provider_history(
        star.source["providers"], star.source["provider_changes"]
    )
    return providers.specialty_attribution(star, provider_history)


def claims_aging(
    spark: SparkSession,
    source_dir: str,
    period: DateRange = DateRange(date(2020, 1, 1), date(2026, 12, 31)),
) -> DataFrame:
    """Report submitted but unpaid claims at each month end, by specialty and claim age."""
    return receivables.claims_aging(derive_star(spark, source_dir), period)
