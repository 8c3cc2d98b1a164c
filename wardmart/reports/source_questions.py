"""Queries that answer the four business questions directly from the normalized source tables.

Unlike the star schema queries, these drop visits with no matching provider or specialty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    month,
)

from wardmart.functions.dates import DateRange, calendar_days_between
from wardmart.functions.decimals import TOTAL_TYPE, percent, ratio
from wardmart.functions.text import canonicalize_code
from wardmart.model.billing import is_revenue_status
from wardmart.model.clinical import IS_PRIMARY
from wardmart.model.codes import ENCOUNTER_TYPE_KEYS, READMISSION_DAYS, REVENUE_STATUSES
from wardmart.model.history import with_readmission_outcome
from wardmart.model.visits import (
    IS_DISCHARGED,
    IS_INPATIENT,
    get_admitted_visits,
    map_encounters_to_visits,
)
from wardmart.operators.joins import join_within_days, join_lookup
from wardmart.operators.pairs import CodeList, build_distinct_pairs, get_top_pairs
from wardmart.sources.extracts import Source

DIAGNOSIS_TEXT_COLUMNS = ("icd10_code", "icd10_description")
PROCEDURE_TEXT_COLUMNS = ("cpt_code", "cpt_description")


def join_provider_specialty(visits: DataFrame, source: Source) -> DataFrame:
    """Add the provider's ``specialty_name``, dropping visits with no matching provider or specialty."""
    # Join the lookups one at a time: Spark has size statistics for each table, but not for their join.
    providers = source["providers"].select("provider_id", "specialty_id")
    matched_visits = join_lookup(
        visits, providers, {"source_provider_id": "provider_id"}, "inner"
    )
    specialties = source["specialties"].select("specialty_id", "specialty_name")
    return join_lookup(matched_visits, specialties, "specialty_id", "inner").drop(
        "specialty_id"
    )


def monthly_encounters(source: Source, year: int) -> DataFrame:
    """Count visits and patients in ``year`` by specialty, month and visit type, latest month first."""
    visits = map_encounters_to_visits(source["encounters"]).where(
        DateRange.year(year).holds("encounter_date")
    )
    counts = (
        join_provider_specialty(visits, source)
        .groupBy(
            "specialty_name",
            month("encounter_date").alias("month"),
            canonicalize_code("source_encounter_type", ENCOUNTER_TYPE_KEYS).alias(
                "encounter_type"
            ),
        )
        .agg(
            count_distinct("encounter_id").alias("total_encounters"),
            count_distinct("source_patient_id").alias("unique_patients"),
        )
    )
    labelled = _with_month_label(counts, year)
    return labelled.orderBy(desc("month"), "specialty_name", "encounter_type")


def top_pairs(source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` (primary diagnosis, procedure) pairs by encounter count."""
    diagnoses = CodeList(
        source["diagnosis_codes"], "diagnosis_id", DIAGNOSIS_TEXT_COLUMNS
    )
    procedures = CodeList(
        source["procedure_codes"], "procedure_id", PROCEDURE_TEXT_COLUMNS
    )
    primary_diagnoses = source["encounter_diagnoses"].where(IS_PRIMARY)
    procedure_lines = source["encounter_procedures"]
    pairs = build_distinct_pairs(
        primary_diagnoses, procedure_lines, "encounter_id", diagnoses, procedures
    )
    return get_top_pairs(pairs, diagnoses, procedures, "encounter_count", k)


def readmission_pairs(source: Source, days: int = READMISSION_DAYS) -> DataFrame:
    """Pair each inpatient discharge that has a known provider with every readmission within ``days``."""
    stays = _get_inpatient_stays(source)
    providers = source["providers"].selectExpr(
        "provider_id AS source_provider_id", "specialty_id"
    )
    discharges = join_lookup(
        stays.where(IS_DISCHARGED), providers, "source_provider_id", "inner"
    )
    index_stays = discharges.selectExpr(
        "encounter_id AS original_encounter_id",
        "source_patient_id AS patient_id",
        "specialty_id",
        "discharge_date AS original_discharge",
    )
    candidate_readmissions = stays.selectExpr(
        "encounter_id AS readmit_encounter_id",
        "source_patient_id AS patient_id",
        "encounter_date AS readmit_date",
    )
    range_args = ("original_discharge", "readmit_date", days)
    return (
        join_within_days(
            index_stays,
            candidate_readmissions,
            "patient_id",
            *range_args,
            row_id="readmit_encounter_id",
        )
        .where("original_encounter_id != readmit_encounter_id")
        .select(
            "original_encounter_id",
            "readmit_encounter_id",
            "patient_id",
            "specialty_id",
            "original_discharge",
            "readmit_date",
            calendar_days_between("original_discharge", "readmit_date").alias(
                "days_to_readmit"
            ),
        )
    )


def readmission_rate(source: Source, days: int = READMISSION_DAYS) -> DataFrame:
    """Compute the percentage of inpatient discharges followed by a readmission, by specialty, highest first."""
    stays = _get_inpatient_stays(source)
    discharges = with_readmission_outcome(stays.where(IS_DISCHARGED), stays, days)
    return (
        join_provider_specialty(discharges, source)
        .groupBy("specialty_name")
        .agg(
            count("*").alias("total_discharges"),
            count_if("was_followed").alias("readmissions"),
        )
        .withColumn("readmission_rate_pct", percent("readmissions", "total_discharges"))
        .orderBy(desc("readmission_rate_pct"), "specialty_name")
    )


def revenue(
    source: Source, year: int, statuses: Iterable[str] = REVENUE_STATUSES
) -> DataFrame:
    """Aggregate claimed and allowed amounts in ``year`` by specialty and month, latest month first.

    Every bill whose status is in ``statuses`` is included, so the average is per bill.
    """
    visits = get_admitted_visits(source["encounters"], DateRange.year(year))
    billing_totals = (
        source["billing"]
        .where(is_revenue_status(statuses))
        .select("billing_id", "encounter_id", "claim_amount", "allowed_amount")
        .distinct()
        .groupBy("encounter_id")
        .agg(
            F.sum("claim_amount").alias("claimed"),
            F.sum("allowed_amount").alias("allowed"),
            count("allowed_amount").alias("bills"),
        )
    )
    # Both sides already have one row per encounter, so the join needs no additional shuffle.
    totals = (
        join_provider_specialty(visits.join(billing_totals, "encounter_id"), source)
        .groupBy("specialty_name", month("encounter_date").alias("month"))
        .agg(
            count("*").alias("encounter_count"),
            F.sum("claimed").cast(TOTAL_TYPE).alias("total_claimed"),
            F.sum("allowed").cast(TOTAL_TYPE).alias("total_allowed"),
            ratio(F.sum("allowed").cast(TOTAL_TYPE), F.sum("bills"), 12).alias(
                "avg_allowed_per_encounter"
            ),
        )
        .withColumn("allowed_rate_pct", percent("total_allowed", "total_claimed", 22))
    )
    labelled = _with_month_label(totals, year)
    return labelled.orderBy(desc("month"), desc("total_allowed"), "specialty_name")


def _get_inpatient_stays(source: Source) -> DataFrame:
    """Return deduplicated inpatient encounters, including those with a discharge but no admission time."""
    return (
        map_encounters_to_visits(source["encounters"])
        .where(IS_INPATIENT)
        .dropDuplicates(["encounter_id"])
    )


def _with_month_label(aggregated: DataFrame, year: int) -> DataFrame:
    """Format ``month`` as YYYY-MM after aggregation, so it runs once per group instead of once per visit."""
    return aggregated.withColumn("month", format_string(f"{year:04d}-%02d", "month"))
