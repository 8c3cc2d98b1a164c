"""Queries that answer the four business questions from the star schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardmart.functions.dates import DateRange
from wardmart.model.clinical import IS_PRIMARY
from wardmart.model.codes import REVENUE_STATUSES
from wardmart.model.star import StarSchema
from wardmart.model.tables import (
    DIAGNOSIS_BRIDGE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    PROCEDURE_BRIDGE,
)
from wardmart.operators.pairs import CodeList, build_distinct_pairs, get_top_pairs
from wardmart.reports.measures import (
    DISCHARGED_FILTER,
    make_claim_status_filter,
    aggregate_measures,
)
from wardmart.reports.source_questions import (
    DIAGNOSIS_TEXT_COLUMNS,
    PROCEDURE_TEXT_COLUMNS,
)

_SPECIALTY_AND_MONTH = ("specialty_name", "year", "month", "month_name")


def monthly_encounters(star: StarSchema, year: int) -> DataFrame:
    """Count visits and patients in ``year`` by specialty, month and visit type, in chronological order."""
    group_columns = [*_SPECIALTY_AND_MONTH, "encounter_type"]
    return (
        aggregate_measures(
            star,
            group_columns,
            ["encounter_count", "unique_patients"],
            period=DateRange.year(year),
        )
        .withColumnRenamed("encounter_count", "total_encounters")
        .orderBy("month", "specialty_name", "encounter_type")
    )


def get_code_lists(star: StarSchema) -> tuple[CodeList, CodeList]:
    """Return the diagnosis and procedure code lists; entries with the same code and description count as one."""
    return (
        CodeList(star.read(DIM_DIAGNOSIS), "diagnosis_key", DIAGNOSIS_TEXT_COLUMNS),
        CodeList(star.read(DIM_PROCEDURE), "procedure_key", PROCEDURE_TEXT_COLUMNS),
    )


def top_pairs(star: StarSchema, k: int = 20) -> DataFrame:
    """Return the top ``k`` (primary diagnosis, procedure) pairs by encounter count."""
    diagnosis_links = star.read(
        DIAGNOSIS_BRIDGE, "encounter_key", "diagnosis_key", "diagnosis_sequence"
    )
    procedure_lines = star.links(PROCEDURE_BRIDGE, "encounter_key", "procedure_key")
    code_lists = get_code_lists(star)
    pairs = build_distinct_pairs(
        diagnosis_links.where(IS_PRIMARY), procedure_lines, "encounter_key", *code_lists
    )
    return get_top_pairs(pairs, *code_lists, "encounter_count", k)


def readmission_rate(star: StarSchema) -> DataFrame:
    """Compute the percentage of inpatient discharges that were themselves 30-day readmissions, by specialty."""
    measures = ["encounter_count", "readmissions_30day", "readmission_rate_30day_pct"]
    column_aliases = {
        "encounter_count": "total_inpatient_discharges",
        "readmission_rate_30day_pct": "readmission_rate_pct",
    }
    return (
        aggregate_measures(
            star,
            ["specialty_name"],
            measures,
            inpatient_only=True,
            where=DISCHARGED_FILTER,
        )
        .withColumnsRenamed(column_aliases)
        .orderBy(desc("readmission_rate_pct"), "specialty_name")
    )


def revenue(
    star: StarSchema, year: int, statuses: Iterable[str] = REVENUE_STATUSES
) -> DataFrame:
    """Aggregate claimed and allowed amounts in ``year`` by specialty and month, highest revenue first per month."""
    measures = [
        "encounter_count",
        "total_claimed",
        "total_allowed",
        "revenue_per_encounter",
        "allowed_rate_pct",
    ]
    filters = {
        "period": DateRange.year(year),
        "where": make_claim_status_filter(statuses),
    }
    return (
        aggregate_measures(star, _SPECIALTY_AND_MONTH, measures, **filters)
        .withColumnRenamed("revenue_per_encounter", "avg_allowed_per_encounter")
        .orderBy("month", desc("total_allowed"), "specialty_name")
    )
