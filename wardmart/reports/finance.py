"""Financial reports: fiscal rollups, summary dashboards, and revenue by diagnosis or procedure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, isnotnull, lit, when

from wardmart.functions.dates import CALENDAR_RANGE, UNKNOWN_KEY
from wardmart.functions.decimals import percent, ratio, total
from wardmart.model import tables
from wardmart.model.star import StarSchema
from wardmart.operators.allocation import allocate_amount
from wardmart.reports.measures import aggregate_measures

QUARTER_AND_SPECIALTY = ("year", "quarter", "specialty_name")
DASHBOARD_TOTALS = (
    "encounter_count",
    "total_claim_amount",
    "total_allowed_amount",
    "readmission_count",
)

_SUMMARY_DIMENSIONS = (
    tables.DIM_DATE,
    tables.DIM_SPECIALTY,
    tables.DIM_DEPARTMENT,
    tables.DIM_ENCOUNTER_TYPE,
)


def fiscal_rollup(star: StarSchema) -> DataFrame:
    """Roll up encounters, patients and claim amounts by fiscal month, quarter and year, with a grand total.

    Distinct patients are recomputed at each ``level``, since one patient can span several periods.
    """
    period_cols = ["fiscal_year", "fiscal_quarter", "fiscal_month"]
    measures = ["encounter_count", "unique_patients", "total_claimed", "total_allowed"]
    level_exprs = [
        when(isnotnull(name), name.removeprefix("fiscal_"))
        for name in reversed(period_cols)
    ]
    return (
        aggregate_measures(
            star, period_cols, measures, period=CALENDAR_RANGE, subtotals=True
        )
        .where("encounter_count > 0")
        .select(coalesce(*level_exprs, lit("total")).alias("level"), "*")
    )


def from_summary(
    star: StarSchema, by: Sequence[str] = QUARTER_AND_SPECIALTY
) -> DataFrame:
    """Aggregate encounters, amounts and readmissions by month, specialty, department or visit type attributes.

    Measures come from the monthly summary only. Ratios are recomputed from totals; distinct
    patient and provider counts are non-additive and are omitted.
    """
    attributes_by_dimension = {
        dimension: [name for name in by if name in dimension.columns]
        for dimension in _SUMMARY_DIMENSIONS
    }
    requested_attributes = {
        dimension: names
        for dimension, names in attributes_by_dimension.items()
        if names
    }
    summary_df = star.read(
        tables.MONTHLY_SUMMARY,
        *(dimension.key for dimension in requested_attributes),
        *DASHBOARD_TOTALS,
    )
    for dimension, names in requested_attributes.items():
        summary_df = star.describe(summary_df, dimension, *names)
    encounters = F.sum("encounter_count")
    readmissions = F.sum("readmission_count")
    claimed = total("total_claim_amount")
    allowed = total("total_allowed_amount")
    return summary_df.groupBy(*by).agg(
        encounters.alias("encounter_count"),
        claimed.alias("total_claimed"),
        allowed.alias("total_allowed"),
        ratio(allowed, encounters, 12).alias("avg_allowed_amount"),
        percent(allowed, claimed, 22).alias("allowed_rate_pct"),
        readmissions.alias("readmission_count"),
        percent(readmissions, encounters).alias("readmission_rate"),
    )


def revenue_by_diagnosis_link(star: StarSchema) -> DataFrame:
    """Allocate each encounter's revenue across its diagnoses, so that sums do not double count.

    Revenue of an encounter without diagnoses is allocated to the unknown diagnosis at sequence 0.
    """
    facts_df = star.facts("encounter_key", "encounter_id", "allowed_amount")
    bridge_df = star.links(
        tables.DIAGNOSIS_BRIDGE, "encounter_key", "diagnosis_key", "diagnosis_sequence"
    )
    links_df = star.describe(bridge_df, tables.DIM_DIAGNOSIS, "diagnosis_id").drop(
        "diagnosis_key"
    )
    order_cols = ["diagnosis_sequence", "diagnosis_id"]
    default_link = {"diagnosis_sequence": 0, "diagnosis_id": UNKNOWN_KEY}
    return allocate_amount(
        facts_df, links_df, "encounter_key", "allowed_amount", order_cols, default_link
    ).selectExpr(
        "encounter_id",
        "diagnosis_id",
        "diagnosis_sequence",
        "CAST(link_count AS INT) AS link_count",
        "allocated_amount",
    )


def revenue_by_procedure(star: StarSchema) -> DataFrame:
    """Return revenue per procedure, allocating each encounter's revenue evenly across its procedure lines."""
    facts_df = star.facts("encounter_key", "allowed_amount")
    columns = ("encounter_key", "procedure_key", "procedure_date", "line_id")
    lines_df = star.identify(
        star.links(tables.PROCEDURE_BRIDGE, *columns), tables.DIM_PROCEDURE
    )
    order_cols = ["procedure_date", "procedure_id", "line_id"]
    totals_df = (
        allocate_amount(
            facts_df, lines_df, "encounter_key", "allowed_amount", order_cols
        )
        .groupBy("procedure_key")
        .agg(
            count("*").alias("line_count"),
            count_distinct("encounter_key").alias("encounter_count"),
            total("allocated_amount").alias("allocated_amount"),
        )
    )
    enriched_df = star.describe(
        totals_df, tables.DIM_PROCEDURE, "procedure_id", "cpt_code"
    )
    return enriched_df.select("procedure_id", "cpt_code", *totals_df.columns[1:])
