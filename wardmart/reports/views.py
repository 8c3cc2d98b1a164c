"""The three reporting views, available as DataFrames and as named SQL views for analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardmart.functions.decimals import to_cents, integer_ratio, ratio_sql
from wardmart.model import tables
from wardmart.model.codes import READMISSION_WINDOWS
from wardmart.model.star import MONTH_KEY_SQL, StarSchema
from wardmart.model.visits import IS_DISCHARGED, IS_INPATIENT
from wardmart.reports.measures import DISCHARGED_FILTER, MEASURES, aggregate_measures

# Columns of the encounter summary view, grouped by source table and listed in output order.
_ENCOUNTER_COLUMNS = (
    "encounter_key",
    "encounter_id",
    "encounter_date",
    "discharge_date",
)
_CALENDAR_COLUMNS = (
    "calendar_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_name",
    "is_weekend",
    "fiscal_year",
    "fiscal_quarter",
)
_PATIENT_COLUMNS = (
    "patient_id",
    "mrn",
    "patient_name",
    "age",
    "age_group",
    "gender",
    "gender_description",
)
_PROVIDER_COLUMNS = ("provider_id", "provider_name", "credential", "npi")
_SPECIALTY_COLUMNS = ("specialty_name", "specialty_code", "specialty_category")
_DEPARTMENT_COLUMNS = ("department_name", "department_type", "floor")
_ENCOUNTER_TYPE_COLUMNS = ("encounter_type", "encounter_type_category", "is_admission")
_MEASURE_COLUMNS = (
    "diagnosis_count",
    "procedure_count",
    "claim_amount",
    "allowed_amount",
    "patient_responsibility",
    "insurance_payment",
    "claim_status",
    "length_of_stay_hours",
    "length_of_stay_days",
    "is_readmission_30day",
    "is_readmission_7day",
    "days_since_last_encounter",
    "encounter_sequence_number",
    "is_first_visit",
)
_AUDIT_COLUMNS = ("etl_batch_id", "etl_loaded_date")
_DIMENSION_ATTRIBUTES = {
    tables.DIM_PATIENT: _PATIENT_COLUMNS,
    tables.DIM_PROVIDER: _PROVIDER_COLUMNS,
    tables.DIM_SPECIALTY: _SPECIALTY_COLUMNS,
    tables.DIM_DEPARTMENT: _DEPARTMENT_COLUMNS,
    tables.DIM_ENCOUNTER_TYPE: _ENCOUNTER_TYPE_COLUMNS,
}
_FULL_NAME_ALIASES = {
    tables.DIM_PATIENT: "patient_name",
    tables.DIM_PROVIDER: "provider_name",
}
_ENCOUNTER_SUMMARY_COLUMNS = (
    *_ENCOUNTER_COLUMNS,
    *_CALENDAR_COLUMNS,
    "patient_key",
    *_PATIENT_COLUMNS,
    "provider_key",
    *_PROVIDER_COLUMNS,
    "specialty_key",
    *_SPECIALTY_COLUMNS,
    "department_key",
    *_DEPARTMENT_COLUMNS,
    *_ENCOUNTER_TYPE_COLUMNS,
    *_MEASURE_COLUMNS,
)

# Grouping columns and measures for the two aggregate views.
_MONTH_AND_ORGANIZATION = (
    "year",
    "quarter",
    "month",
    "month_name",
    "specialty_name",
    "department_name",
    "encounter_type",
)
_READMISSION_MEASURES = (
    "encounter_count",
    *(f"readmissions_{days}day" for days in READMISSION_WINDOWS),
    *(f"readmission_rate_{days}day_pct" for days in READMISSION_WINDOWS),
    "avg_days_between_encounters",
)
_FINANCIAL_MEASURES = (
    "encounter_count",
    "unique_patients",
    "total_claimed",
    "total_allowed",
    "total_patient_responsibility",
    "total_insurance_payment",
    "avg_claim_amount",
    "avg_allowed_amount",
    "allowed_rate_pct",
    "revenue_per_encounter",
    "revenue_per_patient",
)

YEARLY_OVERVIEW_SQL = """
    WITH volume AS (
        SELECT year, count(*) AS encounter_count, count_if(is_weekend) AS weekend_encounters
        FROM vw_encounter_summary GROUP BY year
    ), returns AS (
        SELECT year, sum(total_discharges) AS discharges, sum(readmissions_30day) AS readmissions
        FROM vw_readmission_analysis GROUP BY year
    ), money AS (
        SELECT year, sum(total_claimed) AS claimed, sum(total_allowed) AS allowed
        FROM vw_financial_summary GROUP BY year
    )
    SELECT year, encounter_count, weekend_encounters,
           coalesce(discharges, 0) AS total_discharges,
           coalesce(readmissions, 0) AS readmissions_30day,
           CAST(claimed AS DECIMAL(22, 2)) AS total_claimed,
           CAST(allowed AS DECIMAL(22, 2)) AS total_allowed
    FROM volume JOIN money USING (year) LEFT JOIN returns USING (year)
"""
"""Yearly volume, readmissions and financial totals from all three views."""


def encounter_summary(star: StarSchema) -> DataFrame:
    """Return one denormalized row per encounter with its dimension attributes and measures."""
    keys = [dimension.key for dimension in _DIMENSION_ATTRIBUTES]
    facts = star.facts(
        *_ENCOUNTER_COLUMNS,
        "date_key",
        "month_key",
        *keys,
        *_MEASURE_COLUMNS,
        *_AUDIT_COLUMNS,
    )
    df = star.describe(facts, tables.DIM_DATE, *_CALENDAR_COLUMNS)
    for dimension, attributes in _DIMENSION_ATTRIBUTES.items():
        full_name_alias = _FULL_NAME_ALIASES.get(dimension, "full_name")
        source_columns = [
            "full_name" if name == full_name_alias else name for name in attributes
        ]
        df = star.describe(df, dimension, *source_columns).withColumnRenamed(
            "full_name", full_name_alias
        )
    allowed_cents = to_cents("allowed_amount")
    return df.select(
        *_ENCOUNTER_SUMMARY_COLUMNS,
        integer_ratio(allowed_cents * 100, to_cents("claim_amount"), 22).alias(
            "allowed_rate_pct"
        ),
        integer_ratio(allowed_cents, expr("diagnosis_count * 100L"), 12).alias(
            "allowed_per_diagnosis"
        ),
        integer_ratio(allowed_cents, expr("procedure_count * 100L"), 12).alias(
            "allowed_per_procedure"
        ),
        *_AUDIT_COLUMNS,
    )


def readmission_analysis(star: StarSchema) -> DataFrame:
    """Aggregate 7, 30 and 90-day readmissions among inpatient discharges by month, specialty and department."""
    filters = {"inpatient_only": True, "where": DISCHARGED_FILTER}
    aggregated = aggregate_measures(
        star, _MONTH_AND_ORGANIZATION, _READMISSION_MEASURES, **filters
    )
    return aggregated.withColumnRenamed("encounter_count", "total_discharges")


def financial_summary(star: StarSchema) -> DataFrame:
    """Aggregate volume and financial measures by month, specialty, department, visit type and claim status."""
    return aggregate_measures(
        star, [*_MONTH_AND_ORGANIZATION, "claim_status"], _FINANCIAL_MEASURES
    )


VIEWS = {
    "vw_encounter_summary": encounter_summary,
    "vw_readmission_analysis": readmission_analysis,
    "vw_financial_summary": financial_summary,
}


def register_views(star: StarSchema, *names: str) -> None:
    """Create or replace the named temporary views, or all three if no names are given."""
    for name in names or VIEWS:
        VIEWS[name](star).createOrReplaceTempView(name)


def build_view_queries(namespace: str) -> dict[str, str]:
    """Build equivalent SQL for each view over the tables in ``namespace``, since catalog views require SQL text."""

    def build_from_clause(*dimensions: tables.Dimension) -> str:
        date_query = f"SELECT *, {MONTH_KEY_SQL} AS month_key FROM {namespace}.{tables.DIM_DATE.name}"
        relations = [
            f"{namespace}.{tables.FACT.name} JOIN ({date_query}) USING (date_key, month_key)"
        ]
        for dimension in dimensions:
            columns = [
                f"full_name AS {n}" if n in _FULL_NAME_ALIASES.values() else n
                for n in _DIMENSION_ATTRIBUTES[dimension]
            ]
            dimension_query = f"SELECT {dimension.key}, {', '.join(columns)} FROM {namespace}.{dimension.name}"
            relations.append(f"({dimension_query}) USING ({dimension.key})")
        return " LEFT JOIN ".join(relations)

    def build_aggregate_query(
        group_columns: Sequence[str],
        measures: Sequence[str],
        where: str,
        **aliases: str,
    ) -> str:
        columns = [
            *group_columns,
            *(
                f"{MEASURES[name].sql} AS {aliases.get(name, name)}"
                for name in measures
            ),
        ]
        from_clause = build_from_clause(
            tables.DIM_SPECIALTY, tables.DIM_DEPARTMENT, tables.DIM_ENCOUNTER_TYPE
        )
        return f"SELECT {', '.join(columns)} FROM {from_clause} WHERE {where} GROUP BY {', '.join(group_columns)}"

    summary_columns = [
        *_ENCOUNTER_SUMMARY_COLUMNS,
        f"{ratio_sql('allowed_amount', 'claim_amount', 22, factor=100)} AS allowed_rate_pct",
        f"{ratio_sql('allowed_amount', 'diagnosis_count', 12)} AS allowed_per_diagnosis",
        f"{ratio_sql('allowed_amount', 'procedure_count', 12)} AS allowed_per_procedure",
        *_AUDIT_COLUMNS,
    ]
    discharge_filter = f"{IS_INPATIENT} AND {IS_DISCHARGED}"
    queries = (
        f"SELECT {', '.join(summary_columns)} FROM {build_from_clause(*_DIMENSION_ATTRIBUTES)}",
        build_aggregate_query(
            _MONTH_AND_ORGANIZATION,
            _READMISSION_MEASURES,
            discharge_filter,
            encounter_count="total_discharges",
        ),
        build_aggregate_query(
            [*_MONTH_AND_ORGANIZATION, "claim_status"], _FINANCIAL_MEASURES, "true"
        ),
    )
    return dict(zip(VIEWS, queries))
