"""Diagnosis and procedure reports, and the materialized tables that avoid querying the bridges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    bool_or,
    count_distinct,
    count_if,
    expr,
    when,
)

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.functions.text import normalize_text
from wardmart.model.clinical import IS_PRIMARY
from wardmart.model.declarations import Table
from wardmart.model.star import StarSchema
from wardmart.model.tables import DIAGNOSIS_BRIDGE, DIM_DIAGNOSIS, PROCEDURE_BRIDGE
from wardmart.operators.joins import join_many_to_many, join_lookup
from wardmart.operators.pairs import get_top_pairs
from wardmart.reports.measures import DISCHARGED_FILTER, aggregate_measures
from wardmart.reports.star_questions import get_code_lists

DIAGNOSIS_PROCEDURE_PAIRS = Table("mv_diagnosis_procedure_pairs")
DIAGNOSIS_TRENDS = {
    "month": Table("agg_diagnosis_monthly"),
    "day": Table("agg_diagnosis_daily"),
}

_DIAGNOSIS_BRIDGE_COLUMNS = ("encounter_key", "diagnosis_key", "diagnosis_sequence")
_PROCEDURE_BRIDGE_COLUMNS = ("encounter_key", "line_id", "procedure_key")


def diagnosis_load(star: StarSchema) -> DataFrame:
    """Return visits and their average diagnosis count by specialty and month, without reading the bridge."""
    measures = ["encounter_count", "total_diagnoses", "avg_diagnosis_count"]
    return aggregate_measures(star, ["specialty_name", "month_key"], measures)


def diagnosis_trend(star: StarSchema, grain: str = "month") -> DataFrame:
    """Count encounters per diagnosis and admission month or day, in total and as the primary diagnosis."""
    if grain == "month":
        period_col = "month_key"
        links_df = star.read(DIAGNOSIS_BRIDGE, *_DIAGNOSIS_BRIDGE_COLUMNS, "month_key")
    elif grain == "day":
        period_col = "date_key"
        encounter_dates_df = star.facts("encounter_key", "date_key")
        links_df = join_lookup(
            star.links(DIAGNOSIS_BRIDGE, *_DIAGNOSIS_BRIDGE_COLUMNS),
            encounter_dates_df,
            "encounter_key",
            "inner",
        )
    else:
        raise ValueError(f"the grain is month or day, not {grain}")
    return count_diagnoses(links_df, period_col)


def count_diagnoses(links_df: DataFrame, period_col: str) -> DataFrame:
    """Aggregate bridge rows by period and diagnosis. Counts are additive across disjoint sets of encounters."""
    return links_df.groupBy(period_col, "diagnosis_key").agg(
        count_distinct("encounter_key").alias("encounter_count"),
        count_if(expr(IS_PRIMARY)).alias("primary_count"),
    )


def outcomes_by_primary_diagnosis(star: StarSchema) -> DataFrame:
    """Return readmissions, length of stay and revenue of discharged inpatient stays by primary diagnosis."""
    column_renames = {
        "encounter_count": "discharges",
        "readmissions_30day": "readmissions",
        "readmission_rate_30day_pct": "readmission_rate_pct",
    }
    measures = [*column_renames, "avg_length_of_stay_days", "total_allowed"]
    group_cols = ["diagnosis_id", "icd10_code"]
    outcomes_df = aggregate_measures(
        star, group_cols, measures, inpatient_only=True, where=DISCHARGED_FILTER
    )
    return outcomes_df.withColumnsRenamed(column_renames)


def find_comorbidity_cohort(
    star: StarSchema, conditions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find the encounters that have all ``conditions``, each defined by a list of ICD-10 code prefixes."""
    if not conditions or any(
        not prefixes or isinstance(prefixes, str) for prefixes in conditions.values()
    ):
        raise ValueError(
            "a cohort needs at least one condition, and each a list of code starts"
        )
    normalized_code = normalize_text("icd10_code")
    match_exprs = [
        when(normalized_code.startswith(prefix.upper()), condition)
        for condition, prefixes in conditions.items()
        for prefix in prefixes
    ]
    matched_codes_df = (
        star.read(DIM_DIAGNOSIS)
        .where(f"diagnosis_key != {UNKNOWN_KEY}")
        .select("diagnosis_key", array_compact(array(*match_exprs)).alias("conditions"))
        .where("size(conditions) > 0")
    )
    condition_flags = [
        bool_or(array_contains("conditions", name)) for name in conditions
    ]
    cohort_df = (
        join_lookup(
            star.links(DIAGNOSIS_BRIDGE, *_DIAGNOSIS_BRIDGE_COLUMNS),
            matched_codes_df,
            "diagnosis_key",
            "inner",
        )
        .groupBy("encounter_key")
        .agg(
            count_distinct("diagnosis_key").cast("int").alias("matching_diagnoses"),
            bool_or(expr(IS_PRIMARY)).alias("is_primary"),
            array_min(array(*condition_flags)).alias("has_all"),
        )
        .where("has_all")
    )
    facts_df = star.facts(
        "encounter_key", "encounter_id", "source_patient_id", "encounter_date"
    )
    return facts_df.join(cohort_df, "encounter_key").drop("encounter_key", "has_all")


def pairings(star: StarSchema) -> DataFrame:
    """Build :data:`DIAGNOSIS_PROCEDURE_PAIRS`: every diagnosis-procedure combination of each encounter."""
    return build_diagnosis_procedure_pairs(
        star.read(DIAGNOSIS_BRIDGE, *_DIAGNOSIS_BRIDGE_COLUMNS),
        star.links(PROCEDURE_BRIDGE, *_PROCEDURE_BRIDGE_COLUMNS),
    )


def build_diagnosis_procedure_pairs(
    diagnosis_links_df: DataFrame, procedure_links_df: DataFrame
) -> DataFrame:
    """Join the given diagnosis and procedure bridge rows on ``encounter_key``."""
    return join_many_to_many(
        diagnosis_links_df.select(*_DIAGNOSIS_BRIDGE_COLUMNS),
        procedure_links_df.select(*_PROCEDURE_BRIDGE_COLUMNS),
        "encounter_key",
        "line_id",
    )


def get_top_materialized_pairs(
    materialized_pairs_df: DataFrame, star: StarSchema, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent pairs of primary diagnosis and procedure, without joining the bridges."""
    diagnoses, procedures = get_code_lists(star)
    primary_df = materialized_pairs_df.where(IS_PRIMARY).select(
        "encounter_key", diagnoses.key, procedures.key
    )
    pairs_df = procedures.unify(diagnoses.unify(primary_df)).distinct()
    return get_top_pairs(pairs_df, diagnoses, procedures, "encounter_count", k)
