"""The monthly summary table, which pre-aggregates the facts for dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_distinct,
    count_if,
    expr,
    lit,
    row_number,
    size,
)

from wardmart.functions.dates import UNKNOWN_KEY, timestamp_ntz_literal
from wardmart.functions.decimals import mean, percent, total
from wardmart.model.tables import MONTHLY_SUMMARY
from wardmart.operators.keys import derive_child_key
from wardmart.operators.sets import union_all

_DIMENSION_KEYS = ("specialty_key", "department_key", "encounter_type_key")
_GROUP_KEYS = ("month_key", *_DIMENSION_KEYS)
# Distinct keys are bucketed into ranges of this width to bound the size of each collect_set.
_KEYS_PER_SET = 2**18

# Maps each measure to its input fact column and aggregate function.
_MEASURES = {
    "encounter_count": ("month_key", F.count),
    "unique_patients": ("patient_key", count_distinct),
    "unique_providers": ("provider_key", count_distinct),
    "total_claim_amount": ("claim_amount", total),
    "total_allowed_amount": ("allowed_amount", total),
    "avg_claim_amount": ("claim_amount", lambda amount: mean(amount, 12)),
    "avg_allowed_amount": ("allowed_amount", lambda amount: mean(amount, 12)),
    "total_diagnoses": ("diagnosis_count", F.sum),
    "total_procedures": ("procedure_count", F.sum),
    "avg_diagnoses_per_encounter": ("diagnosis_count", lambda count: mean(count, 12)),
    "avg_procedures_per_encounter": ("procedure_count", lambda count: mean(count, 12)),
    "readmission_count": ("is_readmission_30day", count_if),
    "readmission_rate": (
        "is_readmission_30day",
        lambda flag: percent(count_if(flag), F.count("*")),
    ),
    "avg_length_of_stay_days": ("length_of_stay_days", lambda days: mean(days, 10)),
    "total_patient_days": (
        "length_of_stay_days",
        lambda days: F.round(total(days)).cast("bigint"),
    ),
}
SUMMARY_MEASURES = tuple(_MEASURES)


def get_summary_input_columns(columns: Collection[str] = SUMMARY_MEASURES) -> list[str]:
    """Return the fact columns required to compute the given summary ``columns``."""
    input_columns = [
        column for name, (column, _) in _MEASURES.items() if name in columns
    ]
    return list(dict.fromkeys(["month_key", *_DIMENSION_KEYS, *input_columns]))


def build_summary(facts: DataFrame, batch_id: int, loaded_at: datetime) -> DataFrame:
    """Aggregate facts by month, specialty, department and encounter type, excluding unknown months.

    Computes every measure whose input column is present in ``facts``. All claim statuses are
    included, as are open stays, although the average length of stay ignores them.
    """
    facts = facts.where(f"month_key != {UNKNOWN_KEY}")
    measures = {
        name: measure
        for name, measure in _MEASURES.items()
        if measure[0] in facts.columns
    }
    # Compute distinct counts separately: a single aggregation would shuffle all totals per patient and group.
    totals = [
        agg_fn(column).alias(name)
        for name, (column, agg_fn) in measures.items()
        if agg_fn is not count_distinct
    ]
    distinct_counts = [
        _count_distinct_keys(facts, column, name)
        for name, (column, agg_fn) in measures.items()
        if agg_fn is count_distinct
    ]
    aggregates = [facts.groupBy(*_GROUP_KEYS).agg(*totals), *distinct_counts]
    unioned = union_all(
        df.withColumns({n: lit(None) for n in measures if n not in df.columns})
        for df in aggregates
    )
    grouped = (
        unioned.repartition("month_key")
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.max(name).alias(name) for name in measures))
    )
    # Window partition size is bounded by dimension cardinality, regardless of the number of facts.
    numbered = grouped.withColumn(
        "_place",
        row_number().over(Window.partitionBy("month_key").orderBy(*_DIMENSION_KEYS)),
    )
    summary = numbered.withColumns(
        {
            "summary_key": derive_child_key("month_key", "_place"),
            "date_key": expr("month_key * 100 + 1"),
            "etl_batch_id": lit(batch_id),
            "etl_loaded_date": timestamp_ntz_literal(loaded_at),
        }
    )
    return MONTHLY_SUMMARY.only(*summary.columns).conform(summary)


def _count_distinct_keys(facts: DataFrame, key: str, output_column: str) -> DataFrame:
    """Compute the exact distinct count of ``key`` per group, shuffling sets instead of individual rows."""
    bucket_counts = facts.groupBy(*_GROUP_KEYS, expr(f"{key} DIV {_KEYS_PER_SET}")).agg(
        size(collect_set(key)).alias(output_column)
    )
    return bucket_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum(output_column).alias(output_column)
    )
