"""Duration and claim amount benchmarks for each visit type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wardmart.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, UNKNOWN_KEY
from wardmart.functions.decimals import to_cents, integer_ratio
from wardmart.model.star import StarSchema
from wardmart.model.tables import DIM_ENCOUNTER_TYPE
from wardmart.operators.quantiles import compute_exact_percentiles

NORM_COLUMNS = (
    "expected_duration_hours",
    "expected_duration_days",
    "typical_claim_range_min",
    "typical_claim_range_max",
)

_MICROSECONDS_PER_SECOND = 10**6


def compute_visit_type_norms(star: StarSchema) -> DataFrame:
    """Compute the exact median duration and claim amount quartiles for each visit type.

    The sample sizes are ``duration_count`` (visits discharged at or after admission) and ``claim_count``
    (positive claims). A norm is null for the unknown visit type, or if it overflows its column type.
    """
    key = DIM_ENCOUNTER_TYPE.key
    facts = star.facts(key, "encounter_date", "discharge_date", "claim_amount")
    elapsed_sql = f"bigint(CAST(discharge_date - encounter_date AS decimal(20, 6)) * {_MICROSECONDS_PER_SECOND}) AS elapsed"
    durations = facts.where("discharge_date >= encounter_date").selectExpr(
        key, elapsed_sql
    )
    claims = facts.where("claim_amount > 0").select(
        key, to_cents("claim_amount").alias("cents")
    )
    medians = compute_exact_percentiles(
        durations, key, "elapsed", {"typical": 50}, "duration_count"
    )
    quartiles = compute_exact_percentiles(
        claims, key, "cents", {"low": 25, "high": 75}, "claim_count"
    )

    micros_per_hour = SECONDS_PER_HOUR * _MICROSECONDS_PER_SECOND
    values = [
        expr(f"(typical + {micros_per_hour - 1}) DIV {micros_per_hour}"),
        integer_ratio(
            expr(f"typical DIV {_MICROSECONDS_PER_SECOND}"), lit(SECONDS_PER_DAY), 12
        ),
        expr("low * 0.01"),
        expr("high * 0.01"),
    ]
    target_fields = DIM_ENCOUNTER_TYPE.only(*NORM_COLUMNS).fields
    norms = [
        when(col(key) != UNKNOWN_KEY, value)
        .try_cast(field.spark_type)
        .alias(field.name)
        for value, field in zip(values, target_fields)
    ]
    return medians.join(quartiles, key, "full").select(
        key, "duration_count", "claim_count", *norms
    )
