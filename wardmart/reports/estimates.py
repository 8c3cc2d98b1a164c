"""Non-additive measures that cannot be rolled up from exact monthly values, estimated with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from wardmart.functions.dates import CALENDAR_RANGE
from wardmart.model.declarations import Table
from wardmart.model.star import StarSchema
from wardmart.model.tables import DIM_DATE, DIM_SPECIALTY
from wardmart.reports.measures import denormalize_facts

PATIENT_SKETCHES = Table("agg_patient_sketches")

# 2**14 registers: about 8 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def patient_sketches(star: StarSchema) -> DataFrame:
    """Build :data:`PATIENT_SKETCHES`: a visit count and a HyperLogLog patient sketch per month and specialty."""
    return (
        star.facts("month_key", "specialty_key", "patient_key", period=CALENDAR_RANGE)
        .groupBy(expr("month_key * 100 + 1 AS date_key"), "specialty_key")
        .agg(
            count("*").alias("encounter_count"),
            hll_sketch_agg("patient_key", SKETCH_BITS).alias("patients"),
        )
    )


def roll_up_unique_patients(sketches_df: DataFrame, star: StarSchema) -> DataFrame:
    """Roll up visits and approximate distinct patients per specialty by quarter, by year and overall."""
    dated_df = star.describe(sketches_df, DIM_DATE, "year", "quarter")
    grouping_sets = [
        ["specialty_name", "year", "quarter"],
        ["specialty_name", "year"],
        ["specialty_name"],
    ]
    return (
        star.describe(dated_df, DIM_SPECIALTY, "specialty_name")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("encounter_count").alias("encounter_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
        .selectExpr(
            "specialty_name",
            "nvl2(quarter, 'quarter', nvl2(year, 'year', 'total')) AS level",
            "* EXCEPT (specialty_name)",
        )
    )


def stay_percentiles(star: StarSchema) -> DataFrame:
    """Return approximate p50, p90 and p99 lengths of completed stays, in hours, by department and visit type."""
    group_cols = ["department_id", "encounter_type"]
    hours_col = "length_of_stay_hours"
    percentiles = percentile_approx(hours_col, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        denormalize_facts(
            star, *group_cols, hours_col, "encounter_date", "discharge_date"
        )
        .where("discharge_date >= encounter_date")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("stay_count"),
            F.min(hours_col).alias("min_hours"),
            percentiles[0].alias("p50_hours"),
            percentiles[1].alias("p90_hours"),
            percentiles[2].alias("p99_hours"),
            F.max(hours_col).alias("max_hours"),
        )
    )
