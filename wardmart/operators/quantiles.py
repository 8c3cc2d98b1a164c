"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardmart.operators.joins import join_lookup
from wardmart.operators.ordered import PrecedingSum, with_running_values


def compute_exact_percentiles(
    rows: DataFrame,
    by: str,
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Compute the non-null count and the named ``percentiles`` of ``value_col`` per integer key ``by``.

    Uses the nearest-rank method (ranks round up), so a percentile is always an observed value. Spark's
    exact percentile would collect all distinct values of a group in one task.
    """
    value_counts_df = (
        rows.where(col(value_col).isNotNull())
        .groupBy(by, value_col)
        .agg(count("*").alias("_ties"))
    )
    cumulative_df = with_running_values(
        value_counts_df, by, [value_col], {"_below": PrecedingSum("_ties")}
    )
    group_sizes_df = value_counts_df.groupBy(by).agg(F.sum("_ties").alias(count_col))
    percentile_aggs = [
        F.max(
            when(col("_below") * 100 < col(count_col) * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        join_lookup(cumulative_df, group_sizes_df, by)
        .groupBy(by, count_col)
        .agg(*percentile_aggs)
    )
