"""Select the lowest-ranked rows of each group up to a quota, without sorting any group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, max_by, try_divide

from wardmart.llm.frames import materialize
from wardmart.operators.joins import join_lookup

NUM_BUCKETS = 1024


def flag_lowest_ranked(
    rows: DataFrame,
    quotas: DataFrame,
    group_col: str,
    rank_col: str,
    weight_col: str,
    flag_col: str,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows of each group with the lowest ``rank_col``, up to a quota.

    ``quotas`` has a ``quota`` for each integer ``group_col``. A group's cutoff is where the cumulative
    ``weight_col`` is closest to its quota. Tied rows are selected or excluded together, and rows with
    a null rank are never selected. ``rows`` is scanned several times and should be materialized.

    Each pass sums the weights into 1,024 buckets over the remaining rank range, then narrows the range
    to the bucket where the quota is reached. A task thus only receives a histogram, however large the group.
    """
    ranked = rows.where(col(rank_col).isNotNull()).select(
        group_col, rank_col, weight_col
    )
    rank_bounds = [F.min(rank_col).alias("_low"), F.max(rank_col).alias("_high")]
    search_range = (
        ranked.groupBy(group_col)
        .agg(*rank_bounds)
        .join(quotas.select(group_col, col("quota").alias("_left")), group_col)
    )
    bucket_window = Window.partitionBy(group_col).orderBy("_cell")
    bucket = floor(
        NUM_BUCKETS
        * try_divide(col(rank_col) - col("_low"), col("_high") - col("_low"))
    )
    while True:
        search_range = materialize(
            join_lookup(ranked, search_range.drop("_weight"), group_col, "inner")
            .where(col(rank_col).between(col("_low"), col("_high")))
            .groupBy(group_col, "_left", bucket.alias("_cell"))
            .agg(F.sum(weight_col).alias("_weight"), *rank_bounds)
            .withColumn(
                "_left",
                col("_left") - (F.sum("_weight").over(bucket_window) - col("_weight")),
            )
            .where(col("_left") >= 0)
            .groupBy(group_col)
            .agg(
                *(
                    max_by(column, "_low").alias(column)
                    for column in ("_low", "_high", "_left", "_weight")
                )
            )
        )
        if search_range.where(col("_low") < col("_high")).isEmpty():
            break
    is_selected = (col(rank_col) < col("_low")) | (col(rank_col) == col("_low")) & (
        2 * col("_left") >= col("_weight")
    )
    return join_lookup(rows, search_range, group_col).select(
        *rows.columns, coalesce(is_selected, lit(False)).alias(flag_col)
    )
