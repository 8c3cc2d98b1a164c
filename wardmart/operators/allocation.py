"""Allocate an amount across the rows of a many-to-many link table, preserving the exact total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from wardmart.functions.decimals import to_cents
from wardmart.operators.joins import join_lookup


def allocate_amount(
    parents: DataFrame,
    links: DataFrame,
    join_key: str,
    amount_column: str,
    order_by: Sequence[str],
    default_link: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join ``links`` to ``parents`` and add ``link_count`` and ``allocated_amount``.

    Each link gets an equal share of its parent's amount, truncated toward zero to whole cents. The
    remainder goes to the first link by ``order_by``, which must have no ties. A parent without
    links is dropped, or produces one row with the values of ``default_link`` if given.

    Each parent's link count and first link come from an aggregation, which avoids a per-parent sort.
    """
    sort_key = struct(*order_by)
    link_stats = links.groupBy(join_key).agg(
        count("*").alias("link_count"), F.min(sort_key).alias("_first")
    )
    parents_with_stats = parents.join(
        link_stats, join_key, "left" if default_link else "inner"
    )
    joined = join_lookup(links, parents_with_stats, join_key, "inner").withColumn(
        "_is_first", sort_key == col("_first")
    )
    if default_link:
        default_values = {**default_link, "link_count": 1, "_is_first": True}
        unmatched = parents_with_stats.where("link_count IS NULL")
        joined = joined.unionByName(
            unmatched.withColumns({n: lit(v) for n, v in default_values.items()})
        )

    share_sql = "(_cents DIV link_count)"
    allocated = expr(
        f"({share_sql} + IF(_is_first, _cents - {share_sql} * link_count, 0)) * 0.01"
    )
    return (
        joined.withColumn("_cents", to_cents(amount_column))
        .withColumn(
            "allocated_amount", allocated.cast(parents.schema[amount_column].dataType)
        )
        .drop("_cents", "_first", "_is_first")
    )
