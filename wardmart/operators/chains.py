"""Find connected components (chains) of successive intervals without materializing their edges.

Two rows with the same key are linked if one starts within a given number of days after the other
ends. A hot key can have a quadratic number of edges, and iterative traversal takes as many passes
as the longest chain. Both are avoided by splitting time into buckets as wide as the maximum gap:

* Within a bucket, every end links to every later start, so all rows with such an edge are
  connected through the bucket's earliest end and latest start.
* Across a bucket boundary, all rows with an edge are connected through the latest end before the
  boundary and the earliest start after it.

Each bucket and each boundary therefore acts as a hub node. A row belongs to at most four hubs,
which are found by aggregation, and hubs that share a row are then merged. A key has at most two
hubs per bucket, so the hub count is bounded by the date range regardless of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    sort_array,
    when,
)

from wardmart.functions.dates import is_within_days_after, time_bucket
from wardmart.operators.joins import join_lookup
from wardmart.sources.scratch import stage


def label_chains(
    rows: DataFrame, by: str, row_id: str, start: str, end: str, days: int
) -> DataFrame:
    """Return ``row_id`` and ``chain`` for each linked row. Chain labels are unique only within ``by``.

    A row that ends before it starts may link only to itself, in which case it forms a single-row chain.
    """
    row_hubs = stage(
        _assign_hubs(rows.where(f"{by} IS NOT NULL"), by, row_id, start, end, days)
    )
    hub_to_chain = (
        row_hubs.select(by, "hubs")
        .distinct()
        .groupBy(by)
        .agg(collect_list("hubs").alias("sets"))
        .select(by, explode(_merge_overlapping_sets(col("sets"))).alias("hubs"))
        .withColumn("chain", array_min("hubs"))
        .select(by, "chain", explode("hubs").alias("hub"))
    )
    first_hub_per_row = row_hubs.selectExpr(by, row_id, "hubs[0] AS hub")
    return join_lookup(first_hub_per_row, hub_to_chain, [by, "hub"]).select(
        row_id, "chain"
    )


def _assign_hubs(
    rows: DataFrame, by: str, row_id: str, start: str, end: str, days: int
) -> DataFrame:
    """Return each linked row's sorted ``hubs``: ``2n`` is bucket n, ``2n + 1`` the boundary after it."""
    bucket_hub = time_bucket("time", days) * 2
    boundary_hub = bucket_hub + expr("IF(is_end, 1, -1)")
    candidates = (
        rows.selectExpr(
            by, row_id, f"stack(2, {start}, false, {end}, true) AS (time, is_end)"
        )
        .where("time IS NOT NULL")
        .withColumn("hub", explode(array(bucket_hub, boundary_hub)))
    )
    # Find each hub's least restrictive end and start: a row with any edge in the hub links to one of them.
    is_boundary_sql = "(hub & 1) = 1"
    end_time_sql = "IF(is_end, time, NULL)"
    start_time_sql = "IF(is_end, NULL, time)"
    hub_bounds = candidates.groupBy(by, "hub").agg(
        expr(
            f"IF({is_boundary_sql}, max({end_time_sql}), min({end_time_sql})) AS best_end"
        ),
        expr(
            f"IF({is_boundary_sql}, min({start_time_sql}), max({start_time_sql})) AS best_start"
        ),
    )
    is_linked = when(
        col("is_end"), is_within_days_after("time", "best_start", days)
    ).otherwise(is_within_days_after("best_end", "time", days))
    return (
        join_lookup(candidates, hub_bounds, [by, "hub"], "inner")
        .where(is_linked)
        .groupBy(by, row_id)
        .agg(sort_array(collect_set("hub")).alias("hubs"))
    )


def _merge_overlapping_sets(sets: Column) -> Column:
    """Reduce an array of sets to disjoint sets by merging those that share an element."""

    def merge_set(acc: Column, new_set: Column) -> Column:
        overlapping = F.filter(acc, lambda existing: arrays_overlap(existing, new_set))
        disjoint = F.filter(acc, lambda existing: ~arrays_overlap(existing, new_set))
        return array_append(disjoint, array_union(flatten(overlapping), new_set))

    return aggregate(sets, array().cast("array<array<bigint>>"), merge_set)
