"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from wardmart.operators.joins import join_lookup
from wardmart.sources.scratch import ScratchDir


def connected_components(links_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links_df`` has two integer columns. Large-star and small-star steps alternate until each
    component is a star (Kiveris et al., 2014), which takes a logarithmic number of steps even for
    one long chain. Each step is a min aggregation and a lookup join, so a node's neighbours are
    never collected in a single task.
    """
    endpoint_cols = links_df.columns
    edges_df = links_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = scratch.stage(edges_df.where("node != root").distinct())
    while not _has_converged(edges_df):
        edges_df = scratch.stage(_small_star(scratch.stage(_large_star(edges_df))))
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df), {"root": "node"})
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df), "node", "inner")
    return joined_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every component is a star: a node that points to a smaller one has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    )
    checks_df = endpoints_df.groupBy("id").agg(
        (bool_or("points") & (count("*") > 1)).alias("is_fault")
    )
    return not checks_df.where("is_fault").count()
