"""Near-duplicate clustering by an exact Jaccard self-join on word shingles, with PartEnum signatures.

1. Deduplicate identical shingle sets, and prune sets with too many unique shingles to have a match.
2. Compute PartEnum signatures (Arasu et al., 2006). Any two similar sets share at least one.
3. Assign the sets that share a signature to the candidate *group* of the smallest one, the leader.
4. Split groups into blocks of bounded size, and compare each block exactly, including its leader.
   Only sets that end up outside their leader's cluster are compared with the group's other blocks.

Matching pairs are never materialized: each block emits a spanning forest of its matches. The cost is
therefore linear in the number of near duplicates, and no edge that would merge two clusters is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from wardmart.llm.components import connected_components
from wardmart.llm.frames import ScratchSpace, select_id_and_text, materialize, only
from wardmart.llm.shingles import CELL_SUBSETS, ShingleSets
from wardmart.llm.texts import blocks
from wardmart.operators.joins import join_lookup

BLOCK_SHINGLES = 1 << 18
# Minimum size charged per set when sizing blocks, which also bounds the number of sets per block.
_MIN_SET_COST = 512


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) per row.

    Two documents match when the Jaccard similarity of their shingle sets is at least ``threshold``.
    Clusters are the connected components of the matches. Words are split on ASCII whitespace and
    are ASCII case-insensitive; shingles are compared by 64-bit hash. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has none and never matches.
    Texts are never truncated. Rows with a null id are dropped; rows that share an id are treated as
    one document and each get its result. Other columns are ignored. ``block_shingles`` bounds the
    work per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    join = _JaccardJoin(Fraction(threshold).limit_denominator(10**6), shingle_words)
    texts = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.stage(join.describe(texts))
        canonical_ids = fingerprints.groupBy("print", "second_print").agg(
            F.min("doc_id").alias("original")
        )
        doc_to_canonical = scratch.stage(
            join_lookup(
                fingerprints, canonical_ids, ["print", "second_print"]
            ).selectExpr("doc_id", "size", "IF(size = 0, doc_id, original) AS original")
        )
        set_sizes = (
            doc_to_canonical.where("doc_id = original AND size > 0")
            .groupBy("doc_id")
            .agg(F.min("size").alias("size"))
        )
        # A sample of the shingles is enough to prune most documents that have no match.
        candidates = scratch.stage(
            join.with_reach(texts, set_sizes, min(1, 1.5 * (1 - threshold)))
        )
        texts = scratch.stage(only(texts, candidates).dropDuplicates(["doc_id"]))
        candidates = scratch.stage(join.with_reach(texts, candidates, 1))

        signatures = scratch.stage(join.sign(only(texts, candidates)))
        prefix_signatures = scratch.stage(join.rarest(signatures, candidates))
        groups = scratch.stage(_build_candidate_groups(prefix_signatures))
        members = scratch.stage(
            join_lookup(
                groups, _count_blocks(groups, block_shingles, "blocks"), "leader"
            )
        )
        clusters = connected_components(
            join.links(_build_diagonal_tiles(members), texts), scratch
        )
        cross_tiles = scratch.stage(
            _build_cross_tiles(members, clusters, block_shingles)
        )
        if not cross_tiles.isEmpty():
            clusters = connected_components(
                clusters.union(join.links(cross_tiles, texts)), scratch
            )
        return materialize(
            join_lookup(doc_to_canonical, clusters, {"original": "node"}).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, original) AS component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each :func:`find_near_duplicate_clusters` cluster."""
    return only(
        docs,
        find_near_duplicate_clusters(docs, threshold, shingle_words).where(
            "doc_id = component_id"
        ),
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Join steps that depend on the similarity threshold or the shingle width.

    Task closures capture these two values instead of ``self``, whose methods depend on the rest of
    the library.
    """

    threshold: Fraction
    width: int

    def describe(self, texts: DataFrame) -> DataFrame:
        """Compute the ``size`` and a 128-bit fingerprint of each shingle set."""

        def fingerprint_sets(
            doc_ids: np.ndarray, shingle_sets: ShingleSets
        ) -> Iterator[dict]:
            fingerprints = {
                "print": shingle_sets.fingerprints(0),
                "second_print": shingle_sets.fingerprints(1),
            }
            yield {"doc_id": doc_ids, "size": shingle_sets.sizes, **fingerprints}

        return self._per_block(
            texts,
            fingerprint_sets,
            "doc_id long, size long, print long, second_print long",
        )

    def with_reach(
        self, texts: DataFrame, set_sizes: DataFrame, sample_fraction: float
    ) -> DataFrame:
        """Keep the sets in ``set_sizes`` that can have a match, and add ``reach``, a match's maximum size.

        A shingle unique to one distinct set cannot be part of an intersection. Checking only a
        ``sample_fraction`` of all shingles finds fewer unique ones, which only loosens the bound.
        """

        def sample_shingles(
            doc_ids: np.ndarray, shingle_sets: ShingleSets
        ) -> Iterator[dict]:
            is_sampled = (shingle_sets.shingle >> 48) < sample_fraction * 2**16
            text_idx = shingle_sets.text[is_sampled]
            shingles = shingle_sets.shingle[is_sampled].view(np.int64)
            yield {
                "shingle": shingles,
                "doc_id": doc_ids[text_idx],
                "print": shingle_sets.fingerprints(0)[text_idx],
            }

        unique_counts = (
            self._per_block(
                texts, sample_shingles, "shingle long, doc_id long, print long"
            )
            .groupBy("shingle")
            .agg(
                F.min("doc_id").alias("doc_id"),
                (F.min("print") == F.max("print")).alias("is_own"),
            )
            .where("is_own")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            set_sizes.join(unique_counts, "doc_id", "left")
            .withColumn("shared", col("size") - zeroifnull("own"))
            .where(col("shared") * denominator >= col("size") * numerator)
            .selectExpr(
                "doc_id",
                "size",
                f"shared * {numerator + denominator} DIV {numerator} - size AS reach",
            )
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute each set's signatures for its own size band and, to match larger sets, the next one."""
        threshold = self.threshold

        def compute_signatures(
            doc_ids: np.ndarray, shingle_sets: ShingleSets
        ) -> Iterator[dict]:
            for band_offset in (0, 1):
                text_idx, parts, signatures = shingle_sets.signatures(
                    threshold, band_offset
                )
                is_next_band = np.full(len(text_idx), band_offset > 0)
                yield {
                    "doc_id": doc_ids[text_idx],
                    "is_guest": is_next_band,
                    "part": parts,
                    "signature": signatures,
                }

        return self._per_block(
            texts,
            compute_signatures,
            "doc_id long, is_guest boolean, part long, signature long",
        )

    def rarest(self, signatures: DataFrame, candidates: DataFrame) -> DataFrame:
        """Apply a prefix filter: keep just enough of each set's rarest signatures that any match shares one.

        The rarest signature shared by two similar sets is in both prefixes. This stops empty cells
        and boilerplate, which unrelated sets have in common, from generating candidate pairs.
        """
        signature_counts = (
            signatures.groupBy("signature")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        part_window = Window.partitionBy("doc_id", "is_guest", "part").orderBy(
            "holders", "signature"
        )
        band_window = Window.partitionBy("doc_id", "is_guest").orderBy(
            "holders", "signature"
        )
        # One differing shingle changes all but one of a part's signatures; changing the last takes a second.
        differences = (
            row_number().over(part_window).isin(1, len(CELL_SUBSETS)).cast("int")
        )
        prior_differences = zeroifnull(
            F.sum("differences").over(
                band_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            join_lookup(signatures, signature_counts, "signature")
            .repartition("doc_id")
            .withColumn("differences", differences)
            .withColumn("spent", prior_differences)
            .join(candidates, "doc_id")
            .where(
                col("holders").isNotNull()
                & (col("spent") * numerator <= col("size") * (denominator - numerator))
            )
            .select("signature", "doc_id", "size", "reach")
        )

    def links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each tile's left and right sets, and emit edges to the smallest id in each component."""
        threshold, width = self.threshold, self.width

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id").combine_chunks()
            doc_ids = tile["doc_id"].to_numpy()
            left_idx, right_idx = (
                np.flatnonzero(tile[side].to_numpy())
                for side in ("is_left", "is_right")
            )
            shingle_sets = ShingleSets.of(tile["text"].chunk(0), width)
            left_matches, right_matches = np.nonzero(
                shingle_sets.similar(left_idx, right_idx, threshold)
            )
            roots = _label_components(
                len(doc_ids), left_idx[left_matches], right_idx[right_matches]
            )
            is_non_root = doc_ids != doc_ids[roots]
            return pa.table(
                {"node": doc_ids[is_non_root], "root": doc_ids[roots[is_non_root]]}
            )

        tiles_with_text = join_lookup(tiles, texts, "doc_id", "inner")
        return tiles_with_text.groupBy("leader", "left", "right").applyInArrow(
            compare_tile, "node long, root long"
        )

    def _per_block(
        self,
        texts: DataFrame,
        block_fn: Callable[[np.ndarray, ShingleSets], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        width = self.width

        def shingle_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                shingle_sets = ShingleSets.of(block["text"], width)
                yield from map(
                    pa.record_batch, block_fn(block["doc_id"].to_numpy(), shingle_sets)
                )

        return texts.mapInArrow(shingle_blocks, schema)


def _build_candidate_groups(prefix_signatures: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``size`` for each set that may match another with the same signature."""
    sort_key = struct("size", "doc_id")
    # The smaller set of a matching pair always has a ``reach`` of at least its own size.
    leaders = (
        prefix_signatures.where("size <= reach")
        .groupBy("signature")
        .agg(F.min(sort_key).alias("first"))
    )
    return (
        join_lookup(prefix_signatures, leaders, "signature", "inner")
        .where((sort_key > col("first")) & (col("first.size") <= col("reach")))
        .select(col("first.doc_id").alias("leader"), "doc_id", "size")
        .distinct()
    )


def _count_blocks(
    members: DataFrame, block_shingles: int, output_col: str
) -> DataFrame:
    total_cost = F.sum(least(greatest("size", lit(_MIN_SET_COST)), lit(block_shingles)))
    return members.groupBy("leader").agg(
        ceil(total_cost / block_shingles).alias(output_col)
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _assign_tile(
    rows: DataFrame,
    left_block: Column,
    right_block: Column,
    is_left: bool,
    is_right: bool,
) -> DataFrame:
    side_flags = [lit(is_left).alias("is_left"), lit(is_right).alias("is_right")]
    return rows.select(
        "leader",
        left_block.alias("left"),
        right_block.alias("right"),
        "doc_id",
        *side_flags,
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself, adding the group's leader to every block."""
    members = members.select("leader", "doc_id", _assign_block("blocks").alias("block"))
    leaders = members.withColumn("doc_id", col("leader")).distinct()
    return _assign_tile(members.union(leaders), col("block"), col("block"), True, True)


def _build_cross_tiles(
    members: DataFrame, clusters: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that compare sets not yet in their leader's cluster with every block of the group."""
    members = members.where("blocks > 1")
    with_roots = join_lookup(
        members, clusters.withColumnRenamed("root", "own_root"), {"doc_id": "node"}
    )
    unmatched = join_lookup(with_roots, clusters, {"leader": "node"}).where(
        "coalesce(own_root, doc_id) != coalesce(root, leader)"
    )
    block_counts = _count_blocks(unmatched, block_shingles, "stray_blocks")

    def explode_block_ids(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    left = _assign_tile(
        join_lookup(unmatched, block_counts, "leader", "inner"),
        _assign_block("stray_blocks"),
        explode_block_ids("blocks"),
        True,
        False,
    )
    right = _assign_tile(
        join_lookup(members, block_counts, "leader", "inner"),
        explode_block_ids("stray_blocks"),
        _assign_block("blocks"),
        False,
        True,
    )
    return left.union(right)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
