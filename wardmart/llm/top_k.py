"""Exact top-k inner-product search by branch and bound on a vertical layout (de Vries et al., 2002).

Queries and candidates are split into blocks, and each pair of blocks (a tile) is one unit of work.
Within a tile, vectors are stored by dimension and scores accumulate a few dimensions at a time. The
remaining dimensions can add at most the product of the two residual norms. A pair whose upper bound
cannot beat its query's k-th best score is pruned, and the remaining pairs are compacted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wardmart.llm.arrays import lengths_to_segment_ids, concat_ranges
from wardmart.session import get_shuffle_partitions

BLOCK_VALUES = 1 << 21
DIMENSIONS_PER_BLOCK = 16
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 512
# Per-pair speedup of a dense matrix product over gathering and scoring individual pairs.
_DENSE_SPEEDUP_FACTOR = 32
_MAX_EXACT_DOUBLE = 2.0**52


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs have ``vec_id`` and an integer ``vector``; see :func:`quantize`. Ties are broken by the
    smaller id. Rows with a null id, vector or component are dropped, and duplicate rows count once.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are
    ignored. ``block_values`` only limits the number of vector components a task holds per side.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_candidate_blocks = _count_required_blocks(candidates, block_values)
    # Pruning works best with a few large candidate blocks, so split the queries to use spare parallelism.
    target_query_blocks = math.ceil(
        get_shuffle_partitions(queries.sparkSession) / n_candidate_blocks
    )
    n_query_blocks = max(
        _count_required_blocks(queries, block_values),
        min(target_query_blocks, _count_required_blocks(queries, block_values // 128)),
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = _search_top_k(
            _VectorBlock.of(query_table),
            _VectorBlock.of(candidate_table),
            k,
            exclude_self,
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), results)))

    tile_keys = ("query_block", "candidate_block")
    top_k_per_tile = (
        _assign_and_replicate_blocks(
            queries, tile_keys[0], n_query_blocks, tile_keys[1], n_candidate_blocks
        )
        .groupBy(*tile_keys)
        .cogroup(
            _assign_and_replicate_blocks(
                candidates,
                tile_keys[1],
                n_candidate_blocks,
                tile_keys[0],
                n_query_blocks,
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_k_per_tile.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return rows.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _count_required_blocks(rows: DataFrame, block_values: int) -> int:
    n_rows, n_dims = rows.agg(count("*"), F.max(size("vector"))).first()
    return max(math.ceil(n_rows * (n_dims or 1) / max(block_values, 1)), 1)


def _assign_and_replicate_blocks(
    rows: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it for every block of the other side."""
    block_id = pmod(xxhash64("vec_id"), n_blocks).cast("int").alias(block_col)
    other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(
        other_block_col
    )
    tiles = rows.select("vec_id", "vector", block_id, other_block_ids)
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    return tiles.repartition(
        get_shuffle_partitions(rows.sparkSession), "query_block", "candidate_block"
    )


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors sorted by id and stored one per column, so that each dimension is contiguous."""

    ids: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _VectorBlock:
        ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        vectors = rows["vector"].take(first_indices).combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        columns = np.zeros((lengths.max(initial=1), len(ids)), np.int64)
        columns[concat_ranges(0, lengths), lengths_to_segment_ids(lengths)] = (
            vectors.flatten().to_numpy()
        )
        return cls(ids, columns)

    def strips(
        self, dimensions: np.ndarray, chunk_size: int, dtype: type
    ) -> list[_VectorChunk]:
        starts = range(0, len(self.ids), chunk_size)
        return [
            _VectorChunk.of(
                self.ids[start : start + chunk_size],
                self.columns[dimensions, start : start + chunk_size],
                dtype,
            )
            for start in starts
        ]


@dataclass(frozen=True)
class _VectorChunk:
    """A batch of vectors split into dimension blocks, with each vector's residual norm from each block onward."""

    ids: np.ndarray
    blocks: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, columns: np.ndarray, dtype: type) -> _VectorChunk:
        blocks = np.split(
            columns, range(DIMENSIONS_PER_BLOCK, len(columns), DIMENSIONS_PER_BLOCK)
        )
        squared_norms = [
            np.square(block, dtype=float).sum(axis=0) for block in blocks
        ] + [np.zeros(len(ids))]
        # Add a small margin so that floating-point rounding never makes a bound too tight.
        residual_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (
            1 + 1e-9
        )
        return cls(ids, [block.astype(dtype) for block in blocks], residual_norms)


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, exclude_self: bool
) -> list[np.ndarray]:
    n_dims = min(len(queries.columns), len(candidates.columns))
    max_abs = [
        np.abs(side.columns[:n_dims], dtype=float).max(axis=1, initial=0)
        for side in (queries, candidates)
    ]
    # Process the highest-magnitude dimensions first so that the bounds tighten early.
    dimensions = np.argsort(-max_abs[0] * max_abs[1])
    dtype = float if max_abs[0] @ max_abs[1] < _MAX_EXACT_DOUBLE else object
    candidate_chunks = candidates.strips(dimensions, _CANDIDATES_AT_ONCE, dtype)
    results = [[np.zeros(0, np.int64)] * 3]
    for query_chunk in queries.strips(dimensions, _QUERIES_AT_ONCE, dtype):
        top_k, thresholds = results[0], np.full(len(query_chunk.ids), -np.inf)
        for candidate_chunk in candidate_chunks:
            query_idx, candidate_idx, pair_scores = _find_pairs_above_threshold(
                query_chunk, candidate_chunk, thresholds, k + exclude_self
            )
            is_allowed = (
                query_chunk.ids[query_idx] != candidate_chunk.ids[candidate_idx]
            ) | (not exclude_self)
            merged = [
                np.append(old, new[is_allowed])
                for old, new in zip(
                    top_k, (query_idx, candidate_chunk.ids[candidate_idx], pair_scores)
                )
            ]
            # Chunks are processed in id order and the sort is stable, so ties keep the smaller id.
            order = np.lexsort((~merged[2], merged[0]))
            rank = concat_ranges(0, np.bincount(merged[0]))
            top_k = [column[order[rank < k]] for column in merged]
            if dtype is float:
                kth_idx = order[rank == k - 1]
                thresholds[merged[0][kth_idx]] = merged[2][kth_idx]
        results.append([query_chunk.ids[top_k[0]], *top_k[1:]])
    return [np.concatenate(column) for column in zip(*results)]


def _find_pairs_above_threshold(
    queries: _VectorChunk, candidates: _VectorChunk, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of each pair that exceeds its query's threshold."""
    scores = 0
    is_active = np.ones((len(queries.ids), len(candidates.ids)), bool)
    n_scored = 0
    while (
        n_scored < len(candidates.blocks)
        and np.count_nonzero(is_active) * _DENSE_SPEEDUP_FACTOR > is_active.size
    ):
        scores = scores + queries.blocks[n_scored].T @ candidates.blocks[n_scored]
        n_scored += 1
        is_active = (
            scores
            + np.outer(queries.remaining[n_scored], candidates.remaining[n_scored])
            > thresholds[:, None]
        )
    if n_scored == len(candidates.blocks):
        scores = np.clip(scores, -(2**63), 2**63 - 1)
        if len(candidates.ids) > k and np.count_nonzero(is_active) > k * len(
            queries.ids
        ):
            is_active &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]

    query_idx, candidate_idx = np.nonzero(is_active)
    pair_scores = scores[query_idx, candidate_idx]
    for i in range(n_scored, len(candidates.blocks)):
        pair_scores = pair_scores + (
            queries.blocks[i][:, query_idx] * candidates.blocks[i][:, candidate_idx]
        ).sum(axis=0)
        can_exceed = (
            pair_scores
            + queries.remaining[i + 1, query_idx]
            * candidates.remaining[i + 1, candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[can_exceed]
        candidate_idx = candidate_idx[can_exceed]
        pair_scores = pair_scores[can_exceed]
    return query_idx, candidate_idx, pair_scores.astype(np.int64)
