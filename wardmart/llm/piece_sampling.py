"""SentencePiece encoding with sampled segmentations (Kudo, 2018), and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths
up to each position. Backward sampling then moves from the end to the start and picks each piece in
proportion to the total weight of the paths through it, which samples a path with its exact probability.

The lattice splits into independent *chunks* wherever no piece spans two adjacent bytes, which includes
the start of every word. The forward pass therefore runs once per distinct chunk in a block, and all
occurrences of the chunk are sampled together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from wardmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from wardmart.llm.frames import select_id_and_text
from wardmart.llm.texts import ByteTexts, blocks
from wardmart.llm.vocabulary import Vocabulary

# Larger than the default block size, so that more of the chunks in a block are duplicates.
_BLOCK_BYTES = 1 << 21
_PROBABILITY_SCALE = 2**32


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, the sampled ``piece_ids``, ``n_pieces`` and a ``round_trip`` check per row.

    A segmentation is sampled in proportion to its probability to the power ``alpha``. The draw
    depends only on ``doc_id``, ``seed`` and the text, so identical rows get identical pieces and a
    new seed gives a new sample for another epoch. Texts are not normalised, and out-of-vocabulary
    characters fall back to bytes. A null or empty text has no pieces, and texts are never truncated.
    Rows with a null id are dropped, and other columns are ignored. No shuffle is required.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive")

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = pd.Index(vocabulary.steps)
        for block in blocks(batches, limit=_BLOCK_BYTES):
            texts = block["text"].cast(pa.binary())
            prefixes = pc.if_else(pc.equal(texts, b""), b"", vocabulary.prefix)
            prefixed = pc.binary_join_element_wise(prefixes, texts, b"")
            piece_ids = _sample_segmentations(
                ByteTexts.of(prefixed),
                block["lot"].to_numpy().view(np.uint64),
                vocabulary,
                trie,
                alpha,
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "piece_ids": piece_ids,
                    "n_pieces": piece_ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(
                        _decode_piece_ids(piece_ids, vocabulary), texts
                    ),
                }
            )

    seeded_docs = select_id_and_text(docs).withColumn(
        "lot", xxhash64(lit(f"pieces {seed}"), "doc_id")
    )
    return seeded_docs.mapInArrow(
        encode_texts,
        "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean",
    )


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text. Null arrays and null, unknown or control ids decode to an empty string."""

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_piece_ids(ids, vocabulary)

    return decode_udf(piece_ids).cast("string")


def _decode_piece_ids(piece_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    pieces = ByteTexts.of(
        vocabulary.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
        )
    )
    texts = ByteTexts(
        pieces.data,
        pieces.bounds[
            lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ],
    ).to_arrow()
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)


def _sample_segmentations(
    texts: ByteTexts,
    doc_seeds: np.ndarray,
    vocabulary: Vocabulary,
    trie: pd.Index,
    alpha: float,
) -> pa.Array:
    data = texts.data
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded_chunks = pc.dictionary_encode(ByteTexts(data, boundaries).to_arrow())
    unique_chunks = ByteTexts.of(encoded_chunks.dictionary)
    lattice = _Lattice.of(unique_chunks, vocabulary, trie)
    thresholds = lattice.thresholds(alpha * vocabulary.log_probabilities)

    # Sample each chunk occurrence backward from its end. Random draws are keyed by position within the text.
    pos = boundaries[1:]
    node = unique_chunks.bounds[1:][encoded_chunks.indices.to_numpy()]
    rng_key = np.repeat(
        doc_seeds - texts.bounds[:-1].view(np.uint64) * GOLDEN_RATIO_64,
        np.diff(np.searchsorted(boundaries, texts.bounds)),
    )
    piece_by_start = np.full(len(data), -1, np.int32)
    while len(pos):
        draw = (mix64(rng_key + pos.view(np.uint64) * GOLDEN_RATIO_64) >> 32).view(
            np.int64
        )
        edge = lattice.first_edge[node]
        pending = np.flatnonzero(draw >= thresholds[edge])
        while len(pending):
            edge[pending] += 1
            pending = pending[draw[pending] >= thresholds[edge[pending]]]
        size = lattice.size[edge]
        pos, node = pos - size, node - size
        piece_by_start[pos] = lattice.piece[edge]
        active = np.flatnonzero(~is_boundary[pos])
        pos = pos[active]
        node = node[active]
        rng_key = rng_key[active]
    starts = np.flatnonzero(piece_by_start >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, texts.bounds).astype(np.int32), piece_by_start[starts]
    )


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice whose nodes are byte positions and whose edges are piece occurrences in a chunk.

    Edges are sorted by their end node's ``depth`` in its chunk, then by end node, then longest first.
    """

    depth: np.ndarray
    node: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    first_edge: np.ndarray

    @classmethod
    def of(cls, chunks: ByteTexts, vocabulary: Vocabulary, trie: pd.Index) -> _Lattice:
        data = chunks.data
        lengths = np.diff(chunks.bounds)
        depth = np.append(0, concat_ranges(1, lengths))
        is_end = np.append(depth[1:] == 1, True)
        edges = []
        pos = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(pos) or not edges:
            transition = trie.get_indexer(256 * state + data[pos])
            piece = np.where(transition >= 0, vocabulary.step_ids[transition], -1)
            if not edges:
                piece = np.where(piece >= 0, piece, vocabulary.byte_ids[data]).astype(
                    np.int32
                )
            matched = np.flatnonzero(piece >= 0)
            edges.append(
                (
                    pos[matched] + 1,
                    np.full(len(matched), len(edges) + 1, np.int16),
                    piece[matched],
                )
            )
            active = np.flatnonzero((transition >= 0) & ~is_end[pos + 1])
            pos = pos[active] + 1
            state = transition[active] + 1

        node, size, piece = map(np.concatenate, zip(*reversed(edges)))
        order = np.argsort(node, kind="stable")
        order = order[
            np.argsort(
                depth.astype(np.min_scalar_type(depth.max()))[node[order]],
                kind="stable",
            )
        ]
        node = node[order]
        edge_offsets = np.flatnonzero(mark_run_starts(node))
        first_edge = np.zeros(len(depth), np.int64)
        first_edge[node[edge_offsets]] = edge_offsets
        return cls(depth[node], node, size[order], piece[order], first_edge)

    def thresholds(self, log_weights: np.ndarray) -> np.ndarray:
        """Run forward filtering and return a cumulative sampling threshold for each edge.

        A 32-bit draw at a node selects the first edge whose threshold is greater than the draw.
        """
        edge_offsets = np.flatnonzero(mark_run_starts(self.node))
        in_degree = np.diff(edge_offsets, append=len(self.node))
        # Node 0 is the shared start node of all chunks.
        src_node = np.where(self.size < self.depth, self.node - self.size, 0)
        forward_scores = np.zeros(len(self.first_edge))
        edge_scores = log_weights[self.piece]
        layer_bounds = np.append(
            np.flatnonzero(mark_run_starts(self.depth[edge_offsets])), len(edge_offsets)
        ).tolist()
        for start, end in zip(layer_bounds, layer_bounds[1:]):
            layer_offsets = edge_offsets[start:end]
            edges = slice(layer_offsets[0], layer_offsets[-1] + in_degree[end - 1])
            edge_scores[edges] += forward_scores[src_node[edges]]
            forward_scores[self.node[layer_offsets]] = np.logaddexp.reduceat(
                edge_scores[edges], layer_offsets - layer_offsets[0]
            )

        # Integer sums are exact, so the result does not depend on the preceding chunks in the block.
        cumulative = lengths_to_offsets(
            (
                np.exp(edge_scores - forward_scores[self.node]) * _PROBABILITY_SCALE
            ).astype(np.int64)
        )
        node_cdf = cumulative[1:] - np.repeat(cumulative[edge_offsets], in_degree)
        return np.where(
            node_cdf == np.repeat(node_cdf[edge_offsets + in_degree - 1], in_degree),
            _PROBABILITY_SCALE,
            node_cdf,
        )
