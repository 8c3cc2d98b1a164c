"""Build word shingle sets within a task, compute their signatures and compare them by Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from wardmart.llm.texts import WordTexts

# Each part of the shingle domain is split into three cells, and each pair of cells yields one signature.
NUM_CELLS = 3
CELL_SUBSETS = list(combinations(range(NUM_CELLS), NUM_CELLS - 1))
# Using more parts than the required minimum lets a set drop its most frequent signatures.
_SPARE_SHARE, _SPARE_PARTS = Fraction(3, 10), 8
_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a block, stored as 64-bit hashes grouped by ``text`` index."""

    text: np.ndarray
    shingle: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Shingle the ASCII-lowercased texts. A text under ``shingle_size`` words yields a single shingle."""
        words = WordTexts.of(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        word_hashes = words.symbols()
        counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
        text_ids = lengths_to_segment_ids(counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        text_lengths = np.repeat(n_words, counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_size):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes.take(
                starts + offset, mode="clip"
            ) * (offset < text_lengths)
        hashes = mix64(hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        is_distinct = mark_run_starts(text_ids, hashes)
        return cls(
            text_ids[is_distinct],
            hashes[is_distinct],
            np.bincount(text_ids[is_distinct], minlength=len(counts)),
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle set. Different seeds give independent hashes."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.text, mix64(self.shingle + np.uint64(seed)))
        return sums.view(np.int64)

    def signatures(
        self, threshold: Fraction, band_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, part and value of the PartEnum signatures for each set's size band + ``band_offset``.

        Similar sets fall in the same or adjacent bands, and the band bounds their Hamming distance.
        If the number of parts exceeds half that bound, some part contains at most one difference.
        Two of its cells are then identical in both sets, so the sets share a signature.
        """
        upper_bounds = _compute_band_upper_bounds(
            int(self.sizes.max(initial=1)), threshold
        )
        parts_per_shingle = (1 - threshold) / (1 + threshold) * (1 + _SPARE_SHARE)
        bands = np.searchsorted(upper_bounds, self.sizes) + band_offset
        n_parts = np.array(
            [int(bound * parts_per_shingle) + _SPARE_PARTS for bound in upper_bounds]
        )[bands]
        text_ids = lengths_to_segment_ids(n_parts)
        part_ids = concat_ranges(0, n_parts)

        cell_sums = np.zeros((len(part_ids), NUM_CELLS), np.uint64)
        cell_ids = (self.shingle >> 1).view(np.int64) % (NUM_CELLS * n_parts)[self.text]
        np.add.at(
            cell_sums.ravel(),
            NUM_CELLS * lengths_to_offsets(n_parts)[self.text] + cell_ids,
            self.shingle,
        )
        salts = mix64((bands[text_ids] << 40 | part_ids).view(np.uint64))
        values = [
            mix64(salts + i) + cell_sums[:, subset].sum(axis=1)
            for i, subset in enumerate(CELL_SUBSETS)
        ]
        return (
            np.repeat(text_ids, len(CELL_SUBSETS)),
            np.repeat(part_ids, len(CELL_SUBSETS)),
            np.stack(values, 1).ravel().view(np.int64),
        )

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the text pairs with Jaccard similarity of at least ``threshold``."""
        order = np.argsort(self.shingle)
        is_run_start = mark_run_starts(self.shingle[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        text_ids = self.text[order[is_shared]]
        column_ids = np.cumsum(is_run_start[is_shared]) - 1
        intersection = np.zeros((len(left), len(right)), np.int64)
        chunk_starts = np.flatnonzero(mark_run_starts(column_ids // _COLUMNS_PER_CHUNK))
        for chunk_texts, chunk_columns in zip(
            np.split(text_ids, chunk_starts)[1:], np.split(column_ids, chunk_starts)[1:]
        ):
            incidence = np.zeros(
                (len(self.sizes), chunk_columns[-1] - chunk_columns[0] + 1), np.float32
            )
            incidence[chunk_texts, chunk_columns - chunk_columns[0]] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = self.sizes[left, None] + self.sizes[right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator


def _compute_band_upper_bounds(max_size: int, threshold: Fraction) -> list[int]:
    """Return the maximum set size of each band, through the band after the one containing ``max_size``."""
    upper_bounds = [int(1 / threshold)]
    while len(upper_bounds) < 2 or upper_bounds[-2] < max_size:
        upper_bounds.append(int((upper_bounds[-1] + 1) / threshold))
    return upper_bounds
