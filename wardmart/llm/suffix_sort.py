"""Sort selected suffixes of a byte array by comparing prefix hashes.

Polynomial prefix hashes test two substrings for equality in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes in logarithmic time, and the next byte determines their
order. A bottom-up merge sort vectorizes these comparisons across many groups of suffixes. The result
is then verified against the raw bytes; on a hash collision the sort is retried with a new base.
"""

from __future__ import annotations

import random

import numpy as np

from wardmart.llm.arrays import mark_run_starts

MODULUS = 2**31 - 1
MAX_ATTEMPTS = 100
_CHUNK_SIZE = 1 << 12


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_ids: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``data[starts[i]:ends[i]]``, sorted within each group.

    Equal ``group_ids`` must be contiguous. The suffix array lists the suffixes in sorted order. The
    LCP array gives each one's common prefix length with its predecessor, or 0 for the first in a group.
    """
    rng = random.Random(0)
    is_group_start = mark_run_starts(group_ids)
    non_first = np.flatnonzero(~is_group_start)
    for _ in range(MAX_ATTEMPTS):
        suffixes = _HashedSuffixes(
            data, starts, ends, rng.randrange(2, modulus), modulus
        )
        order = _merge_sort(suffixes, is_group_start)
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.verify(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp
    raise ArithmeticError(
        f"prefix hashes modulo {modulus} collided on {MAX_ATTEMPTS} bases in a row"
    )


class _HashedSuffixes:
    """Vectorized pairwise comparisons of suffixes, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = np.uint64(modulus)
        # Compute each power of the base as its chunk's first power times a power within the chunk.
        chunk_powers = _powers(
            pow(base, _CHUNK_SIZE, modulus), len(data) // _CHUNK_SIZE + 1, modulus
        )
        self._powers = self._reduced(
            np.outer(chunk_powers, _powers(base, _CHUNK_SIZE, modulus)).ravel()
        )
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._reduced(data * self._powers[: len(data)]), out=self._prefix[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes. A hash collision can make the result wrong."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        # A substring's hash is scaled by the power at its start, so multiply each side by the other's power.
        sides = [
            (start, self._prefix[start], self._powers[other])
            for start, other in (
                (left_starts, right_starts),
                (right_starts, left_starts),
            )
        ]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) >> 1
            left_hash, right_hash = (
                self._reduced(
                    self._reduced(self._prefix[start + mid] - start_hash) * scale
                )
                for start, start_hash, scale in sides
            )
            is_equal = left_hash == right_hash
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left <= right`` lexicographically for each pair."""
        lcp = self.common_extension(left, right)
        return self._byte(left, lcp) <= self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has an LCP length of exactly ``lcp``."""
        left_byte = self._byte(left, lcp)
        right_byte = self._byte(right, lcp)
        if not np.all((left_byte < right_byte) | (left_byte == -1)):
            return False
        text = self._data.tobytes()
        spans = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        return all(
            text[left_start : left_start + size]
            == text[right_start : right_start + size]
            for left_start, right_start, size in spans
        )

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 past its end."""
        values = self._data.take(self._starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self._lengths[suffix], values, -1)

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is much faster than the modulo operator.
        values -= values // self._modulus * self._modulus
        return values


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), modulus) % modulus)
    return powers[:count]


def _merge_sort(suffixes: _HashedSuffixes, is_group_start: np.ndarray) -> np.ndarray:
    """Merge sorted runs of 1, 2, 4, ... suffixes across all groups at once.

    Each element of a right run is placed by binary search in its left run, which fills the remaining slots.
    """
    indices = np.arange(len(is_group_start))
    order = indices
    index_in_group = indices - np.maximum.accumulate(
        np.where(is_group_start, indices, 0)
    )
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = index_in_group & width > 0
        right = np.flatnonzero(is_right)
        left_start = right - index_in_group[right] % width - width
        insert_pos = np.zeros(len(right), np.int64)
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            insert_pos += step * suffixes.in_order(
                order[left_start + insert_pos + step - 1], order[right]
            )
        # A hash collision can make comparisons inconsistent; keep positions monotonic so there is a permutation to verify.
        insert_pos = np.maximum.accumulate(left_start + insert_pos) - left_start
        merged = np.full(len(order), -1)
        merged[right - width + insert_pos] = order[right]
        merged[merged < 0] = order[~is_right]
        order = merged
    return order
