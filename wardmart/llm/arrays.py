"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of every run of true values in a matrix."""
    row, column = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return row[::2], column[::2], column[1::2] - 1


def count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row of a matrix."""
    return np.pad(mask, ((0, 0), (0, 1))).argmin(axis=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts

    def read_lane(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )

    hashes = mix64(read_lane(starts, lengths)) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_lanes = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_extra_lanes)
        offset = 8 * concat_ranges(1, n_extra_lanes)
        lanes = (
            read_lane(starts[span] + offset, lengths[span] - offset)
            + offset.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(lanes), lengths_to_offsets(n_extra_lanes)[:-1]
        )
    return mix64(hashes)
