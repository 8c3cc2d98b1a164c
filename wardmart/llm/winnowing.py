"""Winnowing: select anchors (minimizers) in a text so that identical windows get the same anchor.

A window of ``length`` units contains ``spacing`` overlapping k-grams of ``length - spacing + 1``
units. Its anchor is the leftmost k-gram with the smallest hash (Schleimer et al., 2003). The anchor
depends only on the window's content, and adjacent windows usually share it. The windows that share
an anchor form a *seed*. A text has about two seeds for every ``spacing + 1`` units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardmart.llm.arrays import GOLDEN_RATIO_64, mark_run_starts, find_true_runs
from wardmart.llm.texts import BLOCK_BYTES, ByteTexts, WordTexts

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Seeds:
    """The seeds of a block of texts. Positions are unit offsets from the start of the block."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray
    # Number of units past ``end`` covered by consecutive repeats of the seed in periodic text.
    echo: np.ndarray

    def take(self, selection: np.ndarray) -> Seeds:
        return Seeds(*(column[selection] for column in vars(self).values()))


class Winnower:
    """Finds seeds one block at a time, keeping working arrays bounded regardless of text length."""

    def __init__(self, length: int, spacing: int):
        self._length, self._spacing = length, spacing
        size = BLOCK_BYTES + length
        self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
        self._inverses = (
            np.cumprod(np.full(size, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64))
            * GOLDEN_RATIO_64
        )

    def seeds(self, texts: ByteTexts | WordTexts) -> Seeds:
        symbols = texts.symbols()
        # Only single-text blocks need multiple slices, so seeds do not depend on how texts are batched.
        offsets = range(0, len(symbols) - self._length + 1, BLOCK_BYTES)
        slices = [self._slice(symbols, texts.bounds, offset) for offset in offsets]
        if not slices:
            return Seeds(*[np.zeros(0, np.int64)] * 6)
        *columns, content_hashes = map(np.concatenate, zip(*slices))
        return _collapse_repeated_seeds(
            texts,
            Seeds(*columns, np.zeros(len(content_hashes), np.int64)),
            content_hashes,
        )

    def _slice(
        self, symbols: np.ndarray, bounds: np.ndarray, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return the seeds and their content hashes for the windows that start in one slice."""
        length = self._length
        gram_length = self._length - self._spacing + 1
        chunk = symbols[offset : offset + BLOCK_BYTES + length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        gram_hashes = prefix_sums[gram_length:] - prefix_sums[:-gram_length]
        gram_hashes *= self._inverses[: len(gram_hashes)]

        # Pack the position into the low bits so that the sliding minimum also gives the argmin.
        minima = (gram_hashes & ~_POSITION_MASK) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        covered = 1
        while covered < self._spacing:
            step = min(covered, self._spacing - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        is_seed_start = mark_run_starts(minima)
        boundaries = np.concatenate([bounds, bounds - length + 1]) - offset
        is_seed_start[boundaries[(boundaries >= 0) & (boundaries < len(minima))]] = True
        start = np.flatnonzero(is_seed_start)
        end = np.append(start[1:], len(minima)) + length - 1
        text_index = np.searchsorted(bounds, offset + start, "right") - 1
        within_text = offset + end <= bounds[text_index + 1]
        text_index = text_index[within_text]
        start = start[within_text]
        end = end[within_text]
        anchor_pos = (minima[start] & _POSITION_MASK).view(np.int64)
        content_hashes = (prefix_sums[end] - prefix_sums[start]) * self._inverses[start]
        return (
            text_index,
            offset + start,
            offset + end,
            gram_hashes[anchor_pos].view(np.int64),
            offset + anchor_pos,
            content_hashes,
        )


def _collapse_repeated_seeds(
    texts: ByteTexts | WordTexts, seeds: Seeds, content_hashes: np.ndarray
) -> Seeds:
    """Collapse each run of identical seeds into the first, so "aaaa..." does not yield one per byte."""
    is_duplicate = ~mark_run_starts(seeds.text, content_hashes, seeds.end - seeds.start)
    _, run_starts, run_ends = find_true_runs(is_duplicate[None])
    original_spans = texts.cut(seeds.start[run_starts - 1], seeds.end[run_ends - 1])
    shifted_spans = texts.cut(seeds.start[run_starts], seeds.end[run_ends])
    for run_start, run_end, original, shifted in zip(
        run_starts, run_ends, original_spans, shifted_spans
    ):
        if original == shifted:
            seeds.echo[run_start - 1] = seeds.end[run_end] - seeds.end[run_start - 1]
        else:
            is_duplicate[run_start : run_end + 1] = False
    return seeds.take(~is_duplicate)
