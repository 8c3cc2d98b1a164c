"""Split text columns into size-bounded blocks within a task and represent them as bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmart.llm.arrays import lengths_to_offsets, hash_spans

# Intermediate arrays are several times larger than their text and should fit in the CPU cache.
BLOCK_BYTES = 1 << 19
SPACE_BYTE = 0x20


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``limit`` bytes of text. An oversized row gets its own block."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        start = 0
        while start < len(batch):
            end = max(
                np.searchsorted(offsets, offsets[start] + limit, "right") - 1, start + 1
            )
            yield batch.slice(start, end - start)
            start = end


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == SPACE_BYTE) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class ByteTexts:
    """UTF-8 texts stored in one contiguous array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, suffix: bytes = b"") -> ByteTexts:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if suffix:
            suffix_and_separator = [
                pa.scalar(part, pa.large_binary()) for part in (suffix, b"")
            ]
            texts = pc.binary_join_element_wise(texts, *suffix_and_separator)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def symbols(self) -> np.ndarray:
        return self.data

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        buffer = self.data.tobytes()
        return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class WordTexts:
    """Texts tokenized into words on ASCII whitespace. ``bounds`` holds word offsets.

    ``spelled`` stores each word followed by one space, so equal word sequences have identical bytes.
    """

    spelled: ByteTexts
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordTexts:
        raw = ByteTexts.of(texts, suffix=b" ")
        in_word = ~is_space(raw.data)
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        data = raw.data.copy()
        data[word_ends], in_word[word_ends] = SPACE_BYTE, True
        data = data[in_word]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
        return cls(ByteTexts(data, offsets), np.searchsorted(word_ends, raw.bounds))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        offsets = self.spelled.bounds
        return hash_spans(self.spelled.data, offsets[:-1], offsets[1:] - 1)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are collision-free but only comparable within this block."""
        return pc.dictionary_encode(self.spelled.to_arrow()).indices.to_numpy()

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return self.spelled.cut(self.spelled.bounds[starts], self.spelled.bounds[ends])
