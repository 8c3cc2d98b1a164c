"""Remove all occurrences of long repeated byte strings using a sparse suffix array.

The suffix array indexes the suffixes that start at winnowed anchors, which fall at the same offset
in every occurrence of a string. Spark partitions them into buckets by their leading bytes
(:mod:`wardmart.llm.anchor_join`), and each task sorts its buckets using hash comparisons
(:mod:`wardmart.llm.suffix_sort`), once forwards from the anchor and once backwards. A string that
starts ``n`` bytes before an anchor is repeated if another anchor lies in both its backward LCP
interval of depth ``n`` and its forward LCP interval of the remaining depth.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardmart.llm.anchor_join import (
    GROUP_SIZE,
    ColumnArrays,
    WindowMatcher,
    SeedGroups,
    Slices,
    remove_spans,
    find_repeated_spans,
)
from wardmart.llm.arrays import find_true_runs
from wardmart.llm.frames import select_id_and_text
from wardmart.llm.suffix_sort import sort_suffixes
from wardmart.llm.texts import ByteTexts


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8. Occurrences may overlap or share a document but never span two, and
    are detected on the original input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal
    ``removed`` byte ranges and the ``kept`` bytes, which are binary because a range may end inside
    a multi-byte character. The result is exact; ``group_size`` only limits the work per task.

    A null text is treated as empty, and texts are never truncated. Rows with a null id are dropped; rows
    with the same id are treated as one document and each receive its result. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    spans = find_repeated_spans(
        texts, _SuffixMatcher(min_bytes, spacing=max(min_bytes // 2, 1)), group_size
    )
    return remove_spans(texts, spans, ByteTexts).select(
        "doc_id", col("size").alias("n_bytes"), "n_removed", "removed", "kept"
    )


class _SuffixMatcher(WindowMatcher):
    units = ByteTexts

    def match(self, seeds: SeedGroups) -> tuple[ColumnArrays, Slices]:
        data = seeds.texts.data
        sizes = seeds.size
        n_seeds = len(seeds.group)
        begin = seeds.texts.bounds[:-1]
        end = seeds.texts.bounds[1:]
        anchor = begin + seeds.lead
        order, forward_lcp = sort_suffixes(data, anchor, end, seeds.group)
        backward_order, backward_lcp = sort_suffixes(
            data[::-1].copy(), len(data) - anchor, len(data) - begin, seeds.group
        )
        backward_rank = np.argsort(backward_order)[order]

        # Row n holds the flags for windows that start n bytes before their anchor.
        has_earlier, has_later = np.zeros((2, self.spacing, n_seeds), bool)
        for offset in range(seeds.lead.max() + 1):
            forward_interval = np.cumsum(forward_lcp < self.length - offset)
            window_key = (
                forward_interval * (n_seeds + 1)
                + np.cumsum(backward_lcp < offset)[backward_rank]
            )
            key_order = np.argsort(window_key, kind="stable")
            duplicates = np.flatnonzero(np.diff(window_key[key_order]) == 0)
            has_later[offset, order[key_order[duplicates]]] = has_earlier[
                offset, order[key_order[duplicates + 1]]
            ] = True

        offsets = np.arange(self.spacing)[:, None]
        in_bounds = (offsets <= seeds.lead) & (
            offsets >= seeds.lead + self.length - sizes
        )
        periodic_seeds = np.flatnonzero(seeds.echo)
        periodic_slices = (
            periodic_seeds,
            np.zeros_like(periodic_seeds),
            (sizes + seeds.echo)[periodic_seeds],
        )
        seed, start, stop = map(
            np.append, self._slices(seeds, has_earlier | has_later), periodic_slices
        )
        spans = {
            "doc_id": seeds.doc_id[seed],
            "start": seeds.start[seed] + start,
            "end": seeds.start[seed] + stop,
        }
        return spans, self._slices(seeds, in_bounds & ~has_earlier)

    def _slices(self, seeds: SeedGroups, window_mask: np.ndarray) -> Slices:
        seed, min_offset, max_offset = find_true_runs(
            np.ascontiguousarray(window_mask.T)
        )
        return (
            seed,
            seeds.lead[seed] - max_offset,
            seeds.lead[seed] - min_offset + self.length,
        )
