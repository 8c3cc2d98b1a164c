"""Remove word passages that occur earlier in the corpus, using seed-and-extend matching.

Documents are joined on winnowed anchors (:mod:`wardmart.llm.anchor_join`). Each seed is aligned with
the earliest seed of its anchor, and the match is extended word by word in both directions. Matches
on the same diagonal are then chained into maximal repeats. Hashes are only used to group candidate
seeds; the words themselves are compared, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, rtrim

from wardmart.llm.anchor_join import (
    GROUP_SIZE,
    ColumnArrays,
    WindowMatcher,
    SeedGroups,
    Slices,
    remove_spans,
    find_repeated_spans,
)
from wardmart.llm.arrays import (
    count_leading_true,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from wardmart.llm.frames import select_id_and_text
from wardmart.llm.texts import WordTexts


def find_maximal_repeats(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 6,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return passages of at least ``min_words`` words that also start earlier, with their source positions.

    Earlier means a smaller ``doc_id``, or a lower offset in the same document. The words in
    ``[start, end)`` of ``doc_id`` equal those at ``source_start`` in ``source_id``. Each repeated window
    is attributed to one source, and consecutive windows with the same source merge into one passage.
    ``anchor_words`` and ``group_size`` only affect performance and which source is reported.
    """
    matcher = _SeedExtender(min_words, spacing=max(min_words - anchor_words + 1, 1))
    matches = find_repeated_spans(select_id_and_text(docs), matcher, group_size)
    diagonal_keys = ["doc_id", "source_id", "shift"]
    diagonal_window = Window.partitionBy(diagonal_keys).orderBy("start")
    prev_max_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.repartition("doc_id")
        .withColumn("shift", col("source_start") - col("start"))
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("follows_gap").over(diagonal_window))
        .groupBy(*diagonal_keys, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "doc_id",
            "start",
            "end",
            "source_id",
            (col("start") + col("shift")).alias("source_start"),
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 6,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Remove the passages found by :func:`find_maximal_repeats`, keeping only the first occurrence of each.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word positions and the
    remaining ``text``, joined by single spaces. Repeats are detected on the original input. A null or
    blank text has no words, and texts are never truncated. Rows with a null id are dropped; rows with
    the same id are treated as one document and each receive its result. Other columns are ignored.
    """
    repeats = find_maximal_repeats(docs, min_words, anchor_words, group_size)
    return remove_spans(select_id_and_text(docs), repeats, WordTexts).select(
        "doc_id",
        col("size").alias("n_words"),
        "n_removed",
        "removed",
        rtrim(col("kept").cast("string")).alias("text"),
    )


class _SeedExtender(WindowMatcher):
    """Extends each seed against the earliest seed in its group, avoiding an all-pairs comparison.

    Windows that span a mismatch may still match those of another seed with the same mismatch, so
    they are regrouped by the anchor extended through that word and compared again. The common
    span grows on every iteration, so the number of iterations is bounded by the window length.
    """

    units = WordTexts
    columns = ("doc_id", "start", "end", "source_id", "source_start")

    def match(self, seeds: SeedGroups) -> tuple[ColumnArrays, Slices]:
        length = self.length
        anchor_col = self.spacing - 1
        sizes = seeds.size
        seed, left_pad = np.arange(len(sizes)), anchor_col - seeds.lead
        # One row of word ids per seed, aligned on the anchor. Padding is unique per row, so it never matches.
        grid = np.repeat(
            (-1 - seed).astype(np.int32)[:, None], anchor_col + length, axis=1
        )
        grid[lengths_to_segment_ids(sizes), concat_ranges(left_pad, sizes)] = (
            seeds.texts.numbers()
        )
        doc_offset = seeds.start - left_pad

        matches = [self._echoes(seeds)]
        distinct_slices = []
        # Unresolved windows start in columns ``first`` through ``last``.
        group, first, last = seeds.group, left_pad, left_pad + sizes - length
        while len(seed):
            is_leader = mark_run_starts(group)
            leader = seed[is_leader]
            distinct_slices.append(
                (
                    leader,
                    first[is_leader] - left_pad[leader],
                    last[is_leader] - left_pad[leader] + length,
                )
            )
            source = leader[np.cumsum(is_leader) - 1]
            seed, source, group, first, last = (
                column[~is_leader] for column in (seed, source, group, first, last)
            )

            is_equal = grid[seed] == grid[source]
            left = anchor_col - count_leading_true(is_equal[:, :anchor_col][:, ::-1])
            right = anchor_col + count_leading_true(is_equal[:, anchor_col:])
            begin, end = np.maximum(first, left), np.minimum(last + length, right)
            match_columns = (
                seeds.doc_id[seed],
                doc_offset[seed] + begin,
                doc_offset[seed] + end,
            )
            match_columns += (seeds.doc_id[source], doc_offset[source] + begin)
            matches.append([column[end - begin >= length] for column in match_columns])

            seed, group, mismatch = (
                np.tile(seed, 2),
                np.tile(group, 2),
                np.append(left - 1, right),
            )
            first = np.append(first, np.maximum(begin, right - length + 1))
            last = np.append(np.minimum(last, left - 1), last)
            unresolved = np.flatnonzero(first <= last)
            sort_keys = (
                seed[unresolved],
                grid[seed[unresolved], mismatch[unresolved]],
                mismatch[unresolved],
                group[unresolved],
            )
            order = np.lexsort(sort_keys)
            group = np.cumsum(mark_run_starts(*(key[order] for key in sort_keys[1:])))
            seed, first, last = (
                column[unresolved[order]] for column in (seed, first, last)
            )
        spans = dict(zip(self.columns, map(np.concatenate, zip(*matches))))
        return spans, tuple(map(np.concatenate, zip(*distinct_slices)))

    def _echoes(self, seeds: SeedGroups) -> list[np.ndarray]:
        """Return matches for the tandem repeats that follow a seed in periodic text, with that seed as source."""
        period = seeds.size - self.length + 1
        end = seeds.start + seeds.size + seeds.echo
        match_columns = (
            seeds.doc_id,
            seeds.start + period,
            end,
            seeds.doc_id,
            seeds.start,
        )
        return [column[seeds.echo > 0] for column in match_columns]
