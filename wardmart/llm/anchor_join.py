"""Find repeated windows in a corpus by joining documents on winnowed anchors.

1. Hash the anchors of every document and count them to find the few that are shared.
2. Extract the seeds of the shared anchors only, and repartition them by anchor.
3. Compare the seeds of each anchor with a :class:`WindowMatcher`, which reports the repeated spans.

To handle skew, an anchor with more than ``group_size`` seeds is salted into groups of about that
size. Each salted group forwards one occurrence of each distinct window to another pass, in which
every window is its own anchor. Each pass shrinks a hot key by a factor of ``group_size``, so
group sizes stay bounded in every task and no repeat is missed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, lit, struct

from wardmart.llm.arrays import mix64, mark_run_starts
from wardmart.llm.frames import ScratchSpace, materialize
from wardmart.llm.texts import ByteTexts, WordTexts, blocks
from wardmart.llm.winnowing import Winnower
from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import union_all

GROUP_SIZE = 2048
_MATCH_BATCH_BYTES = 1 << 22
# Seeds from the same chunk of a document share a salt, so a long repeat is matched to one source.
_COMPARE_CHUNK_SIZE = 1024

ColumnArrays = dict[str, np.ndarray]
Slices = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Slices of seeds as (seed index, start, end), with offsets relative to the start of the seed."""


@dataclass(frozen=True)
class SeedGroups:
    """A batch of complete seed groups, each sorted by ``doc_id`` and position."""

    texts: ByteTexts | WordTexts
    group: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    # Offset of the anchor within the seed, in units (bytes or words).
    lead: np.ndarray
    echo: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.texts.bounds)


class WindowMatcher(ABC):
    """Strategy for comparing windows of ``length`` units that share an anchor."""

    units: type[ByteTexts] | type[WordTexts]
    columns: tuple[str, ...] = ("doc_id", "start", "end")

    def __init__(self, length: int, spacing: int):
        if not 1 <= spacing <= length:
            raise ValueError(
                "a window needs a positive length, and anchors that fit into it"
            )
        self.length, self.spacing = length, spacing

    @abstractmethod
    def match(self, seeds: SeedGroups) -> tuple[ColumnArrays, Slices]:
        """Return the repeated spans, and slices that contain each group's distinct windows once."""


def find_repeated_spans(
    texts_df: DataFrame, matcher: WindowMatcher, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return the repeated spans that ``matcher`` finds in ``doc_id``, ``text`` rows. Spans may overlap."""
    if group_size < 2:
        raise ValueError("group_size must be 2 or more")
    fragments_df = texts_df.select("doc_id", lit(0).cast("long").alias("start"), "text")
    spacing, span_dfs = matcher.spacing, []
    while True:
        with ScratchSpace(texts_df.sparkSession) as scratch:
            shared_df = scratch.stage(
                _find_shared_anchors(fragments_df, matcher, spacing, group_size)
            )
            seeds_df = _extract_seeds(
                fragments_df.join(shared_df, ["doc_id", "start"]), matcher, spacing
            )
            result_df = materialize(_match_groups(seeds_df, matcher))
        span_dfs.append(result_df.where(col("text").isNull()).drop("text"))
        fragments_df = result_df.where(col("text").isNotNull()).select(
            fragments_df.columns
        )
        spacing = 1
        if fragments_df.isEmpty():
            return union_all(span_dfs)


def _find_shared_anchors(
    fragments_df: DataFrame, matcher: WindowMatcher, spacing: int, group_size: int
) -> DataFrame:
    """Collect each fragment's anchors that occur more than once, with their salt counts (``salts``)."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(matcher.length, spacing)
        for batch in blocks(batches):
            seeds = winnower.seeds(matcher.units.of(batch["text"]))
            fragment_keys = {
                name: batch[name].take(seeds.text) for name in ("doc_id", "start")
            }
            yield pa.record_batch(
                {**fragment_keys, "anchor": seeds.anchor, "uses": 1 + (seeds.echo > 0)}
            )

    anchors_df = fragments_df.mapInArrow(
        extract_anchors, "doc_id long, start long, anchor long, uses long"
    )
    shared_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor", ceil(col("uses") / group_size).alias("salts"))
    )
    return (
        join_lookup(anchors_df.drop("uses"), shared_df, "anchor", "inner")
        .groupBy("doc_id", "start")
        .agg(collect_list(struct("anchor", "salts")).alias("shared"))
    )


def _extract_seeds(
    fragments_df: DataFrame, matcher: WindowMatcher, spacing: int
) -> DataFrame:
    """Extract the seeds of the shared anchors. ``salt`` is 0 for anchors that need no salting."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(matcher.length, spacing)
        for batch in blocks(batches):
            texts = matcher.units.of(batch["text"])
            seeds = winnower.seeds(texts)
            shared = batch["shared"].flatten()
            anchors, first_idx = np.unique(
                shared.field("anchor").to_numpy(), return_index=True
            )
            seeds = seeds.take(np.isin(seeds.anchor, anchors))
            n_salts = shared.field("salts").to_numpy()[
                first_idx[np.searchsorted(anchors, seeds.anchor)]
            ]
            doc_id = batch["doc_id"].to_numpy()[seeds.text]
            start = (
                batch["start"].to_numpy()[seeds.text]
                + seeds.start
                - texts.bounds[seeds.text]
            )
            salt_key = (
                mix64(doc_id.view(np.uint64)).view(np.int64)
                + start // _COMPARE_CHUNK_SIZE
            )
            yield pa.record_batch(
                {
                    "anchor": seeds.anchor,
                    "salt": np.where(n_salts > 1, 1 + salt_key % n_salts, 0),
                    "doc_id": doc_id,
                    "start": start,
                    "lead": seeds.anchor_at - seeds.start,
                    "echo": seeds.echo,
                    "text": pa.array(texts.cut(seeds.start, seeds.end), pa.binary()),
                }
            )

    schema = "anchor long, salt long, doc_id long, start long, lead long, echo long, text binary"
    return fragments_df.mapInArrow(extract_partition, schema)


def _match_groups(seeds_df: DataFrame, matcher: WindowMatcher) -> DataFrame:
    """Run ``matcher`` on each (anchor, salt) group.

    Output rows with a null ``text`` are repeated spans. The rest are fragments for the next pass.
    """
    schema = pa.schema(
        [*((name, pa.int64()) for name in matcher.columns), ("text", pa.binary())]
    )

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["doc_id"]), field.type) for field in schema
        }
        return pa.record_batch(null_columns | columns, schema=schema)

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(
            blocks(batches, limit=_MATCH_BATCH_BYTES)
        ):
            # Deduplicate redelivered rows so that they do not match themselves.
            batch = batch.filter(
                mark_run_starts(
                    *_columns_to_numpy(batch, "anchor", "salt", "doc_id", "start")
                )
            )
            anchor, salt, *seed_cols = _columns_to_numpy(
                batch, "anchor", "salt", "doc_id", "start", "lead", "echo"
            )
            groups = SeedGroups(
                matcher.units.of(batch["text"]),
                np.cumsum(mark_run_starts(anchor, salt)),
                *seed_cols,
            )
            spans, distinct_slices = matcher.match(groups)
            yield to_record_batch(spans)
            seed, start, end = (
                column[salt[distinct_slices[0]] > 0] for column in distinct_slices
            )
            text = groups.texts.cut(
                groups.texts.bounds[seed] + start, groups.texts.bounds[seed] + end
            )
            yield to_record_batch(
                {
                    "doc_id": groups.doc_id[seed],
                    "start": groups.start[seed] + start,
                    "text": text,
                }
            )

    sorted_df = seeds_df.repartition("anchor", "salt").sortWithinPartitions(
        "anchor", "salt", "doc_id", "start"
    )
    return sorted_df.mapInArrow(
        match_partition,
        "".join(f"{name} long, " for name in matcher.columns) + "text binary",
    )


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _align_batches_to_groups(
    sorted_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Adjust batch boundaries so that no (anchor, salt) group is split across batches."""
    pending = []
    for batch in sorted_batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_run_starts(*_columns_to_numpy(batch, "anchor", "salt"))
        )[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def remove_spans(
    texts_df: DataFrame, spans_df: DataFrame, units: type[ByteTexts] | type[WordTexts]
) -> DataFrame:
    """Remove spans from each text, returning its ``size``, the merged ``removed`` spans and the ``kept`` bytes."""

    def strip_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = units.of(batch["text"])
            row, start, end = _merge_spans(batch["spans"], texts.bounds)
            run_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            runs = pa.StructArray.from_arrays(
                [start - texts.bounds[row], end - texts.bounds[row]], ["start", "end"]
            )
            # Removing n merged spans leaves n + 1 pieces; the first and last may be empty.
            pieces = texts.cut(
                np.sort(np.append(texts.bounds[:-1], end)),
                np.sort(np.append(texts.bounds[1:], start)),
            )
            piece_offsets = (run_offsets + np.arange(len(run_offsets))).tolist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(texts.bounds),
                    "removed": pa.ListArray.from_arrays(
                        run_offsets.astype(np.int32), runs
                    ),
                    "kept": [
                        b"".join(pieces[a:b])
                        for a, b in zip(piece_offsets, piece_offsets[1:])
                    ],
                }
            )

    by_doc_df = spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, size long, removed array<struct<start: long, end: long>>, kept binary"
    n_removed = expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return (
        texts_df.join(by_doc_df, "doc_id", "left")
        .mapInArrow(strip_spans, schema)
        .withColumn("n_removed", n_removed)
    )


def _merge_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning the row index and batch-relative start and end of each."""
    row = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        np.minimum(
            bounds[row] + spans.flatten().field(name).to_numpy(), bounds[row + 1]
        )
        for name in ("start", "end")
    )
    order = np.lexsort((start, row))
    row, start, max_end = row[order], start[order], np.maximum.accumulate(end[order])
    is_run_start = mark_run_starts(row)
    is_run_start[1:] |= start[1:] > max_end[:-1]
    return row[is_run_start], start[is_run_start], max_end[np.roll(is_run_start, -1)]
