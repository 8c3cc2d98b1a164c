"""Tests for streaming deduplication across batches, restarts, replays and hash collisions."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from tests.llm.support import documents, with_edge_case_rows
from wardmart.llm import exact_dedup
from wardmart.llm.exact_dedup import DedupStream, find_exact_duplicates


def compute_expected_duplicates(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_keeps_largest_id_among_exact_duplicates(spark):
    long_text = "long " * 300_000
    rows = with_edge_case_rows(
        [
            "copy",
            *["copy"] * 200,
            "Copy",
            "copy ",
            long_text,
            long_text,
            long_text + ".",
        ]
    )
    actual = find_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(row[:4] for row in actual) == compute_expected_duplicates(rows)
    assert all(
        row.digest == sha256((dict(rows)[row.doc_id] or "").encode()).hexdigest()
        for row in actual
    )


@pytest.mark.parametrize(
    "digest",
    [exact_dedup.sha256, lambda text: length(text).cast("string")],
    ids=["sound", "colliding"],
)
def test_stream_recovers_state_after_restart_and_resolves_hash_collisions(
    spark, tmp_path, digest
):
    source_dir = str(tmp_path / "new documents")
    stream_dir = tmp_path / "stream"
    batches = [
        [(5, "aa"), (6, "bb"), (7, "bb"), (8, None)],
        [(1, "aa"), (9, "bb"), (2, "cc")],
        [(3, "cc"), (4, "")],
    ]
    assert DedupStream(spark, source_dir, str(stream_dir)).verdicts().isEmpty()
    for batch_index, batch in enumerate(batches):
        documents(spark, batch, partitions=2).write.parquet(source_dir, mode="append")
        if batch_index == 2:
            # Delete the last batch's commit file so that Spark treats it as incomplete and replays it.
            for commit_file in (stream_dir / "state" / "commits").glob("*1*"):
                commit_file.unlink()
        query = DedupStream(spark, source_dir, str(stream_dir), digest).start()
        query.awaitTermination()
        actual = DedupStream(spark, source_dir, str(stream_dir)).verdicts().collect()
        assert sorted(row[:4] for row in actual) == compute_expected_duplicates(
            sum(batches[: batch_index + 1], [])
        )
    state_operator = query.lastProgress.stateOperators[0]
    assert (
        any(name.startswith("rocksdb") for name in state_operator.customMetrics)
        and state_operator.numRowsRemoved == 0
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
