"""Tests for importance resampling: held-out accuracy, sample size and sample distribution."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tests.llm.support import documents, get_sorted_ids, with_edge_case_rows
from wardmart.llm.frames import read_table
from wardmart.llm.quality import resample_by_importance

LABELS_SCHEMA = "doc_id long, quality int"


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 2 == 0
    scored_df = resample_by_importance(
        docs_df, labels_df.where(~is_held_out), max_examples=1000
    )
    held_out_df = scored_df.join(labels_df.where(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_small_sample_is_proportional_to_importance_weights(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'even', 'odd') AS text"
    )
    labels_df = docs_df.where("doc_id % 2 = 0 OR doc_id % 4 = 1").selectExpr(
        "doc_id", "1 AS quality"
    )
    sample_counts = (
        resample_by_importance(docs_df, labels_df, k=1500)
        .where("kept")
        .groupBy("log_weight")
        .count()
        .collect()
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = sorted(sample_counts)
    assert low_count + high_count == 1500
    assert high_count / low_count == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.2
    )
    assert math.exp(high_log_weight - low_log_weight) == pytest.approx(4, rel=0.01)


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (0, None), (1, 1), (1, 1), (99, 0)]]
)
def test_rejects_only_blank_texts_when_labels_are_uninformative(spark, labels):
    rows = with_edge_case_rows(["Some made-up words.", "word " * 200_000])
    actual = resample_by_importance(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert get_sorted_ids(actual) == get_sorted_ids(rows)
    assert get_sorted_ids(row for row in actual if row.kept) == get_sorted_ids(
        row for row in rows if (row[1] or "").strip()
    )
