"""Tests that compare the predefined corpus jobs with their reference SQL and check each pipeline stage."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_random_text,
    with_edge_case_rows,
)
from wardmart.llm import queries, sql
from wardmart.llm.frames import materialize


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "nearest_embeddings", "near_duplicates", "exact_copies"],
)
def test_job_matches_reference_sql(spark, data_dir, name):
    sf_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
    actual = getattr(queries, name)(spark, str(sf_dir))
    expected = connection.sql(getattr(sql, name.upper()))
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = [generate_random_text(rng, 200, 300) for _ in range(60)]
    # Synthetic low-quality texts, with noise characters between all words.
    noisy_texts = [
        generate_random_text(rng, 200, 300).replace(" ", "### ") for _ in range(10)
    ]
    near_duplicate = apply_random_edits(rng, clean_texts[2], 2)
    rows = with_edge_case_rows(
        [*clean_texts, *noisy_texts, clean_texts[1], near_duplicate]
    )
    labels = [
        (doc_id, int(text not in noisy_texts))
        for doc_id, text in rows[3::2] + rows[-9:]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = documents(spark, rows).withColumn(
        "source", when(col("doc_id") % 3 != 0, "hot")
    )

    text_counts, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        text_counts[name] = Counter(row.text for row in docs_df.collect())
        assert docs_df.dtypes == input_dtypes
    assert set(clean_texts) <= set(text_counts["quality"]) and not set(
        text_counts["quality"]
    ) & {*noisy_texts, "", None}
    assert text_counts["exact_dedup"] == Counter(set(text_counts["quality"]))
    assert list(text_counts["exact_dedup"] - text_counts["near_dedup"]) in (
        [near_duplicate],
        [clean_texts[2]],
    )
    assert set(text_counts["mixing"]) <= set(text_counts["near_dedup"]) and set(
        text_counts["mixing"].values()
    ) == {1, 2}
    tokenized_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert len(tokenized_rows) == text_counts["mixing"].total() and all(
        row.round_trip for row in tokenized_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, source string",
        "labels": "doc_id long, quality int",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
