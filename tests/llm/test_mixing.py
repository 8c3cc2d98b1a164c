"""Tests for source mixing (targets, whole-document copies, Pareto sampling) and rank-based selection."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import CONFLICTING_COLUMNS, get_sorted_ids
from wardmart.llm.mixing import mix_sources, plan_mix
from wardmart.llm.selection import flag_lowest_ranked

SOURCES = {
    "hot": 2500,
    "Zebra": 300,
    "b": 600,
    "é": 20,
    "𝒜": 500,
    "～": 400,
    "blank": 0,
    None: 450,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    source_texts = [
        (source, "w\t" * rng.randint(1, 90))
        for source, count in SOURCES.items()
        for _ in range(count)
    ]
    source_texts += [("blank", " "), ("b", None), ("hot", "w " * 150_000)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(source_texts)]
    return [*rows, rows[0], (None, "b", "w")]


def create_source_docs_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def compute_expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_its_target(spark, rows):
    plan = plan_mix(create_source_docs_df(spark, rows), (3, 1, 2), 1.1).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    copy_counts = defaultdict(set)
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
        copy_counts[row.source].update([row.copies] if row.size else [])
    weights = dict(zip([*sorted(filter(None, sizes)), None], (3, 1, 2) * 3))
    targets = compute_expected_targets(sizes, weights, 1.1 * sizes.total())

    assert get_sorted_ids(plan) == get_sorted_ids(rows)
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len((text or "").split()) for doc_id, _, text in rows[:-1]
    }
    assert all(
        row.source_size == sizes[row.source] and row.taken == row.copies * row.size
        for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    assert all(counts <= {0, 1} or counts <= {1, 2} for counts in copy_counts.values())
    assert sorted(
        plan_mix(
            create_source_docs_df(spark, rows).repartition(5), (3, 1, 2), 1.1
        ).collect()
    ) == sorted(plan)


def test_sampling_follows_per_document_inclusion_probabilities(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'only' AS source", "'w w w' AS text"
    )
    plan_df = plan_mix(docs_df, [1], 1.5, preference=col("doc_id") % 2)
    mean_copies = dict(plan_df.groupBy(col("doc_id") % 2).agg(avg("copies")).collect())
    assert mean_copies == pytest.approx({0: 1.375, 1: 1.625}, abs=0.02)
    assert sum(mean_copies.values()) == 3


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    docs_df = create_source_docs_df(
        spark, [(1, "a", "w w"), (2, None, "w w"), (3, "unwanted", "w w")]
    )
    mixed_df = mix_sources(docs_df, {"a": 2, None: 1})
    assert mixed_df.columns == docs_df.columns
    assert get_sorted_ids(mixed_df.collect()) == [1, 1, 2]


def test_selection_cutoff_matches_full_sort(spark):
    rng = random.Random(5)
    ranks = [rng.gauss(0, 1) ** 9 for _ in range(6000)]
    rows = [
        (row_id, row_id % 3, rank, rng.randint(1, 9))
        for row_id, rank in enumerate(ranks)
    ]
    quotas = {0: 4321.3, 1: 0.0, 2: 1e9}
    expected_ids = []
    for group, remaining_quota in quotas.items():
        for row_id, _, _, weight in sorted(
            (row for row in rows if row[1] == group), key=lambda row: row[2]
        ):
            expected_ids += [row_id] if 2 * remaining_quota >= weight else []
            remaining_quota -= weight
    ranked_df = spark.createDataFrame(
        [*rows, (-1, 2, None, 1), (-2, 9, 0.0, 1)], "at long, g long, r double, w long"
    )
    quotas_df = spark.createDataFrame(list(quotas.items()), "g long, quota double")
    flagged_df = flag_lowest_ranked(ranked_df, quotas_df, "g", "r", "w", "taken")
    assert get_sorted_ids(flagged_df.where("taken").collect()) == sorted(expected_ids)
