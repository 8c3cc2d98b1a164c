"""Test branch-and-bound top-k search against brute-force scoring of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wardmart.llm.top_k import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, skip_own_id=True) -> list[tuple]:
    def get_valid_vectors(rows):
        return {
            vec_id: vector
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        }

    results = []
    for query_id, query in get_valid_vectors(queries).items():
        scores = [
            (
                max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in get_valid_vectors(candidates).items()
            if vec_id != query_id or not skip_own_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def assert_matches_brute_force(
    spark, queries, candidates, k, skip_own_id=True, **options
):
    conflicting_columns = ("1 AS score", "2 AS query_block")
    dfs = [
        spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
            "*", *conflicting_columns
        )
        for rows in (queries, candidates)
    ]
    actual = top_inner_products(*dfs, k, skip_own_id, **options).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        queries, candidates, k, skip_own_id
    )


@pytest.mark.parametrize("block_values", [1 << 21, 20_000])
def test_random_vectors_with_many_ties(spark, block_values):
    rng = np.random.default_rng(block_values)
    # Concentrate the norm in the leading dimensions so that the bounds actually prune pairs.
    vectors = np.round(rng.normal(size=(2500, 40)) * np.geomspace(12, 0.4, 40)).astype(
        int
    )
    vectors[rng.random(2500) < 0.3] = vectors[0]
    rows = list(zip(rng.permutation(2500).tolist(), vectors.tolist()))
    assert_matches_brute_force(spark, rows[:60], rows, 7, block_values=block_values)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_edge_case_vectors_and_fewer_candidates_than_k(spark, skip_own_id):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [1, None]),
        (None, [5, 5]),
        (4, []),
        (5, [3]),
        (-6, [0, -1, 9]),
    ]
    rows += [(7, [2**30 + 1, 2**30 + 3]), (8, [2**62, 1]), (9, [-(2**63), 0])]
    assert_matches_brute_force(spark, rows, rows, 20, skip_own_id)


def test_handles_empty_queries_or_candidates(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 3)
    assert_matches_brute_force(spark, [(1, [1])], [], 3)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf, 0.0], [None], None, []]
    quantized_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    ).select(quantize("v", 64))
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
        [],
    ]
