"""Tests that compare the Jaccard join and connected components with brute-force implementations."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    get_texts_by_id,
    documents,
    apply_random_edits,
    get_sorted_ids,
    generate_random_text,
    with_edge_case_rows,
    split_words,
)
from wardmart.llm.components import connected_components
from wardmart.llm.jaccard_join import find_near_duplicate_clusters
from wardmart.llm.shingles import ShingleSets
from wardmart.sources.scratch import ScratchDir


def compute_expected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_clusters(
    texts: dict[int, str], threshold: Fraction, width: int
) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    sizes = {doc_id: len(shingles) for doc_id, shingles in shingle_sets.items()}
    pairs = combinations(filter(sizes.get, shingle_sets), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= threshold * (sizes[a] + sizes[b] - overlap)
    ]
    roots = compute_expected_components(shingle_sets, edges)
    return {doc_id: (size, roots[doc_id]) for doc_id, size in sizes.items()}


def generate_near_threshold_corpus(seed: int) -> list[str]:
    rng = random.Random(seed)
    base_text = generate_random_text(rng, 100)
    template = generate_random_text(rng, 60)
    edit_chain = [generate_random_text(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    words = generate_random_text(rng, 70).split()
    texts = [
        *edit_chain,
        *(" ".join(words[:count]) for count in (4, 5, 7, 8, 13, 16, 21, 52, 68)),
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.choice((1, 1, 2, 2, 3)))
        for _ in range(90)
    ]
    texts += [
        f"{template} {generate_random_text(rng, rng.randrange(25))}" for _ in range(50)
    ]
    texts += [generate_random_text(rng, rng.randint(30, 60), 2) for _ in range(50)]
    long_text = generate_random_text(rng, 120_000)
    return [
        *texts,
        long_text,
        apply_random_edits(rng, long_text, 3000),
        "Only THREE words",
        "only  three\nwords",
        "É a",
        "é a",
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "block_shingles"),
    [("3/4", 5, 1 << 18), ("3/4", 5, 3000), ("1/2", 3, 8000)],
)
def test_clusters_match_brute_force(spark, threshold, width, block_shingles):
    rows = with_edge_case_rows(generate_near_threshold_corpus(block_shingles))
    threshold = Fraction(threshold)
    actual = find_near_duplicate_clusters(
        documents(spark, rows), float(threshold), width, block_shingles
    ).collect()
    assert get_sorted_ids(actual) == get_sorted_ids(rows)
    assert {row.doc_id: row[1:] for row in actual} == brute_force_clusters(
        get_texts_by_id(rows), threshold, width
    )


@pytest.mark.parametrize("size", [4, 7, 28, 100, 1001])
def test_sets_at_the_threshold_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(100):
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        num_exclusive = rng.integers(size // 4 + 1)
        pair = [union[num_exclusive:], union[: size - (size // 4 - num_exclusive)]]
        sizes = np.array([len(shingles) for shingles in pair])
        shingle_sets = ShingleSets(
            np.repeat([0, 1], sizes), np.concatenate(pair), sizes
        )
        text_indices, _, signatures = map(
            np.concatenate,
            zip(
                *(shingle_sets.signatures(Fraction(3, 4), offset) for offset in (0, 1))
            ),
        )
        assert set(signatures[text_indices == 0]) & set(signatures[text_indices == 1])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (7, 7),
    ]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(110)]
    expected_roots = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchDir(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )
