"""Test passage and byte deduplication against brute force, and suffix sorting against Python's sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.support import (
    get_texts_by_id,
    documents,
    get_sorted_ids,
    generate_random_text,
    generate_corpus_with_duplicates,
    with_edge_case_rows,
    split_words,
)
from wardmart.llm import suffix_sort
from wardmart.llm.substring_dedup import find_maximal_repeats, remove_repeated_passages
from wardmart.llm.suffix_dedup import remove_repeated_bytes
from wardmart.llm.texts import BLOCK_BYTES


def brute_force_passage_dedup(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in texts.items():
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - length + 1):
            if (window := b" ".join(words[start : start + length])) in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id] = (len(words), len(removed_positions), deduped_text.decode())
    return result


def brute_force_byte_dedup(texts: dict[int, str], length: int) -> dict[int, tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[offset : offset + length]
        for data in encoded.values()
        for offset in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        result[doc_id] = (
            len(data),
            removed_mask.sum(),
            num_spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return result


def assert_passages_removed(spark, rows, length, **options):
    result = remove_repeated_passages(
        documents(spark, rows), length, **options
    ).collect()
    assert get_sorted_ids(result) == get_sorted_ids(rows)
    assert {
        r.doc_id: (r.n_words, r.n_removed, r.text) for r in result
    } == brute_force_passage_dedup(get_texts_by_id(rows), length)


def assert_bytes_removed(spark, rows, length, **options):
    result = remove_repeated_bytes(documents(spark, rows), length, **options).collect()
    assert get_sorted_ids(result) == get_sorted_ids(rows)
    actual = {
        r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept))
        for r in result
    }
    assert actual == brute_force_byte_dedup(get_texts_by_id(rows), length)


@pytest.mark.parametrize(
    ("length", "anchor_words", "group_size"), [(20, 6, 2048), (20, 2, 8), (3, 6, 2048)]
)
def test_passage_dedup_keeps_first_occurrence(spark, length, anchor_words, group_size):
    rows = with_edge_case_rows(generate_corpus_with_duplicates(length + group_size))
    assert_passages_removed(
        spark, rows, length, anchor_words=anchor_words, group_size=group_size
    )


@pytest.mark.parametrize(("length", "group_size"), [(400, 2048), (400, 6), (31, 2048)])
def test_byte_dedup_removes_all_occurrences(spark, length, group_size):
    assert_bytes_removed(
        spark,
        with_edge_case_rows(generate_corpus_with_duplicates(length + group_size)),
        length,
        group_size=group_size,
    )


@pytest.mark.parametrize("check", [assert_passages_removed, assert_bytes_removed])
def test_finds_duplicates_across_block_boundaries(spark, check):
    rng = random.Random(1)
    words_per_block = (
        BLOCK_BYTES if check is assert_passages_removed else BLOCK_BYTES // 3
    )
    words = generate_random_text(rng, words_per_block + 5000, 10).split()
    boundary_passage = " ".join(words[words_per_block - 60 : words_per_block + 60])
    tail_passage = " ".join(words[-50:])
    check(
        spark,
        [
            (1, f"{boundary_passage} {tail_passage}"),
            (2, " ".join(words)),
            (3, boundary_passage),
        ],
        48,
    )


@pytest.mark.parametrize("check", [assert_passages_removed, assert_bytes_removed])
def test_empty_input_returns_no_rows(spark, check):
    check(spark, [], 20)


def test_shared_passage_yields_one_maximal_repeat(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 300)
    rows = [
        (7, f"a b c {passage} d"),
        (4, f"e {passage} f g"),
        (9, generate_random_text(rng, 300)),
    ]
    assert [
        tuple(row) for row in find_maximal_repeats(documents(spark, rows)).collect()
    ] == [(7, 3, 303, 4, 1)]


@pytest.mark.parametrize("modulus", [suffix_sort.MODULUS, 8191])
def test_sorts_suffixes_despite_hash_collisions(modulus, monkeypatch):
    verify_results = []
    original_verify = suffix_sort._HashedSuffixes.verify

    def verify_spy(*args):
        verify_results.append(original_verify(*args))
        return verify_results[-1]

    monkeypatch.setattr(suffix_sort._HashedSuffixes, "verify", verify_spy)
    for seed in range(25):
        rng = np.random.default_rng(seed)
        data = rng.integers(0, 2, 300).astype(np.uint8)
        starts, group_ids = rng.integers(0, 301, 200), np.sort(
            rng.integers(0, 3, 200) ** 2 // 2
        )
        ends = np.minimum(starts + rng.integers(0, 200, 200), 300)
        order, lcp = suffix_sort.sort_suffixes(data, starts, ends, group_ids, modulus)
        suffixes = [(group_ids[i], data[starts[i] : ends[i]].tobytes()) for i in order]
        assert sorted(order) == list(range(200)) and suffixes == sorted(suffixes)
        expected_lcp = [
            len(commonprefix([a[1], b[1]])) * (a[0] == b[0])
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert lcp.tolist() == [0, *expected_lcp]
    assert all(verify_results) == (modulus == suffix_sort.MODULUS)
