"""Tests for subword sampling: round trips, determinism and the exact distribution of segmentations."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
import sentencepiece

from tests.llm.support import (
    get_texts_by_id,
    documents,
    get_sorted_ids,
    with_edge_case_rows,
)
from wardmart.llm.piece_sampling import decode_pieces, encode_pieces
from wardmart.llm.vocabulary import DEFAULT_MODEL, Vocabulary

TEXTS = [
    "Internationalization  matters.\r\n",
    " lead",
    "▁",
    "<s> </s><unk> <0x41>",
    "ﬁ Ａ é ﻿�",
    " " * 40,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def test_encode_decode_round_trip(spark, vocabulary):
    rows = with_edge_case_rows([*TEXTS, "many different words " * 120_000])
    encoded_df = encode_pieces(documents(spark, rows), vocabulary)
    actual = encoded_df.withColumn(
        "decoded", decode_pieces("piece_ids", vocabulary)
    ).collect()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert get_sorted_ids(actual) == get_sorted_ids(rows)
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in actual)
    assert {row.doc_id: row.decoded for row in actual} == get_texts_by_id(rows)
    assert {
        row.doc_id: reference_tokenizer.decode(row.piece_ids) if row.piece_ids else ""
        for row in actual
    } == get_texts_by_id(rows)


def test_sampling_depends_on_id_and_seed_but_not_on_other_rows(spark, vocabulary):
    def sample_piece_ids(rows, partitions, seed):
        encoded_df = encode_pieces(
            documents(spark, rows, partitions), vocabulary, seed=seed
        )
        return {row.doc_id: row.piece_ids for row in encoded_df.collect()}

    rows = list(enumerate([TEXTS[0] * 20] * 30 + TEXTS))
    baseline = sample_piece_ids(rows, 1, seed=0)
    assert sample_piece_ids(rows[::-2], 5, seed=0).items() <= baseline.items()
    assert sample_piece_ids(rows, 1, seed=1)[0] != baseline[0] != baseline[1]


@pytest.mark.parametrize("alpha", [0.1, 0.5])
def test_segmentation_frequencies_match_exact_probabilities(spark, vocabulary, alpha):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
    }

    def enumerate_segmentations(text: bytes) -> list[tuple[int, ...]]:
        prefix_ends = [
            end for end in range(1, len(text) + 1) if text[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[text[:end]], *tail)
                for end in prefix_ends
                for tail in enumerate_segmentations(text[end:])
            ]
            if text
            else [()]
        )

    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(b" inter a")
    }
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'inter a' AS text")
    sample_counts = Counter(
        tuple(row.piece_ids)
        for row in encode_pieces(docs_df, vocabulary, alpha).collect()
    )
    assert set(sample_counts) <= set(weights)
    total_weight = sum(weights.values())
    assert all(
        abs(sample_counts[path] / 20_000 - weight / total_weight) < 0.012
        for path, weight in weights.items()
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, vocabulary):
    letter_id = int(vocabulary.byte_ids[ord("A")])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, letter_id, -5, 10**6, 2],)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ] == ["", "", "A"]
