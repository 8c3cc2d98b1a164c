"""Helpers that build small corpora for the operator tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Extra input columns whose names deliberately collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "start",
    "size",
    "rank",
    "kept",
    "copies",
    "digest",
    "root",
    "print",
    "spans",
    "lot",
    "file",
    "_cell",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é ▁ 漢字 😀 \x00",
    "x" * 3000,
    "ab " * 700,
]

Document = tuple[int | None, str | None]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def with_edge_case_rows(texts: Iterable[str | None]) -> list[Document]:
    """Build rows with shuffled ids (some negative or huge), adding edge-case texts, a duplicate row and a null id."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [*range(-2, len(texts) - 3), 2**62]
    random.Random(len(texts)).shuffle(ids)
    rows = list(zip(ids, texts))
    return [*rows, rows[0], (None, texts[1])]


def get_texts_by_id(rows: Iterable[Document]) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in sorted(row for row in rows if row[0] is not None)
    }


def get_sorted_ids(rows: Iterable) -> list[int]:
    return sorted(row[0] for row in rows if row[0] is not None)


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_random_text(rng, 1).split()
    return " ".join(words)


def split_words(text: str) -> list[bytes]:
    return text.encode().split()


def generate_corpus_with_duplicates(seed: int) -> list[str]:
    """Generate exact duplicates, near duplicates, texts sharing parts of one passage, and periodic texts."""
    rng = random.Random(seed)
    passage = generate_random_text(rng, 150).split()
    original = generate_random_text(rng, 400)
    texts = [
        generate_random_text(rng, 300),
        original,
        original,
        *(apply_random_edits(rng, original, num_edits) for num_edits in (1, 3, 9, 30)),
    ]
    for _ in range(40):
        start = rng.choice((0, 0, rng.randrange(100)))
        excerpt = " ".join(passage[start : start + rng.choice((19, 20, 21, 70, 150))])
        texts.append(
            f"{generate_random_text(rng, rng.randrange(30), 3)}\n{excerpt}\t {generate_random_text(rng, rng.randrange(30), 3)}"
        )
    repeated_span = generate_random_text(rng, 90)
    periodic_texts = ["la " * 19, "la " * 21, (generate_random_text(rng, 7) + " ") * 30]
    return [
        *texts,
        f"{repeated_span} {generate_random_text(rng, 5)} {repeated_span}",
        generate_random_text(rng, 2500, 2),
        *periodic_texts,
    ]
