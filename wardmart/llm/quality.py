"""Quality filtering by importance resampling on hashed n-grams (Xie et al., 2023).

Two bag-of-n-grams models are fitted: a target model on documents labelled good, and a corpus model on
all documents. A document's importance weight is its target likelihood over its corpus likelihood.
Taking the top ``k`` log weights after adding Gumbel noise samples without replacement, in proportion
to the weights. A long document's log weight is normalised to that of an average passage, since its
length would otherwise amplify small chance differences in vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    zeroifnull,
)

from wardmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_segment_ids,
    mark_run_starts,
    hash_spans,
)
from wardmart.llm.frames import (
    bounded_sample,
    select_id_and_text,
    materialize,
    only,
    hash_uniform,
)
from wardmart.llm.selection import flag_lowest_ranked
from wardmart.llm.texts import ByteTexts, blocks, is_space
from wardmart.sources.literals import create_literal_df

BUCKET_BITS = 18
MAX_EXAMPLES = 50_000
# Pseudo-counts that shrink the ratio of a low-count bucket towards 1.
SMOOTHING = 20.0
PASSAGE_TOKENS = 128
_HOLDOUT_MODULUS = 3
_STEPS_PER_UNIT = 16


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to corpus probability for each n-gram hash bucket."""

    log_ratio: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> ImportanceModel:
        """Count n-grams in all ``docs`` and in up to ``max_examples`` with ``quality`` 1 in ``labels``.

        The limit allows the example ids to be broadcast, so one scan fits both models without shuffling text.
        """
        positive_ids = (
            labels.where((col("quality") == 1) & col("doc_id").isNotNull())
            .select("doc_id")
            .distinct()
        )
        examples = bounded_sample(
            positive_ids, "doc_id", max_examples, seed
        ).withColumn("is_target", lit(True))
        bucket_counts = (
            select_id_and_text(docs)
            .join(broadcast(examples), "doc_id", "left")
            .mapInArrow(_count_buckets, "bucket long, corpus long, target long")
            .groupBy("bucket")
            .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
            .toArrow()
        )
        buckets, corpus_counts, target_counts = (
            bucket_counts[name].to_numpy() for name in bucket_counts.column_names
        )
        log_ratio = np.zeros(1 << BUCKET_BITS)
        expected_counts = corpus_counts * (
            target_counts.sum() / max(corpus_counts.sum(), 1)
        )
        log_ratio[buckets] = np.log(
            (target_counts + SMOOTHING) / (expected_counts + SMOOTHING)
        )
        return cls(log_ratio)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``log_weight``, which is null for a text without tokens."""

        def score_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                text_idx, unigram_buckets, bigram_buckets = _hash_ngrams_to_buckets(
                    block["text"]
                )
                n_tokens = np.bincount(text_idx, minlength=len(block))
                log_ratio_sum = np.bincount(
                    text_idx,
                    self.log_ratio[unigram_buckets] + self.log_ratio[bigram_buckets],
                    len(block),
                )
                log_weight = pa.array(
                    log_ratio_sum / np.maximum(n_tokens / PASSAGE_TOKENS, 1),
                    mask=n_tokens == 0,
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "n_tokens": n_tokens,
                        "log_weight": log_weight,
                    }
                )

        return select_id_and_text(docs).mapInArrow(
            score_texts, "doc_id long, n_tokens long, log_weight double"
        )


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_weight`` and ``kept`` (whether it is in the top ``k``) per row.

    By default ``k`` is the number of documents above the weight threshold that best separates positive
    from negative ``labels``, so the sample acts as a filter. The target model is fitted on at most
    ``max_examples`` labelled documents; all other steps use every row and the full text.

    A null or blank text has a null weight and is never kept. Null labels are ignored, and without
    positive labels no other document is rejected. Rows with a null id are dropped, and rows with the
    same id and text are kept or rejected together. Other columns are ignored.
    """
    # The model overestimates the weights of its training examples, so tune the threshold on a holdout set.
    is_held_out = lit(k is None) & (
        hash_uniform("doc_id", seed, "held out") * _HOLDOUT_MODULUS < 1
    )
    weights = ImportanceModel.fit(
        docs, labels.where(~is_held_out), max_examples, seed
    ).weigh(docs)
    scored_docs = materialize(weights.withColumns({"corpus": lit(0), "one": lit(1)}))
    if k is None:
        k = _estimate_keep_count(
            scored_docs, labels.where(is_held_out | (col("quality") == 0))
        )
    gumbel_noise = -log(-log(hash_uniform("doc_id", seed, "quality")))
    ranked = scored_docs.withColumn("rank", -(col("log_weight") + gumbel_noise))
    quotas = create_literal_df(
        docs.sparkSession, "corpus int, quota bigint", [{"corpus": 0, "quota": k}]
    )
    return flag_lowest_ranked(ranked, quotas, "corpus", "rank", "one", "kept").select(
        *weights.columns, "kept"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`resample_by_importance` keeps."""
    return only(docs, resample_by_importance(docs, labels, seed=seed).where("kept"))


def _estimate_keep_count(scored_docs: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that minimises classification error on ``labels``."""
    label_weight = expr(
        f"CASE quality WHEN 1 THEN {_HOLDOUT_MODULUS} WHEN 0 THEN -1 END"
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_weight).alias("vote"))
    # The asinh scale is nearly logarithmic, so any range of log weights gives at most a few hundred bins.
    weight_bin = floor(asinh("log_weight") * _STEPS_PER_UNIT).alias("step")
    histogram = sorted(
        scored_docs.where(col("log_weight").isNotNull())
        .join(doc_labels, "doc_id", "left")
        .groupBy(weight_bin)
        .agg(count("*").alias("size"), zeroifnull(F.sum("vote")).alias("net_good"))
        .collect()
    )
    # Never reject a text that is at least as likely under the target model as under the corpus model.
    candidate_bins = [row for row in histogram if row.step < 0 and row.net_good]
    n_rejected_bins = np.argmin(
        np.cumsum([0, *(row.net_good for row in candidate_bins)])
    )
    bin_log_weights = np.sinh(
        np.array([-np.inf, *(row.step for row in candidate_bins), 0]) / _STEPS_PER_UNIT
    )
    cutoff_bin = (
        np.arcsinh(bin_log_weights[n_rejected_bins : n_rejected_bins + 2].mean())
        * _STEPS_PER_UNIT
    )
    return sum(row.size for row in histogram if row.step > cutoff_bin)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus_counts, target_counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for block in blocks(batches):
        text_idx, *ngram_buckets = _hash_ngrams_to_buckets(block["text"])
        in_target = (
            block["is_target"].is_valid().to_numpy(zero_copy_only=False)[text_idx]
        )
        for buckets in ngram_buckets:
            np.add.at(corpus_counts, buckets, 1)
            np.add.at(target_counts, buckets[in_target], 1)
    seen_buckets = np.flatnonzero(corpus_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "corpus": corpus_counts[seen_buckets],
            "target": target_counts[seen_buckets],
        }
    )


def _hash_ngrams_to_buckets(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text index, its unigram bucket and the bucket of the bigram ending at it.

    Tokens are runs of alphanumeric characters or of punctuation. A token equal to the previous one is
    replaced with a sentinel, so repetition maps to the same feature whichever word is repeated.
    """
    byte_texts = ByteTexts.of(texts, suffix=b" ")
    data = byte_texts.data
    is_alnum = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    run_starts = np.flatnonzero(mark_run_starts(is_alnum, is_space(data)))
    token_runs = np.flatnonzero(~is_space(data[run_starts]))
    token_starts = run_starts[token_runs]
    text_idx = lengths_to_segment_ids(
        np.diff(np.searchsorted(token_starts, byte_texts.bounds))
    )
    token_hashes = hash_spans(data, token_starts, run_starts[token_runs + 1])

    token_hashes[~mark_run_starts(text_idx, token_hashes)] = GOLDEN_RATIO_64
    bigram_hashes = mix64(
        np.roll(token_hashes, 1) * ~mark_run_starts(text_idx) * GOLDEN_RATIO_64
        + token_hashes
    )
    return text_idx, *(
        (hashes >> (64 - BUCKET_BITS)).view(np.int64)
        for hashes in (token_hashes, bigram_hashes)
    )
