"""Predefined corpus jobs. Each applies one operator to a full table in the directory ``sf_dir``.

When an operator returns texts, the job outputs their SHA-256 digests, so that runs can be compared
without storing a second copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from wardmart.llm.exact_dedup import find_exact_duplicates_in_files
from wardmart.llm.frames import read_table
from wardmart.llm.jaccard_join import find_near_duplicate_clusters
from wardmart.llm.mixing import plan_mix
from wardmart.llm.piece_sampling import encode_pieces
from wardmart.llm.quality import resample_by_importance
from wardmart.llm.substring_dedup import remove_repeated_passages
from wardmart.llm.suffix_dedup import remove_repeated_bytes
from wardmart.llm.top_k import quantize, top_inner_products
from wardmart.llm.vocabulary import Vocabulary

# Cycle the weights 3, 1, 2 over the sorted sources, with a total budget of 1.5 times the corpus size.
STANDARD_MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_copies": 2}


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's importance weight against those labelled good, and flag whether it is kept."""
    return resample_by_importance(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word passages that occurred earlier, and summarise each document's remaining text."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_words=20
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once, and summarise each document's remaining text."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicate_clusters(
        read_table(spark, sf_dir, "documents"), threshold=0.75, shingle_words=5
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document."""
    return plan_mix(read_table(spark, sf_dir, "documents"), **STANDARD_MIX)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group and the member to keep, using a streaming query."""
    return find_exact_duplicates_in_files(
        spark, f"{sf_dir}/documents.parquet"
    ).withColumnRenamed("digest", "text_sha256")


def sampled_pieces(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample one SentencePiece segmentation per document and verify it with a round-trip decode."""
    return encode_pieces(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(model_path)
    )
