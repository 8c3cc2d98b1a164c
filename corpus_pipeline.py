"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

``FOLDER`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output
of the previous stage, and all but the last leave every column unchanged. The first stage drops rows
with a null id and texts without words. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from wardmart.llm.exact_dedup import drop_exact_duplicates
from wardmart.llm.frames import ScratchSpace, materialize, read_table
from wardmart.llm.jaccard_join import drop_near_duplicates
from wardmart.llm.mixing import mix_sources
from wardmart.llm.piece_sampling import encode_pieces
from wardmart.llm.quality import drop_low_quality
from wardmart.llm.queries import STANDARD_MIX
from wardmart.llm.vocabulary import Vocabulary
from wardmart.session import session_builder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and blank texts are always dropped."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. A text without words is a singleton cluster."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Null counts as its own source."""
    return mix_sources(docs, **STANDARD_MIX)


def tokenizing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled piece ids. Null text yields no ids, and repeated rows get identical ids."""
    return encode_pieces(docs, Vocabulary.load())


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("tokenizing", tokenizing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(session_builder("corpus pipeline").getOrCreate(), folder).write.parquet(output)
