"""Count co-occurrences of codes from two code lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, explode

from wardmart.operators.joins import join_lookup


@dataclass(frozen=True)
class CodeList:
    """A code list with one row per integer ``key``. Keys with equal ``texts`` are treated as the same code."""

    rows: DataFrame
    key: str
    texts: Sequence[str]

    def labels(self) -> DataFrame:
        """Return one row per code, with its text columns and its canonical (smallest) key."""
        return self.rows.groupBy(*self.texts).agg(F.min(self.key).alias(self.key))

    def unify(self, links_df: DataFrame) -> DataFrame:
        """Replace the keys in ``links_df`` with canonical keys, dropping rows whose key is not in the list."""
        canonical_key = (
            F.min(self.key).over(Window.partitionBy(*self.texts)).alias("_standing")
        )
        joined_df = join_lookup(
            links_df, self.rows.select(self.key, canonical_key), self.key, "inner"
        )
        return joined_df.drop(self.key).withColumnRenamed("_standing", self.key)


def build_distinct_pairs(
    left_links_df: DataFrame,
    right_links_df: DataFrame,
    group_col: str,
    left: CodeList,
    right: CodeList,
) -> DataFrame:
    """Return one row per ``group_col`` value and distinct pair of codes linked to it.

    Each side is first aggregated to one set of codes per group, bounded by the size of its code list
    regardless of the number of links. The join reuses that partitioning, so each side is shuffled once.
    """

    def collect_code_sets(links_df: DataFrame, codes: CodeList) -> DataFrame:
        canonical_df = codes.unify(links_df.select(group_col, codes.key))
        return canonical_df.groupBy(group_col).agg(
            collect_set(codes.key).alias(codes.key)
        )

    joined_df = collect_code_sets(left_links_df, left).join(
        collect_code_sets(right_links_df, right), group_col
    )
    return joined_df.withColumn(left.key, explode(left.key)).withColumn(
        right.key, explode(right.key)
    )


def get_top_pairs(
    pairs_df: DataFrame, left: CodeList, right: CodeList, count_col: str, k: int
) -> DataFrame:
    """Return the ``k`` most frequent pairs with their text columns, ordered by descending count, then by text."""
    counts_df = pairs_df.groupBy(left.key, right.key).agg(count("*").alias(count_col))
    text_cols = [*left.texts, *right.texts]
    return (
        counts_df.join(left.labels(), left.key)
        .join(right.labels(), right.key)
        .select(*text_cols, count_col)
        .orderBy(desc(count_col), *text_cols)
        .limit(k)
    )
