"""Union, fingerprint and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash of all rows in ``dfs``, independent of row order and partitioning."""
    hash_dfs = [df.selectExpr("xxhash64(*, to_json(struct(*))) AS hash") for df in dfs]
    totals = (
        union_all(hash_dfs)
        .selectExpr("count(*)", "sum(CAST(hash AS decimal(28)))")
        .first()
        if dfs
        else ()
    )
    return sha256(repr(tuple(totals)).encode()).hexdigest()[:16]


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    version: str,
    *extra_aggs: Column,
    apart: Collection[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``version`` for each key, plus any ``extra_aggs`` over that key.

    ``version`` must be non-null, and a key's rows with the same version must be duplicates. This uses an
    aggregation rather than a window, so each task shuffles one row per key however many versions a hot key has.

    Aggregating a row as one struct is fastest, but prevents column pruning. Columns that are often
    selected on their own can be listed in ``apart``; a query of only those skips the struct entirely.
    """
    struct_cols = [
        name for name in rows.columns if name not in keys and name not in apart
    ]
    latest_df = rows.groupBy(*keys).agg(
        expr(f"max_by(struct({', '.join(struct_cols)}), {version}) AS _packed"),
        *(expr(f"max_by({name}, {version}) AS {name}") for name in apart),
        *extra_aggs,
    )
    output_cols = [
        f"_packed.{name}" if name in struct_cols else name for name in rows.columns
    ]
    return latest_df.selectExpr(
        *output_cols, *latest_df.columns[len(keys) + 1 + len(apart) :]
    )
