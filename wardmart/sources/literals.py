"""Build small DataFrames from literal rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL ``schema``. Omitted columns are null.

    The rows are embedded in the query plan as a literal. ``createDataFrame`` would route them through
    Python workers and keep the optimizer from seeing that the result is small or empty.
    """
    rows = list(rows)
    rows_array = from_json(
        lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    df = spark.range(1, numPartitions=1).select(inline(rows_array))
    return df if rows else df.where("false")
