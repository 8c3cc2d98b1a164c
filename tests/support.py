"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardmart.operators.hot_keys import HOT_KEY_THRESHOLD_SETTING
from wardmart.plans.sql import get_job_query, with_shared_ctes
from wardmart.sources.schemas import SOURCE_COLUMNS, get_source_schema

Rows = list[dict[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(22,2)": pa.decimal128(22, 2),
}


def parse_timestamp(value: str) -> datetime:
    return datetime.fromisoformat(value)


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans small inputs like large ones: split hot keys, no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_arrow_table(column_types: Mapping[str, str], rows: Rows) -> pa.Table:
    """Create an Arrow table from ``rows`` with the given column types. Missing fields are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame of tuples under a schema such as ``"id bigint, name string"``."""
    column_types = dict(column.split() for column in schema.split(", "))
    table = create_arrow_table(
        column_types, [dict(zip(column_types, row)) for row in rows]
    )
    return spark.createDataFrame(table, schema)


def create_source_dfs(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Create a DataFrame for every source table, empty unless rows are provided."""
    return {
        name: spark.createDataFrame(
            create_arrow_table(column_types, tables.get(name, [])),
            get_source_schema(name),
        )
        for name, column_types in SOURCE_COLUMNS.items()
    }


def append_source_file(source_dir: Path, table: str, rows: Rows) -> None:
    """Add a Parquet file to a source table in the extract directory."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SOURCE_COLUMNS[table], rows),
        table_dir / f"{uuid4().hex}.parquet",
    )


def write_extract(source_dir: Path, tables: Mapping[str, Rows], files: int = 1) -> str:
    """Write every source table as Parquet, empty unless rows are provided."""
    for table in SOURCE_COLUMNS:
        for file_index in range(files):
            append_source_file(
                source_dir, table, tables.get(table, [])[file_index::files]
            )
    return str(source_dir)


def collect_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as tuples, preserving row order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_multiset(
    rows: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Collect rows into a multiset that ignores order but counts duplicates."""
    return Counter(
        collect_tuples(rows, *columns)
        if isinstance(rows, (DataFrame, pa.Table))
        else rows
    )


def run_duckdb_query(query: str, source_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB against the extract in ``source_dir``, with the shared CTEs available."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            path = Path(source_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(with_shared_ctes(query)).to_arrow_table()


def get_expected_result(job: str, source_dir: str | Path) -> pa.Table:
    return run_duckdb_query(get_job_query(job), source_dir)


def assert_matches_sql(
    result: DataFrame | pa.Table, job: str, source_dir: str | Path
) -> None:
    """Assert that ``result`` matches the job's reference SQL on the columns it selects, ignoring row order."""
    expected = get_expected_result(job, source_dir)
    assert collect_multiset(result, *expected.column_names) == collect_multiset(
        expected
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute ``rows`` and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
