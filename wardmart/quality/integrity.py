"""Statistics and integrity checks for the warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.declarations import Table
from wardmart.model.star import StarSchema
from wardmart.model.tables import BRIDGES, DIM_PATIENT, DIMENSIONS, TABLES
from wardmart.operators.sets import union_all
from wardmart.quality import checks
from wardmart.quality.checks import ForeignKey, UniqueKey
from wardmart.session import run_concurrently, estimate_task_count
from wardmart.sources.scratch import ScratchDir

# The display label column of each dimension.
_LABEL_COLUMNS = {
    "dim_date": "day_name",
    "dim_patient": "full_name",
    "dim_specialty": "specialty_name",
    "dim_department": "department_name",
    "dim_provider": "full_name",
    "dim_encounter_type": "encounter_type",
    "dim_diagnosis": "icd10_description",
    "dim_procedure": "cpt_description",
}


class IntegrityError(RuntimeError):
    """Raised when written tables violate a declared key constraint."""


def count_table_rows(star: StarSchema) -> DataFrame:
    """Count the rows in each of the twelve tables, including unknown members, sorted by table name."""
    counts_df = union_all(
        star.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in TABLES
    )
    return counts_df.orderBy("table_name")


def count_unknown_members(star: StarSchema) -> DataFrame:
    """Count the unknown members (exactly one is expected) and regular members of each dimension."""
    members_df = union_all(
        star.read(dimension).selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.key} = {UNKNOWN_KEY} AS is_unknown",
            f"{_LABEL_COLUMNS[dimension.name]} AS label",
        )
        for dimension in DIMENSIONS
    )
    placeholders_df = star.spark.range(1, numPartitions=1).select(
        explode(lit(list(_LABEL_COLUMNS))).alias("table_name")
    )
    return (
        members_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr("count_if(is_unknown) AS unknown_count"),
            expr("count_if(NOT is_unknown) AS member_count"),
            expr(
                "array_min(collect_set(label) FILTER (WHERE is_unknown)) AS unknown_label"
            ),
        )
    )


def check_unique_keys(
    star: StarSchema, tables: Collection[Table] = TABLES
) -> DataFrame:
    """Count duplicates of the surrogate key and every other unique key of ``tables``."""
    return _count_duplicates(star, tables, _get_unique_keys(tables), {})


def _get_unique_keys(tables: Collection[Table]) -> list[UniqueKey]:
    return [
        UniqueKey(f"{table.name}({', '.join(columns)})", table.name, columns)
        for table in tables
        for columns in ((table.key,), *table.unique)
    ]


def _count_duplicates(
    star: StarSchema,
    tables: Collection[Table],
    keys: list[UniqueKey],
    extra_dfs: checks.Tables,
) -> DataFrame:
    table_dfs = {table.name: star.read(table) for table in tables}
    row_count = union_all(df.select() for df in table_dfs.values()).count()
    return checks.duplicate_counts(
        {**table_dfs, **extra_dfs}, keys, estimate_task_count(star.spark, row_count)
    )


def check_foreign_keys(
    star: StarSchema, tables: Collection[Table] = TABLES
) -> DataFrame:
    """Count null and orphaned foreign keys in the stored ``tables``. Archived facts are valid parents."""
    return checks.orphan_counts(*_get_foreign_key_inputs(star, tables))


def _get_foreign_key_inputs(
    star: StarSchema, tables: Collection[Table]
) -> tuple[checks.Tables, checks.Tables, list[ForeignKey]]:
    """Return the DataFrames of ``tables``, their parents' keys, and the foreign keys between them."""
    keys = [
        ForeignKey(table.name, field.name, field.parent)
        for table in tables
        for field in table.fields
        if field.parent
    ]
    parent_names = {key.parent for key in keys}
    parent_keys = {
        table.name: star.whole().read(table, table.key)
        for table in TABLES
        if table.name in parent_names
    }
    return {table.name: star.read(table) for table in tables}, parent_keys, keys


def check_column_rules(
    star: StarSchema, tables: Collection[Table] = TABLES
) -> DataFrame:
    """Count missing required values, over-length strings and undocumented codes in ``tables``."""
    table_dfs = {table.name: star.read(table) for table in tables}
    return checks.count_rule_violations(
        table_dfs, {table.name: table.fields for table in tables}
    )


def shared_record_numbers(star: StarSchema) -> DataFrame:
    """Find medical record numbers shared by multiple patients. The load keeps them all for staff to fix."""
    return (
        star.read(DIM_PATIENT, "mrn", "patient_id")
        .where(col("mrn") != DIM_PATIENT.unknown["mrn"])
        .groupBy("mrn")
        .agg(
            count("*").alias("patient_count"),
            F.min("patient_id").alias("first_patient_id"),
            F.max("patient_id").alias("last_patient_id"),
        )
        .where("patient_count > 1")
    )


def verify_unknown_members(star: StarSchema) -> None:
    """Raise :class:`IntegrityError` unless each dimension has exactly one unknown member."""
    _raise_on_failures(count_unknown_members(star).where("unknown_count != 1"))


def verify_foreign_keys(star: StarSchema, tables: Collection[Table] = TABLES) -> None:
    """Raise :class:`IntegrityError` if a foreign key in ``tables`` has no matching parent row."""
    with ScratchDir(star.spark) as scratch:
        if checks.has_orphans(*_get_foreign_key_inputs(star, tables), scratch):
            _raise_on_failures(
                check_foreign_keys(star, tables).where("orphan_rows > 0")
            )


def verify_unique_keys(star: StarSchema, tables: Collection[Table] = TABLES) -> None:
    """Raise :class:`IntegrityError` if any of ``tables`` violates a unique key.

    Bridge rows can only be duplicates if their encounter repeats a sequence number, so only those
    candidates are compared on the full composite key.
    """
    keys, bridges = _get_unique_keys(tables), {
        bridge.name: bridge for bridge in BRIDGES
    }
    with ScratchDir(star.spark) as scratch:
        candidate_dfs = {}
        for key in keys:
            if key.table in bridges and len(key.columns) > 1:
                group_col, *_, sequence_col = key.columns
                candidate_dfs[key.name] = checks.find_duplicate_candidates(
                    star.read(bridges[key.table]), group_col, sequence_col, scratch
                )
        keys = [
            replace(key, table=key.name) if key.name in candidate_dfs else key
            for key in keys
        ]
        if (
            _count_duplicates(star, tables, keys, candidate_dfs)
            .where("duplicate_keys > 0")
            .collect()
        ):
            _raise_on_failures(
                check_unique_keys(star, tables).where("duplicate_keys > 0")
            )


def verify_tables(star: StarSchema) -> None:
    """Verify unique keys, foreign keys and unknown members concurrently."""
    verifications = (verify_unique_keys, verify_foreign_keys, verify_unknown_members)
    run_concurrently(star.spark, [partial(verify, star) for verify in verifications])


def _raise_on_failures(failed_checks_df: DataFrame) -> None:
    failures = [row.asDict() for row in failed_checks_df.collect()]
    if failures:
        raise IntegrityError(f"failed checks: {failures}")
