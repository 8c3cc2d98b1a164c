"""Validation that splits source rows into those to load and those to quarantine.

An unmatched patient, provider or code does not reject a row: it maps to the unknown member.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wardmart.model.declarations import Field, Table
from wardmart.operators.id_sets import IdSet
from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import union_all
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Source
from wardmart.sources.schemas import (
    ENCOUNTER_DETAIL_TABLES,
    SOURCE_COLUMNS,
    get_source_schema,
)
from wardmart.sources.scratch import ScratchDir

# Rejection reasons and their SQL conditions, per source table.
REJECTION_RULES = {
    "encounters": {"missing_date": "encounter_date IS NULL"},
    "encounter_changes": {"missing_date": "encounter_date IS NULL AND NOT is_deleted"},
    "encounter_diagnoses": {
        "missing_sequence": "diagnosis_sequence IS NULL",
        "no_fact": "lacks_fact",
    },
    "encounter_procedures": {"no_fact": "lacks_fact"},
    "billing": {
        "no_fact": "lacks_fact",
        "superseded": "billing_id < current_billing_id",
    },
}

# The column that identifies a rejected row within its encounter.
_ROW_ID_COLUMNS = {
    "encounter_changes": "change_id",
    "encounter_diagnoses": "diagnosis_id",
    "encounter_procedures": "line_id",
    "billing": "billing_id",
}

QUARANTINE = Table(
    "etl_quarantine",
    fields=(
        Field("table_name", "string", required=True),
        Field("encounter_id", "bigint"),
        Field("row_id", "bigint"),
        Field("reasons", "string", required=True),
        Field("copies", "bigint", required=True),
        Field("etl_batch_id", "int", required=True),
        *(
            Field(table, f"struct<{get_source_schema(table)}>")
            for table in REJECTION_RULES
        ),
    ),
)
"""One row per distinct rejected row, stored in full in a struct column named after its source table."""


def flag_invalid_rows(
    source: Source, tables: Collection[str], facts: DataFrame, scratch: ScratchDir
) -> dict[str, DataFrame]:
    """Add a ``reasons`` column to each of ``tables``: comma-separated rejection reasons, or null if valid.

    ``facts`` has one row per ``encounter_id`` that is being loaded.
    """
    loaded_ids = IdSet(facts, "encounter_id", scratch)

    def add_rejection_reasons(table: str) -> DataFrame:
        df = source[table]
        if table in ENCOUNTER_DETAIL_TABLES:
            invalid_encounters_df = scratch.stage(
                _find_invalid_encounters(df, loaded_ids)
            )
            invalid_ids = IdSet(invalid_encounters_df, "encounter_id", scratch)
            flagged_df = join_lookup(
                invalid_ids.inside(df), invalid_encounters_df, "encounter_id"
            )
            df = flagged_df.unionByName(
                invalid_ids.outside(df), allowMissingColumns=True
            )
            df = df.withColumn("lacks_fact", expr("lacks_fact OR encounter_id IS NULL"))
        reason_exprs = [
            f"IF({condition}, '{reason}', NULL)"
            for reason, condition in sorted(REJECTION_RULES[table].items())
        ]
        reasons_sql = (
            f"nullif(concat_ws(',', {', '.join(reason_exprs)}), '') AS reasons"
        )
        return df.selectExpr(*SOURCE_COLUMNS[table], reasons_sql)

    return dict(
        zip(
            tables,
            run_concurrently(
                facts.sparkSession, [partial(add_rejection_reasons, t) for t in tables]
            ),
        )
    )


def get_rejected_rows(flagged_dfs: Mapping[str, DataFrame], batch_id: int) -> DataFrame:
    """Return the rows rejected by :func:`flag_invalid_rows`, conformed to the quarantine schema."""

    def build_quarantine_rows(table: str) -> DataFrame:
        rejected_df = flagged_dfs[table].where("reasons IS NOT NULL")
        counts_df = rejected_df.groupBy(*rejected_df.columns).agg(
            count("*").alias("copies")
        )
        return counts_df.selectExpr(
            f"'{table}' AS table_name",
            "encounter_id",
            f"{_ROW_ID_COLUMNS.get(table, 'NULL')} AS row_id",
            "reasons",
            "copies",
            f"{batch_id:d} AS etl_batch_id",
            f"struct({', '.join(SOURCE_COLUMNS[table])}) AS {table}",
        )

    return union_all(
        QUARANTINE.conform(build_quarantine_rows(table)) for table in flagged_dfs
    )


def get_accepted_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the deduplicated valid rows of one table from :func:`flag_invalid_rows`."""
    return flagged_df.where("reasons IS NULL").drop("reasons").distinct()


def _find_invalid_encounters(details_df: DataFrame, loaded_ids: IdSet) -> DataFrame:
    """Find the encounters in ``details_df`` that have no fact row or have multiple bills.

    Only id columns are used, which avoids shuffling the wide detail rows of all other encounters.
    """
    orphans_df = (
        loaded_ids.outside(details_df.select("encounter_id"))
        .distinct()
        .withColumn("lacks_fact", lit(True))
    )
    if "billing_id" not in details_df.columns:
        return orphans_df
    bills_df = details_df.groupBy("encounter_id").agg(
        expr("max(billing_id) AS current_billing_id"),
        expr("min(billing_id) < max(billing_id) AS has_several"),
    )
    return bills_df.where("has_several").join(orphans_df, "encounter_id", "full")
