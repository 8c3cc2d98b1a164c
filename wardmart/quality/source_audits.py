"""Data quality audits of a source extract, to be reviewed before it is loaded."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from wardmart.model import codes
from wardmart.model.declarations import Field
from wardmart.operators.sets import get_latest_by_key, union_all
from wardmart.quality import checks
from wardmart.quality.checks import PORTION, ForeignKey, UniqueKey
from wardmart.session import run_concurrently, estimate_task_count
from wardmart.sources.extracts import Source, override_tables
from wardmart.sources.schemas import CORE_TABLES, ROW_ID_COLUMNS, SOURCE_COLUMNS

FOREIGN_KEYS = (
    ForeignKey("providers", "specialty_id", "specialties"),
    ForeignKey("providers", "department_id", "departments"),
    ForeignKey("encounters", "patient_id", "patients"),
    ForeignKey("encounters", "provider_id", "providers"),
    ForeignKey("encounters", "department_id", "departments"),
    ForeignKey("encounter_diagnoses", "encounter_id", "encounters"),
    ForeignKey("encounter_diagnoses", "diagnosis_id", "diagnosis_codes"),
    ForeignKey("encounter_procedures", "encounter_id", "encounters"),
    ForeignKey("encounter_procedures", "procedure_id", "procedure_codes"),
    ForeignKey("encounter_procedures", "performing_provider_id", "providers"),
    ForeignKey("billing", "encounter_id", "encounters"),
)

UNIQUE_KEYS = (
    UniqueKey("patient_id", "patients", ("patient_id",)),
    UniqueKey("patient_mrn", "current_patients", ("mrn",)),
    UniqueKey("provider_id", "providers", ("provider_id",)),
    UniqueKey("encounter_id", "encounters", ("encounter_id",)),
    UniqueKey(
        "diagnosis_link",
        "encounter_diagnoses",
        ("encounter_id", "diagnosis_id", "diagnosis_sequence"),
    ),
    UniqueKey("procedure_line", "encounter_procedures", ("line_id",)),
    UniqueKey("billing_id", "billing", ("billing_id",)),
    UniqueKey("bill_per_encounter", "distinct_bills", ("encounter_id",)),
)

# Constraints on the source columns that the warehouse stores.
COLUMN_RULES = {
    "patients": (
        Field("mrn", "varchar(20)", required=True),
        Field("first_name", "varchar(100)", required=True),
        Field("last_name", "varchar(100)", required=True),
        Field("date_of_birth", "date", required=True),
        Field("gender", "string", required=True, codes=tuple(codes.GENDERS)),
    ),
    "providers": (
        Field("credential", "varchar(20)", required=True, codes=codes.CREDENTIALS),
        Field("npi", "varchar(10)"),
    ),
    "encounters": (
        Field("encounter_date", "timestamp_ntz", required=True),
        Field(
            "encounter_type",
            "varchar(50)",
            required=True,
            codes=(*codes.ENCOUNTER_TYPE_KEYS,),
        ),
    ),
    "encounter_diagnoses": (
        Field("diagnosis_sequence", "int", required=True),
        Field("present_on_admission", "string", codes=codes.ADMISSION_INDICATORS),
    ),
    "encounter_procedures": (
        Field("procedure_date", "date", required=True),
        Field("procedure_modifier", "varchar(10)"),
    ),
    "billing": (
        Field("claim_amount", "decimal(12,2)", required=True),
        Field("allowed_amount", "decimal(12,2)", required=True),
        Field("claim_status", "varchar(50)", codes=codes.CLAIM_STATUSES),
    ),
}


def deduplicate_source_table(source: Source, table: str) -> DataFrame:
    """Deduplicate a source table on its row id if it has one, otherwise on all columns."""
    df = source[table]
    return (
        df.dropDuplicates([ROW_ID_COLUMNS[table]])
        if table in ROW_ID_COLUMNS
        else df.distinct()
    )


def profile_source_tables(
    source: Source, tables: Iterable[str] = CORE_TABLES
) -> DataFrame:
    """Count the columns, total rows, distinct rows and null values of each table."""

    def profile_table(table: str) -> DataFrame:
        columns = list(SOURCE_COLUMNS[table])
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
        return (
            source[table]
            .groupBy(*([ROW_ID_COLUMNS[table]] if table in ROW_ID_COLUMNS else columns))
            .agg(expr("count(*) AS copies"), expr(f"sum({null_count_sql}) AS nulls"))
            .selectExpr(
                f"'{table}' AS table_name",
                f"{len(columns)} AS column_count",
                "coalesce(sum(copies), 0) AS row_count",
                "count(*) AS distinct_rows",
                "coalesce(sum(nulls), 0) AS null_cells",
            )
        )

    return union_all(profile_table(table) for table in tables)


def orphans(source: Source) -> DataFrame:
    """Count null and orphaned ids for each source foreign key, after deduplicating the child rows.

    Ids compress so well that a partition of the usual byte size holds millions of them. Both
    aggregations are therefore partitioned by row count, which bounds the memory used per task.
    """
    tables = {
        name: source[name] for key in FOREIGN_KEYS for name in (key.table, key.parent)
    }
    spark = tables["encounters"].sparkSession
    row_counts = dict(
        zip(tables, run_concurrently(spark, [df.count for df in tables.values()]))
    )

    def repartition_and_deduplicate(table: str) -> DataFrame:
        df = tables[table]
        num_partitions = estimate_task_count(spark, row_counts[table])
        dedup_cols = [ROW_ID_COLUMNS[table]] if table in ROW_ID_COLUMNS else df.columns
        partitioned_df = df.withColumn(
            PORTION, pmod(F.hash(*dedup_cols), num_partitions)
        ).repartitionById(num_partitions, PORTION)
        return partitioned_df.dropDuplicates([PORTION, *dedup_cols])

    child_tables = {
        table: repartition_and_deduplicate(table)
        for table in {key.table for key in FOREIGN_KEYS}
    }
    parent_tables = {key.parent: tables[key.parent] for key in FOREIGN_KEYS}
    parent_keys = {
        name: df.select(next(iter(SOURCE_COLUMNS[name])))
        for name, df in parent_tables.items()
    }
    return checks.orphan_counts(
        child_tables,
        parent_keys,
        FOREIGN_KEYS,
        estimate_task_count(spark, sum(row_counts.values())),
    )


def duplicates(source: Source) -> DataFrame:
    """Count duplicates in the source for each key that the warehouse requires to be unique."""
    patient_mrns_df = source["patients"].select("patient_id", "change_id", "mrn")
    tables = override_tables(
        source,
        current_patients=get_latest_by_key(
            patient_mrns_df, ["patient_id"], "change_id"
        ),
        distinct_bills=deduplicate_source_table(source, "billing"),
    )
    return checks.duplicate_counts(tables, UNIQUE_KEYS)


def broken_rules(source: Source) -> DataFrame:
    """Count missing required values, over-length strings and undocumented codes in the source rows."""
    return checks.count_rule_violations(source, COLUMN_RULES)
