"""Warehouse operations jobs: nightly runs, late-arriving data, archiving, publishing and compaction."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from wardmart.functions.decimals import total
from wardmart.model import tables
from wardmart.model.declarations import Dimension, Table
from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import union_all
from wardmart.plans.common import (
    FULL_EXTRACT_DAY,
    UPSERT_COLUMNS,
    make_fact_step,
    run_initial_batch,
    load_warehouse,
    open_warehouse,
    replay_encounter_changes,
    split_source_by_day,
    with_child_count,
    cast_visit_number_to_int,
    with_procedure_link_count,
)
from wardmart.reports.clinical import DIAGNOSIS_PROCEDURE_PAIRS
from wardmart.sources.extracts import (
    Extract,
    delivered_on,
    get_extract_dates,
    override_tables,
)
from wardmart.sources.schemas import (
    DAILY_FEEDS,
    FULL_EXTRACT_TABLES,
    LATE_DETAIL_TABLES,
    SOURCE_COLUMNS,
)
from wardmart.sources.scratch import new_scratch_path, stage
from wardmart.warehouse import loads, locators
from wardmart.warehouse.archive import archive_months
from wardmart.warehouse.compaction import compact
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.publishing import publish_views
from wardmart.warehouse.store import STORES, Warehouse

YEARLY_CONTROL_TOTALS_SQL = """
    WITH months AS (
        SELECT month_key, 'facts' AS kind, count(*) AS size FROM {0}.fact_encounters GROUP BY 1
        UNION ALL SELECT month_key, 'diagnoses', count(*) FROM {0}.bridge_encounter_diagnoses GROUP BY 1
        UNION ALL SELECT month_key, 'procedures', count(*) FROM {0}.bridge_encounter_procedures GROUP BY 1
        UNION ALL SELECT month_key, 'summary', sum(encounter_count)
                  FROM {0}.fact_encounters_monthly_summary GROUP BY 1
    ), stored AS (
        SELECT * FROM (SELECT IF(month_key < 0, 1900, int(month_key DIV 100)) AS year, kind, size FROM months)
        PIVOT (sum(size) FOR kind IN ('facts', 'diagnoses', 'procedures', 'summary'))
    ), shown AS (
        SELECT year, count(*) AS view_encounters FROM {0}.vw_encounter_summary GROUP BY year
    ), money AS (
        SELECT year, sum(total_allowed) AS allowed FROM {0}.vw_financial_summary GROUP BY year
    )
    SELECT year, facts AS fact_rows, zeroifnull(diagnoses) AS diagnosis_links,
           zeroifnull(procedures) AS procedure_links, zeroifnull(summary) AS summary_encounters,
           view_encounters, CAST(allowed AS DECIMAL(22, 2)) AS total_allowed
    FROM stored LEFT JOIN shown USING (year) LEFT JOIN money USING (year)
"""
"""Yearly control totals for four tables and two views in a published namespace."""


def nightly_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_extract_day: date = FULL_EXTRACT_DAY,
) -> DataFrame:
    """Load the full extract, run each nightly load with all feeds, and return totals by month and department."""
    full_extract, daily_extracts = split_source_by_day(
        Extract(spark, source_dir).validated(*SOURCE_COLUMNS), full_extract_day
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    snapshot = loads.full_load(
        warehouse, full_extract, clock=loads.get_nightly_load_time(full_extract_day)
    )
    for day in get_extract_dates(*(daily_extracts[table] for table in DAILY_FEEDS)) or [
        full_extract_day
    ]:
        snapshot = loads.nightly_run(warehouse, daily_extracts, day)

    child_tables = {
        "diagnosis_links": tables.DIAGNOSIS_BRIDGE,
        "procedure_links": tables.PROCEDURE_BRIDGE,
        "pair_rows": DIAGNOSIS_PROCEDURE_PAIRS,
    }
    facts = snapshot.facts()
    group_keys = ["month_key", "department_key"]
    for count_column, table in child_tables.items():
        facts = with_child_count(facts, snapshot.read(table), count_column)
    totals = facts.groupBy(group_keys).agg(
        count("*").alias("fact_rows"),
        total("allowed_amount").alias("total_allowed"),
        *(F.sum(count_column).alias(count_column) for count_column in child_tables),
    )
    summary = (
        snapshot.read(tables.MONTHLY_SUMMARY)
        .groupBy(group_keys)
        .agg(total("total_allowed_amount").alias("summed"))
    )
    dept_columns = ("department_id", "department_name")
    return snapshot.describe(
        totals.join(summary, group_keys, "left"), tables.DIM_DEPARTMENT, *dept_columns
    ).selectExpr(
        "month_key",
        *dept_columns,
        "fact_rows",
        "total_allowed",
        *child_tables,
        "coalesce(summed, 0.00) AS summary_allowed",
    )


def post_late_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load late-arriving and corrected diagnoses, procedure lines and bills, and return each fact's measures."""
    source = Extract(spark, source_dir)
    warehouse = open_warehouse(spark)
    measures = ("diagnosis_count", "procedure_count", "claim_amount", "allowed_amount")
    run_initial_batch(warehouse, make_fact_step(source, [*UPSERT_COLUMNS, *measures]))
    delivery = Delivery({name: source[name] for name in LATE_DETAIL_TABLES}, source)
    return loads.load_delivery(warehouse, delivery, "late-details").facts(
        "encounter_id", *measures
    )


def rekey_late_codes(
    spark: SparkSession, source_dir: str, released_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Load with codes added before ``released_from``, load the rest as a late release, and return both bridges."""
    source = Extract(spark, source_dir).validated(*FULL_EXTRACT_TABLES)
    warehouse = open_warehouse(spark)
    code_tables = ("diagnosis_codes", "procedure_codes")
    is_initial = f"(added_date < DATE '{released_from}') IS TRUE"
    initial_source = override_tables(
        source, **{name: source[name].where(is_initial) for name in code_tables}
    )
    initial_snapshot = loads.full_load(
        warehouse, initial_source, clock=loads.get_nightly_load_time(FULL_EXTRACT_DAY)
    )
    late_codes = {name: source[name].where(f"NOT {is_initial}") for name in code_tables}
    snapshot = loads.load_delivery(
        warehouse, Delivery(late_codes, source), "code-release"
    )

    def read_links(
        code_set: str, bridge: Table, dimension: Dimension, line_id_expr: str
    ) -> DataFrame:
        return snapshot.identify(snapshot.read(bridge), dimension).selectExpr(
            f"'{code_set}' AS code_set",
            "encounter_key",
            f"{dimension.member_id} AS code_id",
            f"{code_set}_sequence AS link_sequence",
            f"bigint({line_id_expr}) AS line_id",
            f"{dimension.key} > {initial_snapshot.last_key(dimension)} AS was_repaired",
        )

    links = read_links(
        "diagnosis", tables.DIAGNOSIS_BRIDGE, tables.DIM_DIAGNOSIS, "NULL"
    ).union(
        read_links(
            "procedure", tables.PROCEDURE_BRIDGE, tables.DIM_PROCEDURE, "line_id"
        )
    )
    facts = snapshot.describe(
        snapshot.facts(),
        tables.DIM_DIAGNOSIS,
        "diagnosis_id",
        by="primary_diagnosis_key",
    )
    return join_lookup(links, facts, "encounter_key").selectExpr(
        *(name.replace("encounter_key", "encounter_id") for name in links.columns),
        "IF(code_set = 'diagnosis', diagnosis_count, procedure_count) AS fact_count",
        "diagnosis_id AS primary_diagnosis_id",
    )


def load_after_archive(
    spark: SparkSession, source_dir: str, before: int = 202301
) -> DataFrame:
    """Archive months earlier than ``before``, apply the encounter changes, and return the facts in both stores."""
    warehouse = load_warehouse(spark, source_dir)
    archive_months(warehouse, new_scratch_path(spark, "archive"), before)
    snapshot = replay_encounter_changes(warehouse, Extract(spark, source_dir))

    def read_store_facts(store: str) -> DataFrame:
        store_snapshot = snapshot.in_stores(store)
        return with_procedure_link_count(
            cast_visit_number_to_int(store_snapshot.facts()), store_snapshot
        ).selectExpr(
            "encounter_id",
            f"'{store}' AS store",
            "month_key",
            "encounter_date",
            "allowed_amount",
            "procedure_links",
            "encounter_sequence_number",
            "is_readmission_30day",
        )

    return union_all(map(read_store_facts, STORES))


def publish_warehouse(
    spark: SparkSession, source_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish views to a namespace, apply the encounter changes, and query control totals from a new session."""
    warehouse = load_warehouse(spark, source_dir)
    namespace = namespace or f"wardmart_{uuid4().hex}"
    publish_views(warehouse, namespace)
    replay_encounter_changes(warehouse, Extract(spark, source_dir))
    return spark.newSession().sql(YEARLY_CONTROL_TOTALS_SQL.format(namespace))


def lookup_patient_history(
    spark: SparkSession, source_dir: str, day: date = date(2027, 1, 6)
) -> DataFrame:
    """Apply all encounter changes, then look up the facts for the patients and encounters delivered on ``day``."""
    source = Extract(spark, source_dir)
    warehouse = load_warehouse(spark, source_dir)
    warehouse.run_batch("locators", locators.build_locators)
    snapshot = replay_encounter_changes(warehouse, source)
    lookups = {
        "patient": (
            locators.BY_PATIENT,
            delivered_on(source["patients"], day).select("patient_id"),
        ),
        "encounter": (
            locators.BY_ENCOUNTER,
            delivered_on(source["encounter_changes"], day).select("encounter_id"),
        ),
    }
    return union_all(
        cast_visit_number_to_int(
            locators.find_facts(snapshot, *lookup_args)
        ).selectExpr(
            f"'{name}' AS lookup",
            "encounter_id",
            "source_patient_id",
            "encounter_date",
            "discharge_date",
            "encounter_sequence_number",
            "days_since_last_encounter",
            "allowed_amount",
        )
        for name, lookup_args in lookups.items()
    )


def compact_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all encounter changes, compact, and return every row in the fact table's remaining files."""
    warehouse = load_warehouse(spark, source_dir)
    snapshot = replay_encounter_changes(warehouse, Extract(spark, source_dir))
    keys_before = stage(snapshot.facts("encounter_id", "encounter_key AS key_before"))
    compact(warehouse)
    facts, procedure_links = (
        _read_all_files(warehouse, table)
        for table in (tables.FACT, tables.PROCEDURE_BRIDGE)
    )
    return (
        with_child_count(facts, procedure_links, "procedure_links")
        .join(keys_before, "encounter_id", "left")
        .selectExpr(
            "encounter_id",
            "int(regexp_extract(file_name, 'month_key=(-?[0-9]+)')) AS month_key",
            "encounter_date",
            "discharge_date",
            "allowed_amount",
            "procedure_links",
            "key_before",
            "encounter_key AS key_after",
            "file_name",
        )
    )


def _read_all_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all Parquet files in a table's directory, bypassing the journal, and add a ``file_name`` column."""
    reader = warehouse.spark.read.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    df = reader.parquet(warehouse.folder.locate(table.name))
    return df.withColumn("file_name", substring_index("_metadata.file_path", "/", -3))
