"""Fact table layout jobs: partitioning and clustering for data skipping, and archiving old months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wardmart.functions.dates import DateRange
from wardmart.functions.decimals import total
from wardmart.model.tables import DIAGNOSIS_BRIDGE, FACT, PROCEDURE_BRIDGE
from wardmart.operators.sets import union_all
from wardmart.plans.common import derive_star, run_initial_batch, open_warehouse
from wardmart.quality.control_totals import compute_control_totals
from wardmart.reports.measures import denormalize_facts
from wardmart.sources.scratch import new_scratch_path
from wardmart.warehouse import layout
from wardmart.warehouse.archive import archive_months
from wardmart.warehouse.store import STORES, Snapshot

_TIMES_AND_AMOUNTS = (
    "encounter_id",
    "date_key",
    "month_key",
    "encounter_date",
    "discharge_date",
    "source_patient_id",
    "claim_amount",
    "allowed_amount",
)


def write_fact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table partitioned by admission month, and return totals per partition."""
    facts_by_month = (
        _store_fact_by_month(spark, source_dir).facts().groupBy("month_key")
    )
    return facts_by_month.agg(
        count("*").alias("row_count"),
        count_distinct("encounter_id").alias("distinct_encounters"),
        F.min("encounter_date").alias("first_admission"),
        F.max("encounter_date").alias("last_admission"),
        total("claim_amount").alias("total_claimed"),
        total("allowed_amount").alias("total_allowed"),
    )


def scan_fact_period(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2024, 2, 29),
    last: date = date(2024, 7, 1),
) -> DataFrame:
    """Write the fact table partitioned by month, and read a date range using partition pruning."""
    snapshot = _store_fact_by_month(spark, source_dir)
    return snapshot.facts(*_TIMES_AND_AMOUNTS, period=DateRange(first, last))


def partition_fact_by_quarter(
    spark: SparkSession, source_dir: str, first_year: int = 2023, last_year: int = 2025
) -> DataFrame:
    """Range-partition the fact table by quarter, with a catch-all partition, and return partition stats."""
    ranges = layout.quarterly_ranges(first_year, last_year)
    facts = derive_star(spark, source_dir).facts(
        "encounter_id",
        "date_key",
        "encounter_date",
        "discharge_date",
        "source_patient_id",
    )
    stored_facts = open_warehouse(spark).publish(
        layout.FACT_BY_RANGE, layout.with_range(facts, ranges)
    )
    return layout.range_stats(stored_facts, ranges)


def cluster_fact_for_lookups(
    spark: SparkSession, source_dir: str, files: int | None = None
) -> DataFrame:
    """Write the fact table clustered by date and specialty, and return each row with its file name."""
    cluster_columns = ["date_key", "specialty_id"]
    columns = ["encounter_id", *cluster_columns, "claim_amount", "allowed_amount"]
    facts = denormalize_facts(derive_star(spark, source_dir), *columns)
    stored_facts = open_warehouse(spark).publish(
        layout.CLUSTERED_FACT, layout.clustered(facts, cluster_columns, files)
    )
    return stored_facts.withColumn("file_name", col("_metadata.file_name"))


def archive_old_months(
    spark: SparkSession, source_dir: str, before: int = 202301
) -> DataFrame:
    """Load fact and bridge tables, archive months earlier than ``before``, and return monthly totals per store."""
    star = derive_star(spark, source_dir)
    warehouse = open_warehouse(spark)
    columns_by_table = {
        FACT: ("encounter_key", *_TIMES_AND_AMOUNTS),
        DIAGNOSIS_BRIDGE: (
            "encounter_key",
            "month_key",
            "diagnosis_key",
            "diagnosis_sequence",
        ),
        PROCEDURE_BRIDGE: ("encounter_key", "month_key", "line_id", "procedure_date"),
    }
    outputs = {
        table.only(*columns): star.read(table, *columns)
        for table, columns in columns_by_table.items()
    }
    run_initial_batch(warehouse, lambda batch: batch.replace_all(outputs))
    snapshot = archive_months(warehouse, new_scratch_path(spark, "archive"), before)
    measures = ("fact_rows", "diagnosis_links", "procedure_links", "total_allowed")
    return union_all(
        compute_control_totals(snapshot.in_stores(store), *measures).selectExpr(
            f"'{store}' AS store", "*"
        )
        for store in STORES
    )


def _store_fact_by_month(spark: SparkSession, source_dir: str) -> Snapshot:
    facts = derive_star(spark, source_dir).facts(*_TIMES_AND_AMOUNTS)
    table = FACT.only(*_TIMES_AND_AMOUNTS)
    return run_initial_batch(
        open_warehouse(spark), lambda batch: batch.replace(table, facts)
    )
