"""Track the daily feeds loaded into the warehouse and apply their corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col, collect_set, count, lit

from wardmart.model.declarations import Field, Table
from wardmart.operators.sets import union_all
from wardmart.session import run_concurrently
from wardmart.sources.changes import apply_changes
from wardmart.sources.extracts import Source
from wardmart.sources.schemas import DAILY_FEEDS, LATE_DETAIL_TABLES
from wardmart.warehouse.store import Batch, Snapshot

LOADED_FEEDS = Table(
    "etl_loaded_feeds",
    fields=(
        Field("table_name", "string", required=True),
        Field("extract_date", "date"),
        Field("row_count", "bigint", required=True),
        Field("etl_batch_id", "int", required=True),
    ),
)
"""Received row counts per feed, extract date and batch."""

CORRECTION_TABLES = {name: Table(f"etl_{name}") for name in LATE_DETAIL_TABLES}
"""All late-arriving detail rows received so far. They also apply to encounters that arrive or change later."""


def record(batch: Batch, delivered: Source) -> None:
    """Record row counts for the daily feeds in ``delivered`` and persist their late-arriving detail rows."""
    feed_names = [name for name in delivered if name in DAILY_FEEDS]
    extract_date_dfs = [
        delivered[name].select(lit(name).alias("table_name"), "extract_date")
        for name in feed_names
    ]
    jobs = [
        partial(batch.append, table, delivered[name])
        for name, table in CORRECTION_TABLES.items()
        if name in delivered
    ]
    if extract_date_dfs:
        counts_df = (
            union_all(extract_date_dfs)
            .groupBy("table_name", "extract_date")
            .agg(count("*").alias("row_count"))
        )
        jobs.append(
            partial(
                batch.append,
                LOADED_FEEDS,
                counts_df.withColumn("etl_batch_id", lit(batch.id)),
            )
        )
    run_concurrently(batch.spark, jobs)


def apply_corrections(source: Source, batch: Batch) -> Source:
    """Apply all recorded late-arriving corrections to the diagnoses, procedures and bills in ``source``."""
    corrections = {
        name: batch.read(table)
        for name, table in CORRECTION_TABLES.items()
        if batch.has(table)
    }
    return apply_changes(source, corrections, batch.scratch)


def apply_loaded_feeds(source: Source, snapshot: Snapshot) -> Source:
    """Apply the feeds in ``source`` for the extract dates already loaded, giving the data the warehouse should match."""
    if not snapshot.has(LOADED_FEEDS):
        return source
    loaded_dates = (
        snapshot.read(LOADED_FEEDS)
        .groupBy("table_name")
        .agg(collect_set("extract_date"))
        .collect()
    )
    feeds = {
        name: source[name].where(col("extract_date").isin(dates))
        for name, dates in loaded_dates
        if name in source
    }
    return apply_changes(source, feeds)
