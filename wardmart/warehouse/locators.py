"""Secondary indexes for patient and encounter lookups on the date-partitioned fact table.

A locator is an index table that maps each id to its admission dates, sorted by id for min/max data
skipping. A lookup reads only the matching month partitions, and within them only the row groups
that contain those dates.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from wardmart.model.declarations import Table
from wardmart.model.tables import FACT
from wardmart.operators.id_sets import IdSet
from wardmart.session import run_concurrently
from wardmart.sources.scratch import ScratchDir
from wardmart.warehouse.store import Batch, Snapshot, filter_by_months

BY_PATIENT, BY_ENCOUNTER = LOCATORS = tuple(
    Table(
        f"etl_days_by_{name}",
        FACT.only(column, "date_key").fields,
        sort_by=(column, "date_key"),
    )
    for name, column in (
        ("patient", "source_patient_id"),
        ("encounter", "encounter_id"),
    )
)


def build_locators(batch: Batch) -> None:
    """Build the locator tables. Every subsequent delivery keeps them up to date."""
    # Deduplicate after the range repartition used for sorting, which avoids a second shuffle.
    jobs = [
        partial(
            batch.replace,
            locator,
            _build_locator_entries(batch.facts(), locator),
            lambda df: df.distinct(),
        )
        for locator in LOCATORS
    ]
    run_concurrently(batch.spark, jobs)


def follow_changes(batch: Batch) -> None:
    """Append locator entries for the facts changed by this batch. Stale entries remain but are harmless."""
    changed_facts = batch.facts().where(col("etl_batch_id") == batch.id)
    jobs = [
        partial(
            batch.append,
            locator,
            _build_locator_entries(changed_facts, locator).distinct(),
        )
        for locator in filter(batch.has, LOCATORS)
    ]
    run_concurrently(batch.spark, jobs)


def find_facts(
    snapshot: Snapshot, locator: Table, ids: Collection[int] | DataFrame
) -> DataFrame:
    """Return the live and archived facts for ``ids``, given as a collection or a single-column DataFrame."""
    if not snapshot.has(locator):
        raise LookupError("the warehouse has not been prepared for lookups")
    id_column = locator.sort_by[0]
    # The result is lazily evaluated, so the staged id set must outlive this call.
    id_set = (
        IdSet(ids.toDF(id_column), id_column, ScratchDir(snapshot.spark))
        if isinstance(ids, DataFrame)
        else None
    )

    def filter_by_ids(df: DataFrame) -> DataFrame:
        return id_set.inside(df) if id_set else df.where(col(id_column).isin(list(ids)))

    # Safe to collect: the number of dates is bounded by the calendar, however many ids there are.
    (date_keys,) = (
        filter_by_ids(snapshot.read(locator)).agg(collect_set("date_key")).first()
    )
    facts = filter_by_months(
        snapshot.whole().facts(), {date_key // 100 for date_key in date_keys}
    )
    return filter_by_ids(
        facts.where(f"date_key IN ({', '.join(map(str, date_keys)) or 'NULL'})")
    )


def _build_locator_entries(facts: DataFrame, locator: Table) -> DataFrame:
    return facts.select(*locator.columns).dropna()
