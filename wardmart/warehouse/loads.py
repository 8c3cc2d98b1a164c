"""Warehouse entry points: install, full load, daily load and summary refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardmart.functions.dates import CALENDAR_RANGE, DateRange, date_literal
from wardmart.model.declarations import Table
from wardmart.model.tables import BRIDGES, TABLES
from wardmart.quality.integrity import verify_tables, verify_unknown_members
from wardmart.quality.reconciliation import IS_UNEXPLAINED, reconcile
from wardmart.quality.screening import QUARANTINE
from wardmart.reports.estimates import PATIENT_SKETCHES
from wardmart.reports.views import register_views
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Source, delivered_on, validate
from wardmart.sources.schemas import (
    DAILY_FEEDS,
    ENCOUNTER_DETAIL_TABLES,
    ENCOUNTER_TABLES,
    FULL_EXTRACT_TABLES,
)
from wardmart.warehouse import aggregates, dimension_loads, fact_loads, feeds
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.fact_changes import STAGING_TABLES
from wardmart.warehouse.fact_edits import APPLIED_CHANGES
from wardmart.warehouse.locators import LOCATORS
from wardmart.warehouse.store import Batch, Snapshot, Warehouse

log = logging.getLogger(__name__)

RECONCILIATIONS = Table("etl_reconciliations")
"""Per-month results of reconciling the warehouse with the source after each nightly run."""

NIGHTLY_RUN_TIME = time(2)


def get_nightly_load_time(day: date) -> datetime:
    """Return the load timestamp for a day's extract, regardless of when it is actually loaded."""
    return datetime.combine(day, NIGHTLY_RUN_TIME)


def install(warehouse: Warehouse) -> Snapshot:
    """Create the twelve empty tables, add their unknown members and register the three views.

    Existing data in these tables is discarded; unrelated tables in the warehouse are left untouched.
    """
    steps = {
        "tables": _create_tables,
        "unknown members": dimension_loads.add_unknown_members,
        "verification": verify_unknown_members,
    }
    snapshot = warehouse.run_batch("install", steps, start_over_as=0)
    register_views(snapshot)
    return snapshot


def full_load(
    warehouse: Warehouse,
    source: Source,
    *,
    clock: datetime | None = None,
    as_of: date | None = None,
    verify: bool = True,
) -> Snapshot:
    """Rebuild all twelve tables from a full extract, and commit them only if the integrity checks pass.

    Ages are calculated at ``as_of``, which defaults to the date of ``clock``. Pass ``verify=False``
    to skip the checks, so that an invalid result can be audited.
    """
    validate(source, *FULL_EXTRACT_TABLES)

    def load_tables(batch: Batch) -> None:
        _create_tables(batch)
        visits = fact_loads.assign_surrogate_keys(
            batch, source, as_of or batch.clock.date()
        )
        partition_plan = fact_loads.plan_month_partitions(batch, visits)

        def load_fact_and_summary() -> None:
            fact_loads.load_facts(batch, source, visits, placement=partition_plan)
            fact_loads.summarize(batch)

        run_concurrently(
            batch.spark,
            [
                load_fact_and_summary,
                *(
                    partial(
                        fact_loads.load_bridge,
                        batch,
                        source,
                        visits,
                        bridge,
                        partition_plan,
                    )
                    for bridge in BRIDGES
                ),
                partial(fact_loads.quarantine, batch, source, visits, ENCOUNTER_TABLES),
                partial(dimension_loads.report_shared_record_numbers, batch),
            ],
        )

    steps = (
        {"tables": load_tables, "verification": verify_tables}
        if verify
        else {"tables": load_tables}
    )
    snapshot = warehouse.run_batch("full-load", steps, clock=clock, start_over_as=1)
    register_views(snapshot)
    return snapshot


def daily_load(
    warehouse: Warehouse,
    source: Source,
    day: date,
    *,
    tables: Collection[str] | None = None,
    after_step: Callable[[str], None] | None = None,
) -> Snapshot:
    """Merge the rows delivered on ``day`` for ``tables`` (by default, all of the source's feeds).

    The load is idempotent: a delivery already loaded with identical rows is skipped, and an
    interrupted one resumes. A day can therefore be rerun to pick up late-arriving data. Days can be
    loaded in any order, because every row is ranked by its change id.
    """
    delivery = _build_daily_delivery(source, day, tables)
    label = delivery.label(f"extract-{day}")
    clock = get_nightly_load_time(day)
    return warehouse.run_batch(
        label, delivery.steps(), clock=clock, once=True, after_step=after_step
    )


def nightly_run(
    warehouse: Warehouse,
    source: Source,
    day: date,
    *,
    after_step: Callable[[str], None] | None = None,
) -> Snapshot:
    """Load all feeds as :func:`daily_load` does, build any missing aggregates and reconcile the result.

    Results are appended to :data:`RECONCILIATIONS`, and unexplained differences are logged as a warning.
    """

    def store_reconciliation(batch: Batch) -> None:
        audit_columns = {
            "extract_date": date_literal(day),
            "etl_batch_id": lit(batch.id),
        }
        batch.append(
            RECONCILIATIONS, reconcile_loaded(source, batch).withColumns(audit_columns)
        )
        if (
            mismatch_count := batch.read(RECONCILIATIONS)
            .where(f"etl_batch_id = {batch.id} AND ({IS_UNEXPLAINED})")
            .count()
        ):
            log.warning(
                "%d months disagree with the source after %s; see %s",
                mismatch_count,
                day,
                RECONCILIATIONS.name,
            )

    delivery = _build_daily_delivery(source, day, None)
    steps = delivery.steps() | {
        "first aggregates": aggregates.build_missing,
        "reconciliation": store_reconciliation,
    }
    label = delivery.label(f"night-{day}")
    clock = get_nightly_load_time(day)
    return warehouse.run_batch(
        label, steps, clock=clock, once=True, after_step=after_step
    )


def load_delivery(warehouse: Warehouse, delivery: Delivery, name: str) -> Snapshot:
    """Merge an ad hoc delivery, such as a code set release. Skip it if it has already been loaded."""
    return warehouse.run_batch(delivery.label(name), delivery.steps(), once=True)


def reconcile_loaded(source: Source, snapshot: Snapshot) -> DataFrame:
    """Reconcile the live and archived facts with ``source``, applying only the feeds loaded so far."""
    return reconcile(feeds.apply_loaded_feeds(source, snapshot), snapshot.whole())


def refresh_summary_month(
    warehouse: Warehouse, year: int, month: int, *, clock: datetime | None = None
) -> str:
    """Recompute one month of the summary from the fact table, and return a status message."""
    if not (
        1 <= month <= 12
        and CALENDAR_RANGE.first.year <= year <= CALENDAR_RANGE.last.year
    ):
        raise ValueError(f"year {year} and month {month} name no month of the calendar")
    month_key, _ = DateRange.month(year, month).month_keys
    warehouse.run_batch(
        f"summary-{month_key}",
        partial(fact_loads.summarize, months=[month_key]),
        clock=clock,
    )
    message = f"Summary refreshed for {year}-{month:02d}"
    log.info(message)
    return message


def _build_daily_delivery(
    source: Source, day: date, tables: Collection[str] | None
) -> Delivery:
    tables = (
        [name for name in DAILY_FEEDS if name in source] if tables is None else tables
    )
    validate(source, *tables, *ENCOUNTER_DETAIL_TABLES)
    return Delivery(
        {table: delivered_on(source[table], day) for table in tables}, source
    )


def _create_tables(batch: Batch) -> None:
    """Recreate the tables empty, and drop any table that is derived from them or references their keys."""
    for table in (*TABLES, QUARANTINE, APPLIED_CHANGES):
        batch.create(table)
    derived_tables = (
        *aggregates.AGGREGATE_BUILDERS,
        PATIENT_SKETCHES,
        *LOCATORS,
        dimension_loads.SHARED_RECORD_NUMBERS,
    )
    for table in (
        *STAGING_TABLES,
        *derived_tables,
        feeds.LOADED_FEEDS,
        *feeds.CORRECTION_TABLES.values(),
        RECONCILIATIONS,
    ):
        batch.drop(table)
