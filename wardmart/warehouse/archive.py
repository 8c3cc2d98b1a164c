"""Archive old month partitions of the fact and bridge tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.declarations import Table
from wardmart.model.tables import BRIDGES, FACT
from wardmart.session import run_concurrently
from wardmart.sources.files import Folder
from wardmart.warehouse.contents import month_of
from wardmart.warehouse.store import LIVE, Batch, Snapshot, Warehouse


def archive_months(
    warehouse: Warehouse,
    location: str,
    cutoff_month: int,
    after_step: Callable[[str], None] | None = None,
) -> Snapshot:
    """Move facts admitted before ``cutoff_month`` (YYYYMM), and their bridge rows, to ``location``.

    The copy is written, read back and verified before the months are removed from the live tables,
    so rerunning after an interruption neither loses nor duplicates rows. Facts with an unknown date
    key stay live, as do the summary and the other aggregates, so dashboards keep their history.

    Reports read only the live months. Loads read both stores: they update archived facts like any
    others and write each row to the store that holds its month.
    """
    location = Folder(warehouse.spark, location).absolute().path
    if location == warehouse.folder.absolute().path:
        raise ValueError("the archive needs a location of its own")
    if (existing_location := warehouse.snapshot().contents(FACT).archive) not in (
        "",
        location,
    ):
        raise ValueError(
            f"this warehouse already has its archive in {existing_location}"
        )

    def archive_table(batch: Batch, table: Table) -> None:
        live_manifest = batch.in_stores(LIVE).contents(table)
        folders_to_archive = [
            folder
            for folder in live_manifest.folders
            if UNKNOWN_KEY < month_of(folder) < cutoff_month
        ]
        batch.rewrite(
            table,
            folders_to_archive,
            archive=location,
            archived_before=max(cutoff_month, live_manifest.archived_before),
        )

    def archive_all_tables(batch: Batch) -> None:
        run_concurrently(
            batch.spark,
            [
                partial(archive_table, batch, table)
                for table in filter(batch.has, (FACT, *BRIDGES))
            ],
        )

    return warehouse.run_batch(
        f"archive-{cutoff_month}", {"copy": archive_all_tables}, after_step=after_step
    )
