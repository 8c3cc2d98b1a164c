"""Compaction after daily loads: merge small files and purge logically deleted rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql.functions import collect_set

from wardmart.model.declarations import Table
from wardmart.session import run_concurrently
from wardmart.warehouse.store import Batch, Snapshot, Warehouse


def compact(
    warehouse: Warehouse, after_step: Callable[[str], None] | None = None
) -> Snapshot:
    """Rewrite each partition or unpartitioned table that spans several folders or has superseded rows.

    Rows, keys and audit timestamps are preserved, and data that is already compact is skipped. The new
    files are verified and committed atomically before :meth:`Warehouse.free_space` deletes any old ones.
    """

    def compact_all_tables(batch: Batch) -> None:
        run_concurrently(
            batch.spark,
            [partial(_compact_table, batch, table) for table in batch.tables()],
        )

    snapshot = warehouse.run_batch(
        "compaction", compact_all_tables, after_step=after_step
    )
    warehouse.free_space()
    return snapshot


def _compact_table(batch: Batch, table: Table) -> None:
    manifest = batch.contents(table)
    partition_by_folder = {
        folder: folder.partition("/")[2] for folder in manifest.folders
    }
    partitions_to_compact = {
        partition
        for partition, count in Counter(partition_by_folder.values()).items()
        if count > 1
    }
    if manifest.marks and table.partition_by:
        (partition_values,) = (
            batch.hidden_rows(table).agg(collect_set(table.partition_by)).first()
        )
        partitions_to_compact.update(
            f"{table.partition_by}={value}" for value in partition_values
        )
    elif manifest.marks:
        partitions_to_compact.add("")
    if partitions_to_compact:
        batch.rewrite(
            table,
            [
                folder
                for folder, partition in partition_by_folder.items()
                if partition in partitions_to_compact
            ],
        )
    batch.drop_marks(table)
