"""Parquet storage with atomic multi-table commits.

Overwriting Parquet in place cannot be rolled back, and a load that fails between two tables leaves
them inconsistent. A batch therefore only writes to new folders::

    <warehouse>/fact_encounters/write-<id>/month_key=202601/part-*.parquet
    <warehouse>/_journal/0000000007.extract-2027-01-04.completed.json

and the journal records which folders make up each table. Readers use the last completed batch, so
they never see a partial load, and a job can read a table while writing its next version. Spark's
partition discovery does not treat the write folders as partitions, so reading a table's folder
directly cannot mix old and new rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from wardmart.functions.dates import CALENDAR_RANGE, UNKNOWN_KEY, DateRange
from wardmart.model.declarations import Dimension, Table
from wardmart.model.star import StarSchema
from wardmart.model.tables import FACT, TABLES
from wardmart.model.visits import within
from wardmart.operators.id_sets import pack_ids, unpack_ids
from wardmart.operators.sets import compute_fingerprint, union_all
from wardmart.quality.integrity import IntegrityError
from wardmart.session import run_concurrently
from wardmart.sources.files import PARQUET_OPTIONS, Folder
from wardmart.sources.scratch import ScratchDir
from wardmart.warehouse.contents import (
    PACKED_DELETE_MARKER_KIND,
    VERSION_COLUMN,
    TableManifest,
    month_of,
    write_of,
)
from wardmart.warehouse.journal import COMPLETED, STARTED, JournalEntry, Journal
from wardmart.warehouse.names import register_views

log = logging.getLogger(__name__)

COMPACT_AFTER_APPENDS = 100
# Each dimension member's id and keys take about 50 bytes in memory.
MAX_BROADCAST_MEMBERS = 200_000
LIVE, ARCHIVE = STORES = ("live", "archive")

Projection = Callable[[DataFrame], DataFrame]


def filter_by_months(rows: DataFrame, months: Collection[int]) -> DataFrame:
    """Filter ``rows`` to ``months``. On a stored table, partition pruning skips all other months."""
    return rows.where(
        f"month_key IN ({', '.join(map(str, months))})" if months else "false"
    )


class Snapshot(StarSchema):
    """A read-only view of the tables as of one batch, isolated from later batches."""

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, TableManifest],
        read_cache: dict,
        stores: Collection[str] = (LIVE,),
    ):
        self.spark = folder.spark
        self._folder = folder
        self._tables = dict(tables)
        self._opened = read_cache
        self._stores = stores

    def in_stores(self, *stores: str) -> Snapshot:
        """Return this snapshot scoped to the given stores: live, archive or both."""
        return Snapshot(self._folder, self._tables, self._opened, stores)

    def whole(self) -> Snapshot:
        return self.in_stores(*STORES)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def tables(self) -> list[Table]:
        """Return all stored tables, including the ETL control tables."""
        manifests = sorted(self._tables.items())
        return [
            Table(name, partition_by=manifest.partition_by, sort_by=manifest.sort_by)
            for name, manifest in manifests
        ]

    def contents(self, table: Table) -> TableManifest:
        manifest = self._tables.get(table.name) or _create_empty_manifest(table)
        folders = (
            f
            for f in manifest.folders
            if (ARCHIVE if manifest.is_archived(f) else LIVE) in self._stores
        )
        return replace(manifest, folders=tuple(folders))

    def months(self, table: Table) -> list[int]:
        """Return the months for which a month-partitioned table has files."""
        return sorted(set(map(month_of, self.contents(table).folders)))

    def last_key(self, table: Table) -> int:
        """Return the table's surrogate key high-water mark, or 0 if no key has been assigned."""
        return self.contents(table).last_key

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read a table's current rows. A declared table that was never written is empty."""
        manifest = self.contents(table)
        if not manifest.columns:
            raise KeyError(f"{self._folder.path} has no table {table.name}")
        cached_manifest, df = self._opened.get(table.name, (None, None))
        if cached_manifest != manifest:
            df = manifest.read(self._folder)
            self._opened[table.name] = manifest, df
        return df.selectExpr(*columns) if columns else df

    def hidden_rows(self, table: Table) -> DataFrame:
        """Return the superseded and deleted rows that still take up space in a table's files."""
        return self.contents(table).read(self._folder, hidden=True)

    def facts(
        self,
        *columns: str,
        period: DateRange | None = None,
        inpatient_only: bool = False,
    ) -> DataFrame:
        df = self.read(FACT)
        if period:
            in_period_months = col("month_key").between(*period.month_keys)
            is_unknown_month = expr(f"month_key = {UNKNOWN_KEY}")
            df = df.where(
                in_period_months
                if CALENDAR_RANGE.covers(period)
                else in_period_months | is_unknown_month
            )
        df = within(df, period, inpatient_only)
        return df.selectExpr(*columns) if columns else df


class Batch(Snapshot):
    """A load in progress. It reads its own writes and both stores; ``before`` is its starting snapshot."""

    def __init__(
        self,
        before: Snapshot,
        entry: JournalEntry,
        scratch: ScratchDir,
        created_paths: set[str],
    ):
        super().__init__(before._folder, entry.tables, before._opened, STORES)
        self.before = before.whole()
        self.id = entry.batch_id
        self.clock = datetime.fromisoformat(entry.clock)
        self.namespace = entry.namespace
        self.scratch = scratch
        self._made = created_paths

    def has_grown(self, table: Table) -> bool:
        """Return whether this batch has assigned new surrogate keys in ``table``."""
        return self.last_key(table) > self.before.last_key(table)

    def is_small(self, dimension: Dimension) -> bool:
        """Return whether the dimension is small enough to broadcast, based on its key high-water mark."""
        return self.last_key(dimension) <= MAX_BROADCAST_MEMBERS

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        df = super().members(dimension, *attributes)
        return broadcast(df) if self.is_small(dimension) else df

    def create(self, table: Table) -> None:
        """Create or replace ``table`` as an empty table with its declared schema, resetting its keys."""
        self._tables[table.name] = _create_empty_manifest(table)

    def drop(self, table: Table) -> None:
        self._tables.pop(table.name, None)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        finish: Projection | None = None,
        is_dealt: bool = False,
    ) -> None:
        """Overwrite ``table`` with ``rows``.

        ``finish`` adds columns derived from each row alone. It runs after the rows are repartitioned
        for writing, so these columns are never shuffled. Set ``is_dealt`` to skip repartitioning when
        each table partition's rows are already colocated in evenly sized tasks.
        """
        self._write(table, rows, kept=(), finish=finish, is_dealt=is_dealt)
        self.drop_marks(table)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *item) for item in dfs_by_table.items()]
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``. Once many appends accumulate, compact only the appended files."""
        self._write(table, rows, self.contents(table).folders, "append")
        self._merge_appends(table)

    def upsert(self, table: Table, rows: DataFrame, outdated_ids: DataFrame) -> None:
        """Append ``rows`` and mark the stored rows that match ``outdated_ids`` as deleted.

        ``outdated_ids`` must have a single integer column. Only ``rows`` and the delete markers are
        written (merge-on-read), regardless of the table's size.
        """
        [id_column], manifest = outdated_ids.columns, self.contents(table)
        delete_markers = outdated_ids.dropna().selectExpr(
            f"bigint({id_column}) AS _marked_id", f"{manifest.version} AS _through"
        )
        append_rows = partial(self._write, table, rows, manifest.folders, "append")
        (marker_folders, block_count), _ = run_concurrently(
            self.spark,
            [partial(self._write_marks, manifest, delete_markers), append_rows],
        )
        self._change(
            table, marks=marker_folders, mark_blocks=block_count, marked_by=id_column
        )
        self._merge_appends(table)

    def replace_months(
        self, table: Table, months: Collection[int], rows: DataFrame
    ) -> None:
        """Overwrite the ``months`` partitions with ``rows``. Rows for any other month are appended."""
        self._write(table, rows, kept=self._folders_outside(table, months))

    def drop_months(self, table: Table, months: Collection[int]) -> None:
        self._change(table, folders=self._folders_outside(table, months))

    def drop_marks(self, table: Table) -> None:
        """Clear a table's delete markers. Call this only after a rewrite has removed the marked rows."""
        self._change(table, marks=(), mark_blocks=0)

    def rewrite(
        self, table: Table, folders: Collection[str], **placement: object
    ) -> None:
        """Replace ``folders`` with a verified copy of their current rows.

        ``placement`` optionally gives new archive settings. Months that only move between stores are
        copied file by file, without a shuffle.
        """
        manifest = self.contents(table)
        df = replace(manifest, folders=tuple(folders)).read(self._folder)
        retained_folders = tuple(
            folder for folder in manifest.folders if folder not in folders
        )
        self._change(table, folders=retained_folders, **placement)
        layout = Table(
            table.name, partition_by=manifest.partition_by, sort_by=manifest.sort_by
        )
        if placement and folders:
            # Scan each month separately so that no task has to read and sort files from several months.
            folders_by_month = groupby(sorted(folders, key=month_of), month_of)
            scans = (
                replace(manifest, folders=tuple(month_folders)).read(self._folder)
                for _, month_folders in folders_by_month
            )
            self._write(layout, union_all(scans), retained_folders, is_dealt=True)
        else:
            self._write(
                layout,
                df if layout.partition_by or layout.sort_by else df.hint("rebalance"),
                retained_folders,
            )
        new_manifest = self.contents(table)
        if compute_fingerprint(
            replace(
                new_manifest, folders=new_manifest.folders[len(retained_folders) :]
            ).read(self._folder)
        ) != compute_fingerprint(df):
            raise IntegrityError(
                f"the new copy of {table.name} differs from the original"
            )

    def _change(self, table: Table, **changes: object) -> None:
        self._tables[table.name] = replace(self.contents(table), **changes)

    def _folders_outside(
        self, table: Table, months: Collection[int]
    ) -> tuple[str, ...]:
        return tuple(
            f for f in self.contents(table).folders if month_of(f) not in months
        )

    def _merge_appends(self, table: Table) -> None:
        append_folders = [
            folder
            for folder in self.contents(table).folders
            if folder.startswith("append")
        ]
        if len(set(map(write_of, append_folders))) > COMPACT_AFTER_APPENDS:
            self.rewrite(table, append_folders)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kept: tuple[str, ...],
        kind: str = "write",
        finish: Projection | None = None,
        is_dealt: bool = False,
    ) -> None:
        manifest = self.contents(table)
        rows = rows if finish else _conform_to_schema(table, rows)
        dfs_by_location = {self._folder.path: rows}
        if manifest.archive:
            rows = rows if is_dealt else self.scratch.stage(rows)
            is_archived = col(table.partition_by).between(
                UNKNOWN_KEY + 1, manifest.archived_before - 1
            )
            dfs_by_location = {
                self._folder.path: rows.where(~is_archived),
                manifest.archive: rows.where(is_archived),
            }

        new_folders, last_key = [], manifest.last_key
        for location, df in dfs_by_location.items():
            prepared_df = _finalize_and_sort(
                table, df if is_dealt else _repartition_for_write(table, df), finish
            )
            df = prepared_df.withColumn(VERSION_COLUMN, lit(manifest.version + 1))
            key_metrics = Observation()
            df = (
                df.observe(key_metrics, F.max(table.key).alias("max"))
                if table.key
                else df
            )
            writer = df.write.options(**PARQUET_OPTIONS)
            folder_name, target = self._new_folder(f"{location}/{table.name}", kind)
            if table.partition_by:
                writer.partitionBy(table.partition_by).parquet(target.path)
                new_folders += [
                    f"{folder_name}/{name}"
                    for name in target.names(f"{table.partition_by}=*")
                ]
            else:
                writer.parquet(target.path)
                new_folders.append(folder_name)
            if table.key:
                last_key = max(last_key, key_metrics.get["max"] or 0)
        self._change(
            table,
            columns=tuple(prepared_df.dtypes),
            partition_by=table.partition_by,
            sort_by=table.sort_by,
            folders=(*kept, *new_folders),
            version=manifest.version + 1,
            last_key=last_key,
        )

    def _write_marks(
        self, manifest: TableManifest, marks: DataFrame
    ) -> tuple[tuple[str, ...], int]:
        """Write the delete markers in ``marks``, and return the table's marker folders and total block count."""
        if not manifest.folders:
            return (), 0
        retained_folders = manifest.marks
        block_count = manifest.mark_blocks
        block_metrics = Observation()
        if len(retained_folders) >= COMPACT_AFTER_APPENDS or manifest.has_listed_marks:
            marks = marks.union(
                unpack_ids(manifest.read_marks(self._folder), "_marked_id", "_through")
            )
            marks = marks.groupBy("_marked_id").agg(F.max("_through").alias("_through"))
            retained_folders = ()
            block_count = 0
        folder_name, target = self._new_folder(
            manifest.marks_base(self._folder), PACKED_DELETE_MARKER_KIND
        )
        pack_ids(marks, "_marked_id", "_through").observe(
            block_metrics, count("*").alias("blocks")
        ).write.parquet(target.path)
        return (*retained_folders, folder_name), block_count + block_metrics.get[
            "blocks"
        ]

    def _new_folder(self, base_path: str, kind: str) -> tuple[str, Folder]:
        name = f"{kind}-{self.id}-{uuid4().hex[:12]}"
        self._made.add(f"{base_path}/{name}")
        return name, Folder(self.spark, f"{base_path}/{name}")


Step = Callable[[Batch], object]


class Warehouse:
    """The tables stored under one location. All changes go through :meth:`run_batch`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.journal = Journal(Folder(spark, self.folder.locate("_journal")))
        self._opened: dict[str, tuple[TableManifest, DataFrame]] = {}
        self._made: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the last completed batch, excluding archived months."""
        return Snapshot(
            self.folder, self.journal.latest(COMPLETED).tables, self._opened
        )

    def run_batch(
        self,
        label: str,
        steps: Step | Mapping[str, Step],
        *,
        clock: datetime | None = None,
        once: bool = False,
        start_over_as: int | None = None,
        after_step: Callable[[str], None] | None = None,
    ) -> Snapshot:
        """Run ``steps`` in order, commit all their writes atomically, and return the new snapshot.

        With ``once``, ``label`` is an idempotency key: a completed batch is skipped, and an
        interrupted one resumes after its last finished step.
        ``start_over_as`` sets the batch id and starts a new epoch, in which earlier batches are ignored.
        ``after_step`` is called with each step's name as soon as that step is checkpointed.
        """
        committed = self.journal.latest(COMPLETED)
        latest = self.journal.latest()
        if once and self.journal.has_completed(label, committed.epoch):
            log.info("batch %s has already completed", label)
            return self._announce(committed)

        if once and latest.status == STARTED and latest.label == label:
            entry = latest
            log.info(
                "resuming batch %s after %s",
                label,
                ", ".join(entry.steps) or "its start",
            )
        else:
            start_entry = replace(committed, batch_id=committed.batch_id + 1)
            if start_over_as is not None:
                start_entry = replace(
                    start_entry, batch_id=start_over_as, epoch=latest.number + 1
                )
            timestamp = (clock or datetime.now()).isoformat()
            start_entry = replace(
                start_entry, label=label, clock=timestamp, status=STARTED, steps=()
            )
            entry = self.journal.add(replace(start_entry, number=latest.number))

        with ScratchDir(self.spark, **PARQUET_OPTIONS) as scratch:
            batch = Batch(
                Snapshot(self.folder, committed.tables, self._opened),
                entry,
                scratch,
                self._made,
            )
            for name, step in (
                steps if isinstance(steps, Mapping) else {label: steps}
            ).items():
                if name in entry.steps:
                    continue
                step(batch)
                checkpoint = replace(
                    entry, steps=(*entry.steps, name), tables=dict(batch._tables)
                )
                entry = self.journal.add(replace(checkpoint, namespace=batch.namespace))
                if after_step:
                    after_step(name)
        self.journal.add(replace(entry, status=COMPLETED))
        log.info("completed batch %d, %s", entry.batch_id, label)
        return self._announce(entry)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own batch, and return the committed rows."""
        return self.run_batch(
            table.name, lambda batch: batch.replace(table, rows)
        ).read(table)

    def superseded_folders(self) -> list[str]:
        """List folders from earlier batches that are no longer needed for reads or to resume a batch."""
        unused_paths = self._paths(*self.journal.entries()) - self._needed_paths()
        return sorted(
            path for path in unused_paths if Folder(self.spark, path).has(".")
        )

    def free_space(self) -> None:
        """Delete the superseded folders written by this instance. This invalidates earlier snapshots.

        Folders written by other runs are never deleted; :meth:`superseded_folders` lists them for a
        retention job.
        """
        referenced_paths = self._needed_paths()
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        for path in self._made - referenced_paths:
            folder = Folder(self.spark, path)
            names = folder.names("*=*") if path in referenced_parents else ["."]
            for name in names:
                if folder.locate(name) not in referenced_paths:
                    folder.file_system.delete(folder.hadoop_path(name), True)

    def _needed_paths(self) -> set[str]:
        return self._paths(self.journal.latest(COMPLETED), self.journal.latest())

    def _paths(self, *entries: JournalEntry) -> set[str]:
        manifests = {
            manifest for entry in entries for manifest in entry.tables.values()
        }
        return {path for manifest in manifests for path in manifest.paths(self.folder)}

    def _announce(self, entry: JournalEntry) -> Snapshot:
        """Return a completed batch's snapshot, after repointing any published catalog views at it."""
        snapshot = Snapshot(self.folder, entry.tables, self._opened)
        if entry.namespace:
            warehouse_root = self.folder.absolute()
            register_views(
                warehouse_root,
                entry.namespace,
                {
                    table.name: snapshot.contents(table).sql(warehouse_root)
                    for table in TABLES
                },
            )
        return snapshot


def _create_empty_manifest(table: Table) -> TableManifest:
    columns = tuple((column.name, column.spark_type) for column in table.fields)
    return TableManifest(table.name, columns, table.partition_by, table.sort_by)


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return table.conform(rows) if table.fields else rows


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` by the table's partition column, or else by range of its sort columns, if any."""
    if table.partition_by:
        # Rebalance for evenly sized files: small partitions are coalesced and skewed ones are split.
        return rows.hint("rebalance", table.partition_by)
    return rows.repartitionByRange(*table.sort_by) if table.sort_by else rows


def _finalize_and_sort(
    table: Table, rows: DataFrame, finish: Projection | None
) -> DataFrame:
    """Apply ``finish``, if given, to the repartitioned ``rows`` and sort within partitions for writing."""
    if finish:
        rows = _conform_to_schema(table, finish(rows))
    return (
        rows.sortWithinPartitions(*filter(None, [table.partition_by, *table.sort_by]))
        if table.sort_by
        else rows
    )
