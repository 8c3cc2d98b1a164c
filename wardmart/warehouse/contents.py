"""Table manifests: the folders that make up a stored table and the query for its current rows.

Tables are merge-on-read. A load that changes a few rows writes their new versions to a new folder,
along with a small table of *delete markers* (``marks``) for the rows they replace. Every row carries
the version of the write that produced it, and a marker deletes the rows with its ID up to a given
version. Reads anti-join the data folders with the markers until compaction applies the deletes.
Markers are stored as bitmap blocks (:mod:`wardmart.operators.id_sets`), so that join does not
shuffle the table.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.operators.id_sets import (
    BLOCK_SCHEMA,
    block_id_sql,
    can_broadcast,
    block_join_condition,
    bitmap_words_sql,
)
from wardmart.operators.sets import union_all
from wardmart.session import direct_listing
from wardmart.sources.files import Folder
from wardmart.sources.literals import create_literal_df

VERSION_COLUMN = "_version"
PACKED_DELETE_MARKER_KIND = "blocks"

# Maps each folder kind to its delete marker schema and the expressions that read it as bitmap blocks.
# Older warehouses use the legacy format, with one ID per row.
_DELETE_MARKER_FORMATS = {
    PACKED_DELETE_MARKER_KIND: (
        f"{BLOCK_SCHEMA}, _through int",
        ("_block", "_words", "_through"),
    ),
    "write": (
        "_marked_id bigint, _through int",
        (
            f"{block_id_sql('_marked_id')} AS _block",
            f"array({', '.join(bitmap_words_sql('_marked_id'))}) AS _words",
            "_through",
        ),
    ),
}


@dataclass(frozen=True)
class TableManifest:
    """A table's schema, layout, current data ``folders`` and delete markers (``marks``).

    ``last_key`` is the highest key the table has ever held, and ``version`` is its latest write version.
    Partitions for calendar months earlier than ``archived_before`` are stored under ``archive``.
    ``mark_blocks`` is the number of bitmap blocks in the packed delete markers.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    marks: tuple[str, ...] = ()
    marked_by: str | None = None
    version: int = 0
    last_key: int = 0
    archive: str = ""
    archived_before: int = 0
    mark_blocks: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(map(" ".join, self.columns))

    @property
    def has_listed_marks(self) -> bool:
        return any(
            _get_folder_kind(folder) != PACKED_DELETE_MARKER_KIND
            for folder in self.marks
        )

    def is_archived(self, folder: str) -> bool:
        return (
            bool(self.archive) and UNKNOWN_KEY < month_of(folder) < self.archived_before
        )

    def paths(self, root: Folder) -> list[str]:
        """Return the paths of all data and delete marker folders for the warehouse at ``root``."""
        return [
            *(f"{self._base(root, folder)}/{folder}" for folder in self.folders),
            *self._mark_paths(root),
        ]

    def marks_base(self, root: Folder) -> str:
        return root.locate(f"_marks/{self.name}")

    def read(self, root: Folder, *, hidden: bool = False) -> DataFrame:
        """Read the current rows or, if ``hidden`` is set, the logically deleted rows still in storage."""
        if not self.folders or hidden and not self.marks:
            return create_literal_df(root.spark, self.schema)
        folders_by_base_path = defaultdict(list)
        for folder in self.folders:
            folders_by_base_path[self._base(root, folder)].append(folder)
        reader = root.spark.read.schema(f"{self.schema}, {VERSION_COLUMN} int").option(
            "ignoreInvalidPartitionPaths", True
        )
        with direct_listing(root.spark):
            df = union_all(
                reader.option("basePath", base_path).parquet(
                    *(f"{base_path}/{folder}" for folder in folders)
                )
                for base_path, folders in folders_by_base_path.items()
            )
        if self.marks:
            markers_df = self.read_marks(root).hint(self._join_hint)
            df = df.join(
                markers_df,
                expr(self._is_hidden),
                "left_semi" if hidden else "left_anti",
            )
        return df.drop(VERSION_COLUMN)

    def read_marks(self, root: Folder) -> DataFrame:
        with direct_listing(root.spark):
            return union_all(
                root.spark.read.schema(schema).parquet(*paths).selectExpr(*select_exprs)
                for kind, (schema, select_exprs) in _DELETE_MARKER_FORMATS.items()
                if (paths := self._mark_paths(root, kind))
            )

    def sql(self, root: Folder) -> str:
        """Return the SQL equivalent of :meth:`read`, which any session can run without this library."""
        select_list = ", ".join(name for name, _ in self.columns)
        partition_values_by_path = defaultdict(list)
        for folder in self.folders:
            write_folder, _, partition = folder.partition("/")
            partition_values_by_path[
                f"{self._base(root, folder)}/{write_folder}"
            ].append(partition.partition("=")[2])
        scans = [
            f"SELECT {select_list}, {VERSION_COLUMN} FROM parquet.`{path}`"
            + (
                f" WHERE {self.partition_by} IN ({', '.join(values)})"
                if self.partition_by
                else ""
            )
            for path, values in partition_values_by_path.items()
        ]
        if not scans:
            return f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in self.columns)} WHERE false"
        select_body = f"{select_list} FROM ({' UNION ALL '.join(scans)})"
        if not self.marks:
            return f"SELECT {select_body}"
        markers_sql = " UNION ALL ".join(
            f"SELECT {', '.join(select_exprs)} FROM parquet.`{path}`"
            for kind, (_, select_exprs) in _DELETE_MARKER_FORMATS.items()
            for path in self._mark_paths(root, kind)
        )
        return f"SELECT /*+ {self._join_hint}(marks) */ {select_body} ANTI JOIN ({markers_sql}) marks ON {self._is_hidden}"

    @property
    def _join_hint(self) -> str:
        """Choose the join strategy for the delete markers.

        Bitmap blocks compress so well that Spark cannot estimate their in-memory size from file size.
        """
        return (
            "broadcast"
            if can_broadcast(self.mark_blocks) and not self.has_listed_marks
            else "merge"
        )

    @property
    def _is_hidden(self) -> str:
        return (
            f"{block_join_condition(self.marked_by)} AND {VERSION_COLUMN} <= _through"
        )

    def _base(self, root: Folder, folder: str) -> str:
        return f"{self.archive if self.is_archived(folder) else root.path}/{self.name}"

    def _mark_paths(self, root: Folder, kind: str | None = None) -> list[str]:
        return [
            f"{self.marks_base(root)}/{folder}"
            for folder in self.marks
            if kind in (None, _get_folder_kind(folder))
        ]


def month_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def write_of(folder: str) -> str:
    return folder.partition("/")[0]


def _get_folder_kind(folder: str) -> str:
    return folder.partition("-")[0]
