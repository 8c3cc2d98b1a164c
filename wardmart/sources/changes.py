"""Apply the daily change data capture (CDC) feeds to the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardmart.operators.id_sets import IdSet
from wardmart.operators.sets import get_latest_by_key
from wardmart.sources.extracts import Source, override_tables
from wardmart.sources.schemas import (
    CHANGE_FEED_BY_TABLE,
    ROW_ID_COLUMNS,
    SOURCE_COLUMNS,
)
from wardmart.sources.scratch import ScratchDir


def get_table_changes(table: str, feed: DataFrame) -> DataFrame:
    """Return the rows of ``feed`` that apply to ``table``, using that table's column names."""
    if CHANGE_FEED_BY_TABLE[table] != "organization_changes":
        return feed
    id_column, name_column, code_column, *_ = SOURCE_COLUMNS[table]
    changes = feed.where(f"{id_column} IS NOT NULL").withColumnsRenamed(
        {"member_name": name_column, "member_code": code_column}
    )
    return changes.select("change_id", *SOURCE_COLUMNS[table])


def apply_changes(
    source: Source, feeds: Source, scratch: ScratchDir | None = None
) -> Source:
    """Apply the upserts and deletes in ``feeds`` to ``source``, using the highest ``change_id`` per row.

    Diagnoses have no row id, so late-arriving ones are append-only. Only changed rows are deduplicated.
    With ``scratch``, unchanged rows are not shuffled even if the feeds are too large to broadcast.
    """

    def merge_changes(table: str) -> DataFrame:
        existing = source[table]
        changes = get_table_changes(table, feeds[CHANGE_FEED_BY_TABLE[table]])
        if table in ROW_ID_COLUMNS:
            if scratch:
                existing = IdSet(changes, ROW_ID_COLUMNS[table], scratch).outside(
                    existing
                )
            else:
                existing = existing.join(
                    changes.select(ROW_ID_COLUMNS[table]),
                    ROW_ID_COLUMNS[table],
                    "left_anti",
                )
            changes = get_latest_by_key(changes, [ROW_ID_COLUMNS[table]], "change_id")
        if "is_deleted" in changes.columns:
            changes = changes.where("NOT is_deleted")
        return existing.select(*SOURCE_COLUMNS[table]).union(
            changes.select(*SOURCE_COLUMNS[table])
        )

    return override_tables(
        source,
        **{
            t: merge_changes(t)
            for t, feed in CHANGE_FEED_BY_TABLE.items()
            if feed in feeds and t in source
        },
    )
