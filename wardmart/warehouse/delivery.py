"""Merge one delivery of new and changed source rows into a loaded warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wardmart.model import tables
from wardmart.operators.id_sets import IdSet
from wardmart.operators.joins import join_lookup
from wardmart.operators.sets import compute_fingerprint
from wardmart.quality.screening import QUARANTINE
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Source
from wardmart.sources.literals import create_literal_df
from wardmart.sources.schemas import (
    CHANGE_FEED_BY_TABLE,
    ENCOUNTER_DETAIL_TABLES,
    ROW_ID_COLUMNS,
    SOURCE_COLUMNS,
    get_source_schema,
)
from wardmart.warehouse import (
    aggregates,
    dimension_loads,
    fact_changes,
    fact_loads,
    feeds,
    locators,
)
from wardmart.warehouse.store import Batch, Step

# These tables arrive only in a full extract; later updates come through their change feeds.
_FULL_EXTRACT_ONLY_TABLES = ("providers", "encounters")
_DETAIL_TABLE_BY_DIMENSION = {
    tables.DIM_DIAGNOSIS: "encounter_diagnoses",
    tables.DIM_PROCEDURE: "encounter_procedures",
}


@dataclass(frozen=True)
class Delivery:
    """An incremental load: the incoming ``rows`` by source table, and the steps that merge them.

    ``source`` must contain all diagnoses, procedures and bills of the affected encounters, except
    those from the late-arriving feeds. It may also contain rows for other encounters.
    """

    rows: Source
    source: Source

    def __post_init__(self) -> None:
        unsupported = [
            name
            for name in self.rows
            if name in _FULL_EXTRACT_ONLY_TABLES or name not in SOURCE_COLUMNS
        ]
        if unsupported:
            raise ValueError(f"a delivery cannot hold {', '.join(unsupported)}")

    def label(self, name: str) -> str:
        """Return a batch label made of ``name`` and a fingerprint of the delivered rows."""
        return f"{name}-{compute_fingerprint(*self.rows.values())}"

    def steps(self) -> dict[str, Step]:
        """Return the load steps. Each reads only the delivery and stored tables, so a load can resume at any step."""
        return {
            "members": self._merge_members,
            "facts": self._merge_facts,
            "bridges and summary": self._merge_dependent_tables,
            "aggregates": aggregates.follow_changes,
        }

    def _merge_members(self, batch: Batch) -> None:
        if not batch.has(tables.FACT):
            raise LookupError(
                "the warehouse has to be installed or loaded before it takes changes"
            )

        def merge_organization() -> None:
            dimension_loads.merge_organization(batch, self.rows)
            if "provider_changes" in self.rows:
                dimension_loads.merge_providers(batch, self.rows["provider_changes"])

        jobs = [merge_organization, partial(feeds.record, batch, self.rows)]
        jobs.append(partial(dimension_loads.merge_code_release, batch, self.rows))
        if "patients" in self.rows:
            jobs.append(
                partial(dimension_loads.merge_patients, batch, self.rows["patients"])
            )
        run_concurrently(batch.spark, jobs)

    def _merge_facts(self, batch: Batch) -> None:
        source = feeds.apply_corrections(self.source, batch)
        fact_changes.merge_facts(
            batch, source, self._changes(batch), self._restated(batch, source)
        )

    def _restated(self, batch: Batch, source: Source) -> list[DataFrame]:
        """Return DataFrames identifying encounters whose details changed or reference a newly released code."""
        restated_dfs = []
        for table in ENCOUNTER_DETAIL_TABLES:
            feed, row_id = CHANGE_FEED_BY_TABLE[table], ROW_ID_COLUMNS.get(table)
            restated_dfs += [
                self.rows[name] for name in (table, feed) if name in self.rows
            ]
            if feed in self.rows and row_id:
                # A correction may move a line or bill to another encounter, so restate its previous one too.
                previous_dfs = (
                    self.source[table],
                    batch.read(feeds.CORRECTION_TABLES[feed]),
                )
                restated_dfs += map(
                    IdSet(self.rows[feed], row_id, batch.scratch).inside, previous_dfs
                )
        for dim in filter(batch.has_grown, _DETAIL_TABLE_BY_DIMENSION):
            new_codes_df = batch.read(dim).where(
                f"{dim.key} > {batch.before.last_key(dim)}"
            )
            restated_dfs.append(
                join_lookup(
                    source[_DETAIL_TABLE_BY_DIMENSION[dim]],
                    new_codes_df,
                    dim.member_id,
                    "left_semi",
                )
            )
        return restated_dfs

    def _merge_dependent_tables(self, batch: Batch) -> None:
        """Update the bridge, summary, quarantine and locator tables, skipping any that do not exist."""
        jobs = {
            bridge: partial(fact_changes.merge_bridge, batch, bridge)
            for bridge in tables.BRIDGES
        }
        jobs[tables.MONTHLY_SUMMARY] = lambda: fact_loads.summarize(
            batch, fact_changes.get_stale_summary_months(batch)
        )
        jobs[QUARANTINE] = partial(self._set_aside, batch)
        jobs[locators.BY_ENCOUNTER] = partial(locators.follow_changes, batch)
        run_concurrently(
            batch.spark, [job for table, job in jobs.items() if batch.has(table)]
        )

    def _set_aside(self, batch: Batch) -> None:
        """Quarantine invalid changes, invalid details of affected encounters, and bills with no encounter ID."""
        upserted_df = batch.read(fact_changes.FACT_CHANGES).where(
            "action IN ('insert', 'update')"
        )
        dfs_by_table = {
            **fact_changes.read_changed_details(batch),
            "encounter_changes": self._changes(batch),
        }
        for name in {"billing", CHANGE_FEED_BY_TABLE["billing"]} & set(self.rows):
            orphan_bills_df = (
                self.rows[name]
                .where("encounter_id IS NULL")
                .select(*SOURCE_COLUMNS["billing"])
            )
            dfs_by_table["billing"] = dfs_by_table["billing"].unionByName(
                orphan_bills_df
            )
        fact_loads.quarantine(batch, dfs_by_table, upserted_df, list(dfs_by_table))

    def _changes(self, batch: Batch) -> DataFrame:
        if "encounter_changes" in self.rows:
            return self.rows["encounter_changes"]
        return create_literal_df(batch.spark, get_source_schema("encounter_changes"))
