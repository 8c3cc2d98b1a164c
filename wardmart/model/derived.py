"""A star schema derived on the fly from an extract, for querying without running a load."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmart.functions.dates import UNKNOWN_KEY, DateRange
from wardmart.model.clinical import build_bridge_rows, build_candidate_links
from wardmart.model.declarations import Dimension, Table
from wardmart.model.dimensions import build_dimension, clean_providers, members
from wardmart.model.facts import AUDIT_COLUMNS, build_facts, with_audit_columns
from wardmart.model.history import READMISSION_COLUMNS, VISIT_HISTORY_COLUMNS
from wardmart.model.star import StarSchema
from wardmart.model.summary import build_summary, get_summary_input_columns
from wardmart.model.tables import (
    BRIDGES,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    FACT,
    MONTHLY_SUMMARY,
)
from wardmart.model.visits import get_admitted_visits, within
from wardmart.operators.joins import join_lookup
from wardmart.sources.extracts import Source

_WRITE_TIME_COLUMNS = ("bridge_key", "etl_loaded_date")


class DerivedStar(StarSchema):
    """The star schema as lazy DataFrames over source tables, matching an initial load on ``as_of``.

    Each request plans only the requested columns and reads only the source tables they need. No state
    is needed between requests, so business keys serve as surrogate keys; the source never uses the
    unknown member's id. Dimensions and summaries in ``stored`` are read instead of derived.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        as_of: date,
        stored: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self._stamp = (1, datetime.combine(as_of, time()))
        self._stored = dict(stored or {})

    def read(self, table: Table, *columns: str) -> DataFrame:
        if table is FACT:
            return self.facts(*columns)
        if table in self._stored:
            rows = self._stored[table]
        elif table is MONTHLY_SUMMARY:
            rows = build_summary(
                self.facts(*get_summary_input_columns(columns or table.columns)),
                *self._stamp,
            )
        elif table in BRIDGES:
            columns = columns or [
                name for name in table.columns if name not in _WRITE_TIME_COLUMNS
            ]
            parent_facts = self.facts("encounter_id", "encounter_key", "month_key")
            rows = build_bridge_rows(table, self.source, parent_facts, self, columns)
        else:
            rows = self._dimension(table, columns or table.columns)
        return rows.selectExpr(*columns) if columns else rows

    def facts(
        self,
        *columns: str,
        period: DateRange | None = None,
        inpatient_only: bool = False,
    ) -> DataFrame:
        columns = columns or FACT.columns
        requested_columns = set(columns)
        encounters = self.source["encounters"]
        # Visit numbering needs a patient's full history, so it must run before any filter.
        defer_filters = not requested_columns.isdisjoint(VISIT_HISTORY_COLUMNS)
        pushdown_filters = (None, False) if defer_filters else (period, inpatient_only)
        visits = get_admitted_visits(encounters, *pushdown_filters).selectExpr(
            "*", "encounter_id AS encounter_key"
        )
        inpatient_stays = None
        if not requested_columns.isdisjoint(READMISSION_COLUMNS):
            inpatient_stays = get_admitted_visits(encounters, inpatient_only=True)
        facts = build_facts(
            visits, self.source, self, requested_columns, inpatient_stays
        )
        if not requested_columns.isdisjoint(AUDIT_COLUMNS):
            facts = with_audit_columns(facts, *self._stamp)
        if defer_filters:
            facts = within(facts, period, inpatient_only)
        return facts.selectExpr(*columns)

    def links(self, bridge: Table, *columns: str) -> DataFrame:
        """Return candidate bridge rows, leaving the fact join to the caller to avoid a shuffle."""
        rows = build_candidate_links(bridge, self.source, self, columns)
        return rows.withColumnRenamed("encounter_id", "encounter_key").selectExpr(
            *columns
        )

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return dimension members. Key-only lookups read source ids directly and skip cleaning."""
        if dimension in self._stored or attributes:
            return super().members(dimension, *attributes)
        ids = self.source[dimension.source].select(dimension.member_id)
        return _use_business_key(
            ids.distinct() if dimension is DIM_PATIENT else ids, dimension
        )

    def resolve(
        self,
        rows: DataFrame,
        dimension: Dimension,
        *attributes: str,
        by: str | None = None,
    ) -> DataFrame:
        """Look up surrogate keys and ``attributes`` by business key.

        A provider's specialty uses two lookups against tables of known size instead of one against
        their join.
        """
        if dimension in self._stored or attributes != ("specialty_key",):
            return super().resolve(rows, dimension, *attributes, by=by)
        providers = _use_business_key(
            self.source["providers"].select("provider_id", "specialty_id"), dimension
        )
        joined = join_lookup(rows, providers, {by or "provider_id": "provider_id"})
        keyed_rows = joined.fillna({dimension.key: UNKNOWN_KEY})
        return self.resolve(keyed_rows, DIM_SPECIALTY).drop("specialty_id")

    def describe(
        self,
        rows: DataFrame,
        dimension: Dimension,
        *attributes: str,
        by: str | None = None,
    ) -> DataFrame:
        """Add dimension attributes, skipping the join when only a derived dimension's business key is needed."""
        if dimension not in self._stored and attributes == (dimension.member_id,):
            return rows.withColumn(dimension.member_id, col(by or dimension.key))
        return super().describe(rows, dimension, *attributes, by=by)

    def _dimension(self, dimension: Dimension, columns: Collection[str]) -> DataFrame:
        needs_organization = any(
            name.startswith(("specialty_", "department_")) for name in columns
        )
        if dimension is DIM_PROVIDER and not needs_organization:
            rows = clean_providers(self.source["providers"])
        else:
            rows = members(dimension, self.source, self, self.as_of)
        return build_dimension(
            _use_business_key(rows, dimension), dimension.only(dimension.key, *columns)
        )


def _use_business_key(rows: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        rows.withColumn(dimension.key, col(dimension.member_id))
        if dimension.member_id
        else rows
    )
