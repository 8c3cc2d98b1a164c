"""The storage-independent star schema interface used by loads and reports."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from wardmart.functions.dates import UNKNOWN_KEY, DateRange
from wardmart.model.declarations import Dimension, Table
from wardmart.model.tables import DIM_DATE
from wardmart.operators.joins import join_lookup

MONTH_KEY_SQL = f"IF(date_key = {UNKNOWN_KEY}, date_key, int(date_key DIV 100))"


class StarSchema(ABC):
    """A fact table with its dimensions and bridges, stored in a warehouse or derived from an extract."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all columns if none are given."""

    @abstractmethod
    def facts(
        self,
        *columns: str,
        period: DateRange | None = None,
        inpatient_only: bool = False,
    ) -> DataFrame:
        """Read the given fact columns, optionally filtered by admission ``period`` or to inpatient stays."""

    def links(self, bridge: Table, *columns: str) -> DataFrame:
        """Read a bridge table for joining to facts. The result may include orphan rows."""
        return self.read(bridge, *columns)

    def whole(self) -> StarSchema:
        """Return the star schema including any archived months."""
        return self

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Read the business key, surrogate key and ``attributes`` of a dimension."""
        return self.read(dimension, dimension.member_id, dimension.key, *attributes)

    def resolve(
        self,
        rows: DataFrame,
        dimension: Dimension,
        *attributes: str,
        by: str | None = None,
    ) -> DataFrame:
        """Add a dimension's surrogate key and ``attributes``, looked up by business key.

        ``by`` is the business key column in ``rows``, if its name differs from the dimension's.
        Null or unmatched keys fall back to the unknown member's values.
        """
        join_keys = {by or dimension.member_id: dimension.member_id}
        defaults = {dimension.key: UNKNOWN_KEY} | {
            a: dimension.unknown.get(a) for a in attributes
        }
        return join_lookup(
            rows, self.members(dimension, *attributes), join_keys
        ).withColumns(
            {name: coalesce(name, lit(value)) for name, value in defaults.items()}
        )

    def describe(
        self,
        rows: DataFrame,
        dimension: Dimension,
        *attributes: str,
        by: str | None = None,
    ) -> DataFrame:
        """Add a dimension's ``attributes``, looked up by surrogate key.

        ``by`` is the surrogate key column in ``rows``, if its name differs from the dimension's.
        """
        if dimension is DIM_DATE and by is None and "month_key" in rows.columns:
            # Also join on month_key so that filters on any date attribute enable partition pruning.
            dates = self.read(DIM_DATE, "date_key", *attributes).withColumn(
                "month_key", expr(MONTH_KEY_SQL)
            )
            return rows.join(broadcast(dates), ["date_key", "month_key"])
        lookup = self.read(dimension, dimension.key, *attributes)
        if dimension.source is None:
            lookup = broadcast(
                lookup
            )  # The date and encounter type dimensions have a fixed size.
        return join_lookup(rows, lookup, {by or dimension.key: dimension.key})

    def identify(self, rows: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Add the business key of each of ``dimensions``, looked up by surrogate key."""
        for dimension in dimensions:
            rows = self.describe(rows, dimension, dimension.member_id)
        return rows
