"""Classes for declaring warehouse table schemas.

Parquet stores types but not defaults, lengths or keys. Declaring them once lets loads apply the
defaults and audits validate the remaining constraints.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

_SIZED_STRING_PATTERN = re.compile(r"(?:var)?char\((\d+)\)")


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL literal; ``parent`` is the table a foreign key references."""

    name: str
    declared_type: str
    required: bool = False
    default: str | None = None
    codes: Collection[str] = ()
    parent: str | None = None

    @property
    def max_length(self) -> int | None:
        length_match = _SIZED_STRING_PATTERN.fullmatch(self.declared_type)
        return int(length_match[1]) if length_match else None

    @property
    def spark_type(self) -> str:
        """The Spark storage type. Strings are never truncated; the column audit counts overlong values."""
        return "string" if self.max_length else self.declared_type


def boolean_field(name: str, default: bool = False) -> Field:
    """Define a boolean column with a default value."""
    return Field(name, "boolean", default=str(default).lower())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Without ``fields``, the schema comes from the DataFrame being written.

    Rows are sorted by ``sort_by`` within each partition, or globally if the table is unpartitioned.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: str | None = None
    unique: tuple[tuple[str, ...], ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.spark_type}" for column in self.fields)

    def only(self, *columns: str) -> Table:
        """Return a copy of this definition projected to ``columns``, for loads that need only those."""
        return replace(
            self,
            fields=tuple(column for column in self.fields if column.name in columns),
            key=self.key if self.key in columns else None,
            unique=tuple(key for key in self.unique if set(key) <= set(columns)),
            sort_by=tuple(name for name in self.sort_by if name in columns),
        )

    def conform(self, rows: DataFrame, *, fill_nulls: bool = False) -> DataFrame:
        """Select and cast ``rows`` to the declared schema, using defaults for missing columns.

        Nulls in existing columns are preserved unless ``fill_nulls`` is set.
        """
        input_columns = set(rows.columns)

        def build_expr(column: Field) -> str:
            if column.name not in input_columns:
                if column.required and column.default is None:
                    raise ValueError(
                        f"{self.name}.{column.name} is required and has no default"
                    )
                return column.default or "NULL"
            if fill_nulls and column.default:
                return f"coalesce({column.name}, {column.default})"
            return column.name

        return rows.selectExpr(
            *(
                f"CAST({build_expr(c)} AS {c.spark_type}) AS {c.name}"
                for c in self.fields
            )
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table definition.

    ``source`` is the source table name and ``member_id`` the business key column. ``unknown`` holds
    the attribute values, excluding key and id, of the unknown member used for unmatched lookups.
    """

    source: str | None = None
    member_id: str | None = None
    unknown: Mapping[str, object] = field(default_factory=dict)
