"""Lossless CSV dumps of source tables, read back without schema inference."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, expr, inline, struct

from wardmart.model.declarations import Field, Table

# RFC 4180 with a header. Null is written as an empty field, and the empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text_dump(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder of CSV files that :func:`read_text_dump` reads back losslessly."""
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    rows.write.options(**_CSV_OPTIONS, **timestamp_options).csv(path)


@dataclass(frozen=True)
class TextDump:
    """A CSV dump read as raw string columns (``text``), together with its target ``table``."""

    text: DataFrame
    table: Table

    def conformed(self) -> DataFrame:
        """Cast the rows to the declared schema, using defaults for columns missing from the dump.

        Rows with a value that cannot be cast are dropped; :meth:`cast_failures` lists them.
        """
        any_cast_failed = (
            " OR ".join(_cast_failure_sql(field) for field in self._typed_fields())
            or "false"
        )
        return self.table.conform(self.text.where(f"NOT ({any_cast_failed})"))

    def cast_failures(self) -> DataFrame:
        """Return one row per value that cannot be cast, along with its full source row."""
        failure_exprs = [
            f"IF({_cast_failure_sql(field)}, struct('{field.name}', '{field.spark_type}', {field.name} || ''), NULL)"
            for field in self._typed_fields()
        ]
        failure_type = "struct<column_name string, declared_type string, value string>"
        failures = array_compact(
            expr(f"CAST(array({', '.join(failure_exprs)}) AS array<{failure_type}>)")
        )
        return self.text.select(
            inline(failures), struct(*self.text.columns).alias("source_row")
        )

    def _typed_fields(self) -> list[Field]:
        dump_columns = set(self.text.columns)
        return [
            f
            for f in self.table.fields
            if f.name in dump_columns and f.spark_type != "string"
        ]


def read_text_dump(spark: SparkSession, path: str, table: Table) -> TextDump:
    """Read a CSV file or folder whose header contains a subset of the columns of ``table``.

    Values may span lines, so files are not splittable and large dumps should consist of many files.
    A record with too few or too many fields fails the read, since none of its values can be trusted.
    """
    # Spark reads nullValue as null even when it is quoted, so use a value that never occurs in the data.
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    reader = spark.read.options(**_CSV_OPTIONS, **options)
    raw_df = reader.csv(path)
    if raw_df.columns[-1].endswith("\r"):
        raw_df = reader.option("lineSep", "\r\n").csv(path)
    return TextDump(raw_df, table)


def _cast_failure_sql(field: Field) -> str:
    return f"({field.name} IS NOT NULL AND try_cast({field.name} AS {field.spark_type}) IS NULL)"
