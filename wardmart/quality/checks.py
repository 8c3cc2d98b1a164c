"""Generic data quality checks for duplicate keys, orphan rows and column rule violations.

Checks of the same kind and type signature share one scan per table and one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
)

from wardmart.functions.text import match_code
from wardmart.model.declarations import Field
from wardmart.operators.id_sets import IdSet
from wardmart.operators.sets import union_all
from wardmart.sources.literals import create_literal_df
from wardmart.sources.scratch import ScratchDir

Tables = Mapping[str, DataFrame]

PORTION = "_portion"
"""The partition id column of a table that has been repartitioned to bound its partition size."""


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on a table: numeric columns, plus at most one string or date column."""

    name: str
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """An integer column that references the key of a parent table."""

    table: str
    column: str
    parent: str


def duplicate_counts(
    tables: Tables, keys: Sequence[UniqueKey], tasks: int | None = None
) -> DataFrame:
    """Count checked rows, duplicated values, surplus rows and the maximum rows per value for each key.

    Rows with a null in the key are skipped. Integers are not cast to strings, which shuffles far fewer
    bytes. Nearly unique values gain nothing from map-side aggregation; if ``tasks`` is set, they are
    first repartitioned into that many partitions by the first key column.
    """
    stack_rows_by_signature: dict[tuple[str, ...], dict[str, list[str]]] = {}
    for check_id, key in enumerate(keys):
        dtypes = dict(tables[key.table].select(*key.columns).dtypes).values()
        signature = tuple(
            "bigint" if dtype in ("int", "bigint") else "string" for dtype in dtypes
        )
        stack_row = ", ".join(
            [
                str(check_id),
                *(
                    f"{dtype}({column})"
                    for dtype, column in zip(signature, key.columns)
                ),
            ]
        )
        stack_rows_by_signature.setdefault(signature, {}).setdefault(
            key.table, []
        ).append(stack_row)

    def count_rows_per_value(signature: tuple[str, ...]) -> DataFrame:
        columns = ["check", *(f"value_{i}" for i in range(len(signature)))]
        values_df = union_all(
            tables[table].selectExpr(_stack_sql(rows, columns))
            for table, rows in stack_rows_by_signature[signature].items()
        )
        values_df = (
            values_df.dropna().repartition(tasks, "value_0")
            if tasks
            else values_df.dropna()
        )
        return (
            values_df.groupBy(columns)
            .agg(count("*").alias("copies"))
            .select("check", "copies")
        )

    counts_df = (
        union_all(map(count_rows_per_value, stack_rows_by_signature))
        .groupBy("check")
        .agg(
            expr("sum(copies) AS checked_rows"),
            expr("count_if(copies > 1) AS duplicate_keys"),
            expr("sum(copies - 1) AS surplus_rows"),
            expr("max(copies) AS max_copies"),
        )
    )
    return _label_check_counts(counts_df, [{"check_name": key.name} for key in keys])


def find_duplicate_candidates(
    rows: DataFrame, group_col: str, place: str, scratch: ScratchDir
) -> DataFrame:
    """Return the ``rows`` of every ``group_col`` group that may contain a duplicate ``place`` value.

    Both columns must be integers. Each value sets one bit of a 64-bit mask, so a group is reduced to
    one row before the shuffle. A group with as many set bits as values has no duplicates.
    """
    bit_count_sql = f"bit_count(bit_or(shiftleft(1L, int({place} & 63))))"
    groups_df = rows.groupBy(group_col).agg(
        expr(f"count({place}) > {bit_count_sql} AS _is_suspect")
    )
    return IdSet(groups_df.where("_is_suspect"), group_col, scratch).inside(rows)


def orphan_counts(
    child_tables: Tables,
    parent_keys: Tables,
    keys: Sequence[ForeignKey],
    tasks: int | None = None,
) -> DataFrame:
    """Count child rows, null rows, orphan rows and distinct orphan ids for each foreign key.

    ``parent_keys`` holds one single-column DataFrame per parent. Instead of being joined, parents and
    children are unioned and grouped by value, so skewed or null values are pre-aggregated before the
    shuffle. Each foreign key has a slot in its parent's array of counts.

    If ``tasks`` is set, the aggregation uses that many partitions, and ``child_tables`` are
    pre-aggregated by :data:`PORTION`.
    """
    check_ids_by_parent: dict[str, list[int]] = {}
    for check_id, key in enumerate(keys):
        check_ids_by_parent.setdefault(key.parent, []).append(check_id)
    parents = list(check_ids_by_parent)

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_rows = [
            f"{parents.index(key.parent)}, {check_ids_by_parent[key.parent].index(check_id)}, bigint({key.column})"
            for check_id, key in enumerate(keys)
            if key.table == table
        ]
        stack_expr = _stack_sql(stack_rows, ["parent", "slot", "value"])
        if not tasks:
            return child_tables[table].selectExpr(stack_expr, "1L AS count")
        return (
            child_tables[table]
            .selectExpr(PORTION, stack_expr)
            .groupBy(PORTION, "parent", "slot", "value")
            .count()
        )

    parent_key_dfs = [
        parent_keys[parent]
        .toDF("id")
        .selectExpr(f"{i} AS parent", "-1 AS slot", "id AS value", "1L AS count")
        for i, parent in enumerate(parents)
    ]
    slots = range(max(map(len, check_ids_by_parent.values())))
    check_ids_sql = ", ".join(
        f"array({', '.join(map(str, check_ids))})"
        for check_ids in check_ids_by_parent.values()
    )
    is_orphan = "value IS NOT NULL AND NOT is_known"
    child_key_dfs = [
        unpivot_foreign_keys(table).drop(PORTION)
        for table in dict.fromkeys(key.table for key in keys)
    ]
    values_df = union_all([*child_key_dfs, *parent_key_dfs])
    counts_df = (
        (values_df.repartition(tasks, "parent", "value") if tasks else values_df)
        .groupBy("parent", "value")
        .agg(
            expr("bool_or(slot = -1) AS is_known"),
            array(*(expr(f"sum(IF(slot = {slot}, count, 0))") for slot in slots)).alias(
                "counts"
            ),
        )
        .selectExpr(
            "parent", "value", "is_known", "posexplode(counts) AS (slot, copies)"
        )
        .where("copies > 0")
        .groupBy(expr(f"array({check_ids_sql})[parent][slot] AS check"))
        .agg(
            expr("sum(copies) AS child_rows"),
            expr("sum(copies) FILTER (WHERE value IS NULL) AS null_rows"),
            expr(f"sum(copies) FILTER (WHERE {is_orphan}) AS orphan_rows"),
            expr(f"count_if({is_orphan}) AS orphan_ids"),
        )
    )
    labels = [
        {
            "child_table": key.table,
            "child_column": key.column,
            "parent_table": key.parent,
        }
        for key in keys
    ]
    return _label_check_counts(counts_df, labels)


def has_orphans(
    child_tables: Tables,
    parent_keys: Tables,
    keys: Sequence[ForeignKey],
    scratch: ScratchDir,
) -> bool:
    """Return whether :func:`orphan_counts` would find any orphans, without shuffling the child rows."""
    parent_indexes = {parent: i for i, parent in enumerate(parent_keys)}

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_rows = [
            f"{parent_indexes[key.parent]}, bigint({key.column})"
            for key in keys
            if key.table == table
        ]
        return (
            child_tables[table]
            .selectExpr(_stack_sql(stack_rows, ["parent", "value"]))
            .dropna()
        )

    parent_keys_df = union_all(
        ids_df.toDF("id").selectExpr(
            f"{parent_indexes[parent]} AS parent", "bigint(id) AS value"
        )
        for parent, ids_df in parent_keys.items()
    )
    child_keys_df = union_all(
        map(unpivot_foreign_keys, dict.fromkeys(key.table for key in keys))
    )
    return (
        IdSet(parent_keys_df, "value", scratch, per="parent")
        .outside(child_keys_df)
        .count()
        > 0
    )


def count_rule_violations(
    tables: Tables, fields: Mapping[str, Iterable[Field]]
) -> DataFrame:
    """Count checked and failing rows per table, column and declared rule (required, length or code)."""

    def audit_table(table: str) -> DataFrame:
        rules = [
            (field.name, *rule)
            for field in fields[table]
            for rule in _build_rule_checks(field)
        ]
        counts_df = tables[table].agg(
            count("*").alias("checked_rows"),
            array(*(count_if(is_violation) for _, _, is_violation in rules)).alias(
                "failing"
            ),
        )
        stack_rows = [
            f"'{name}', '{rule}', failing[{i}]"
            for i, (name, rule, _) in enumerate(rules)
        ]
        return counts_df.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, rule, failing_rows)",
            "checked_rows",
        )

    audits_df = union_all(audit_table(table) for table in fields)
    return audits_df.select(
        "table_name", "column_name", "rule", "checked_rows", "failing_rows"
    )


def _build_rule_checks(field: Field) -> Iterator[tuple[str, Column]]:
    if field.required:
        yield "required", isnull(field.name)
    if field.max_length:
        yield "length", expr(f"length({field.name}) > {field.max_length}")
    if field.codes:
        yield "code", isnotnull(field.name) & isnull(
            match_code(field.name, field.codes)
        )


def _stack_sql(stack_rows: Sequence[str], columns: Sequence[str]) -> str:
    return (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(columns)})"
    )


def _label_check_counts(
    counts_df: DataFrame, labels: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Return one labeled row per check, filling in zeros for checks that had no input rows."""
    schema = ", ".join(["check int", *(f"{name} string" for name in labels[0])])
    rows = [{"check": check_id, **label} for check_id, label in enumerate(labels)]
    checks_df = create_literal_df(counts_df.sparkSession, schema, rows)
    return checks_df.join(broadcast(counts_df), "check", "left").drop("check").fillna(0)
