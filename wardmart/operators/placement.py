"""Co-partition tables so that one shuffle serves both a join by id and a write partitioned by group.

A join by id spreads each group, such as a month, across all tasks, so writing few files per group
requires a second shuffle of the much wider joined rows. Instead, a broadcast directory with one byte per
id maps each table's rows to their group up front, so one shuffle serves the join and the output layout.
The directory only affects partitioning. No result depends on it, and it is skipped if it is too large.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardmart.operators.id_sets import block_id_sql
from wardmart.session import estimate_task_count
from wardmart.sources.scratch import ScratchDir

TASK = "_task"
# A block of 1,024 consecutive ids takes up to 1.2 kB in memory.
MAX_DIRECTORY_BLOCKS = 100_000
_MAX_GROUPS = 256


def get_colocation_keys(rows: DataFrame, column: str) -> list[str]:
    """Return the keys to group or join on instead of ``column``, so pre-partitioned ``rows`` are not reshuffled."""
    return [column, TASK] if TASK in rows.columns else [column]


class GroupPartitioner:
    """Assign each id in the integer ``column`` to a partition so that each group of ``rows`` spans few partitions.

    ``group_col`` is a non-null, low-cardinality integer column. Partitions are sized for ``rows_per_id`` rows per id.
    If ``keeps_groups`` is false, ids are hash-partitioned regardless of their group.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        group_col: str,
        scratch: ScratchDir,
        rows_per_id: int = 1,
    ):
        group_sizes = dict(sorted(rows.groupBy(group_col).count().collect()))
        (num_blocks,) = rows.selectExpr(
            f"approx_count_distinct({block_id_sql(column)})"
        ).first()
        self._column = column
        self._sizes = list(group_sizes.values())
        self._tasks = estimate_task_count(
            rows.sparkSession, sum(self._sizes) * rows_per_id
        )
        self.keeps_groups = (
            0 < len(group_sizes) <= _MAX_GROUPS and num_blocks <= MAX_DIRECTORY_BLOCKS
        )
        self._directory = (
            scratch.stage(_directory(rows, column, group_col, list(group_sizes)))
            if self.keeps_groups
            else None
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the :data:`TASK` partition id column to ``rows`` and repartition by it."""
        return self.assign(rows).repartitionById(self._tasks, TASK)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the :data:`TASK` partition id column without shuffling."""
        hash_partition_sql = f"pmod(xxhash64(bigint({self._column})), {self._tasks})"
        if not self.keeps_groups:
            return rows.withColumn(TASK, expr(f"int({hash_partition_sql})"))
        # Give groups consecutive offset ranges and split the total evenly. A group that fits in one partition is not split.
        total_rows = sum(self._sizes)
        block_sql = block_id_sql(self._column)
        starts_sql = ", ".join(
            f"{start}L" for start in accumulate(self._sizes, initial=0)
        )
        widths_sql = ", ".join(
            f"{size if size * self._tasks > total_rows else 1}L" for size in self._sizes
        )
        group_index_sql = f"get(_groups, int({self._column} & 1023)) + 128"
        offset_sql = f"get(array({starts_sql}), {group_index_sql}) + pmod(xxhash64({block_sql}), get(array({widths_sql}), {group_index_sql}))"
        partition_id = expr(
            f"int(coalesce(({offset_sql}) * {self._tasks} DIV {total_rows}, {hash_partition_sql}))"
        )
        joined_df = rows.join(
            broadcast(self._directory), expr(f"{block_sql} = _block"), "left"
        )
        return joined_df.withColumn(TASK, partition_id).drop("_block", "_groups")


def _directory(
    rows: DataFrame, column: str, group_col: str, groups: list[int]
) -> DataFrame:
    """Encode each id's index in ``groups`` as a signed byte, per block. Unused ids are backfilled from the next id."""
    group_index_sql = (
        f"array_position(array({', '.join(map(str, groups))}), {group_col}) - 1"
    )
    entries = expr(
        f"sort_array(collect_set(int(({column} & 1023) * 256 + {group_index_sql}))) AS _entries"
    )
    blocks_df = (
        rows.dropna(subset=column)
        .groupBy(expr(f"{block_id_sql(column)} AS _block"))
        .agg(entries)
    )
    run_length_sql = (
        "shiftright(entry, 8) - coalesce(shiftright(get(_entries, n - 1), 8), -1)"
    )
    runs_sql = f"transform(_entries, (entry, n) -> array_repeat(tinyint((entry & 255) - 128), {run_length_sql}))"
    return blocks_df.selectExpr("_block", f"flatten({runs_sql}) AS _groups")
