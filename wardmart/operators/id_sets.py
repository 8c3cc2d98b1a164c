"""Filter a large table by id without shuffling it.

A list of a few million ids is too large to broadcast, and a plain semi-join then shuffles every row
of the table in order to keep a few. This module packs adjacent ids into bitmap blocks, so any
number of surrogate keys or serial ids take little more than one bit per id in their range.
The bitmaps are exact for all integers. Blocks are counted first and broadcast only if there are few enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, count, expr

from wardmart.operators.joins import join_lookup
from wardmart.sources.scratch import ScratchDir

BLOCK_SCHEMA = "_block bigint, _words array<bigint>"
# A block takes about 200 bytes in memory.
MAX_BROADCAST_BLOCKS = 300_000
_WORDS = 16


def block_id_sql(column: str) -> str:
    return f"shiftright(bigint({column}), 10)"


def bitmap_words_sql(column: str) -> list[str]:
    """Return SQL for each 64-bit word of a bitmap block containing only the id in ``column``."""
    return [
        f"IF({_word_index_sql(column)} = {i}, shiftleft(1L, int({column} & 63)), 0L)"
        for i in range(_WORDS)
    ]


def block_join_condition(column: str) -> str:
    """Return the SQL condition that joins a row to the bitmap block containing its id."""
    return f"{block_id_sql(column)} = _block AND getbit(_words[{_word_index_sql(column)}], int({column} & 63)) = 1"


def can_broadcast(num_blocks: int) -> bool:
    return num_blocks <= MAX_BROADCAST_BLOCKS


def pack_ids(rows: DataFrame, column: str, *by: str) -> DataFrame:
    """Pack the non-null ids in ``column`` into bitmap blocks, grouped by the ``by`` columns."""
    words_sql = ", ".join(f"bit_or({word})" for word in bitmap_words_sql(column))
    grouped = rows.dropna(subset=column).groupBy(
        expr(f"{block_id_sql(column)} AS _block"), *by
    )
    return grouped.agg(expr(f"array({words_sql}) AS _words"))


def unpack_ids(blocks_df: DataFrame, column: str, *by: str) -> DataFrame:
    """Expand bitmap blocks built by :func:`pack_ids` back into distinct rows."""
    offsets_sql = f"filter(sequence(0, {_WORDS * 64 - 1}), n -> getbit(_words[shiftright(n, 6)], n & 63) = 1)"
    return blocks_df.selectExpr(
        f"explode(transform({offsets_sql}, n -> shiftleft(_block, 10) + n)) AS {column}",
        *by,
    )


class IdSet:
    """The ids in an integer ``column`` of ``rows``, used to filter other DataFrames on the same column.

    If ``per`` names a column, a separate set is kept for each of its values.
    """

    def __init__(
        self, rows: DataFrame, column: str, scratch: ScratchDir, per: str | None = None
    ):
        self._columns = [column, per] if per else [column]
        observation = Observation()
        self._ids = rows.select(*self._columns)
        self._blocks = scratch.stage(
            pack_ids(self._ids, *self._columns).observe(
                observation, count("*").alias("blocks")
            )
        )
        self._fits = can_broadcast(observation.get["blocks"])

    def inside(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose id is null or not in the set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._fits:
            return join_lookup(rows, self._ids.distinct(), self._columns, how)
        column, *group_cols = self._columns
        blocks_df = self._blocks.withColumnsRenamed(dict.fromkeys(group_cols, "_per"))
        join_condition = " AND ".join(
            [block_join_condition(column), *(f"{name} = _per" for name in group_cols)]
        )
        return rows.join(broadcast(blocks_df), expr(join_condition), how)


def _word_index_sql(column: str) -> str:
    return f"int(shiftright({column}, 6) & {_WORDS - 1})"
