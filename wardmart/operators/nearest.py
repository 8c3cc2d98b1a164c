"""Nearest-in-time lookups and as-of joins using a single ordered pass instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardmart.operators.ordered import PrecedingLastValue, with_running_values


def find_nearest_in_time(
    rows: DataFrame,
    by: str,
    row_id: str,
    origin_col: str,
    target_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """For each row, find the other row with the same key whose ``target_col`` is nearest to its ``origin_col``.

    Searches strictly backward in time, or strictly forward if ``forward`` is set; ties go to the
    smallest id. Returns ``row_id``, ``nearest_id`` and ``nearest_time`` for the rows that have
    a match. ``row_id`` must be a unique integer, and null keys never match.

    Each row is unpivoted into an origin event and a target event, and one ordered pass per key
    forward-fills the last target. A row whose own target lies in the search direction from its
    origin may match itself. The correct match is then the one found from its target event, so both
    of its events produce a candidate and the nearer one is kept.
    """
    # At equal times, origins sort first to keep the search strict, and smaller ids sort last to win ties.
    event_order, tiebreaker = (
        ("NOT _is_target", row_id) if forward else ("_is_target", f"~{row_id}")
    )
    events_df = (
        rows.where(f"{by} IS NOT NULL")
        .selectExpr(
            by,
            row_id,
            f"{target_col} {'>' if forward else '<'} {origin_col} AS _sees_itself",
            f"stack(2, {origin_col}, false, {target_col}, true) AS (_time, _is_target)",
        )
        .where("_time IS NOT NULL")
        .selectExpr("*", f"{event_order} AS _turn", f"{tiebreaker} AS _tie")
    )
    last_target_values = {
        "nearest_id": PrecedingLastValue(expr(f"IF(_is_target, {row_id}, NULL)")),
        "nearest_time": PrecedingLastValue(expr("IF(_is_target, _time, NULL)")),
    }
    filled_df = with_running_values(
        events_df,
        by,
        ["_time", "_turn", "_tie"],
        last_target_values,
        descending=forward,
        row_id=row_id,
    )
    nearest_agg = "min_by" if forward else "max_by"
    return (
        filled_df.where(f"nearest_id != {row_id} AND (NOT _is_target OR _sees_itself)")
        .groupBy(row_id)
        .agg(
            *(
                expr(f"{nearest_agg}({name}, _time) AS {name}")
                for name in last_target_values
            )
        )
    )


def join_as_of(
    rows: DataFrame,
    states_df: DataFrame,
    *,
    by: str,
    row_id: str,
    moment: str,
    valid_from: str,
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the ``columns`` of the state in effect at each row's ``moment``.

    ``states_df`` has one row per key and ``valid_from``, where null means an unbounded start. The struct
    is null before a key's first state. Rows and states are unioned and sorted together, so the cost is
    the sum of their counts; a join on the key with a date range would cost their product.
    """
    state_events_df = states_df.where(f"{by} IS NOT NULL").selectExpr(
        by, f"{valid_from} AS {moment}", f"struct({', '.join(columns)}) AS _state"
    )
    # States have a null row id and nulls sort first, so a state applies to rows on its own start date.
    timeline_df = rows.unionByName(state_events_df, allowMissingColumns=True)
    filled_df = with_running_values(
        timeline_df, by, [moment, row_id], {name: PrecedingLastValue("_state")}
    )
    return filled_df.where("_state IS NULL").drop("_state")
