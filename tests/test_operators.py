"""The table operators against brute force, on the ordinary path and with hot keys split."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import ceil
from random import Random

import pytest

from tests.support import (
    create_large_scale_session,
    parse_timestamp,
    collect_multiset,
    create_df,
    collect_tuples,
)
from wardmart.operators.allocation import allocate_amount
from wardmart.operators.chains import label_chains
from wardmart.operators.joins import join_within_days, join_many_to_many, join_lookup
from wardmart.operators.keys import assign_keys, derive_child_key
from wardmart.operators.nearest import join_as_of, find_nearest_in_time
from wardmart.operators.ordered import (
    PrecedingLastValue,
    RowNumber,
    PrecedingSum,
    rank_descending,
    with_running_values,
)
from wardmart.operators.quantiles import compute_exact_percentiles
from wardmart.operators.unique_insert import insert_ignore
from wardmart.sources.scratch import ScratchDir

STAYS_SCHEMA = "id bigint, key bigint, start timestamp_ntz, stop timestamp_ntz"
ONE_MONTH = timedelta(days=30)


@pytest.fixture(scope="module", params=["ordinary", "hot keys split"])
def session(request, spark):
    return spark if request.param == "ordinary" else create_large_scale_session(spark)


def generate_skewed_key(rng: Random) -> int | None:
    return rng.choice([1, 1, 1, None, None, *rng.choices(range(2, 30), k=4)])


def generate_random_stays(seed: int, count: int = 300) -> list[tuple]:
    """Generate random stays, including overlapping, nested, adjacent, open and negative-length intervals."""
    rng = Random(seed)
    stays = []
    for stay_id in rng.sample(range(-count, count), count):
        start = parse_timestamp("1965-01-01") + timedelta(days=10 * rng.randrange(400))
        duration_days = rng.choice([None, -40, -10, 0, 10, 10, 20, 25, 300])
        stop = None if duration_days is None else start + timedelta(days=duration_days)
        stays.append((stay_id, generate_skewed_key(rng), start, stop))
    return stays


def links(stays: list[tuple]) -> list[tuple[int, int]]:
    return [
        (stay_id, other_id)
        for stay_id, key, _, stop in stays
        for other_id, other_key, start, _ in stays
        if key is not None
        and key == other_key
        and stop
        and stop < start <= stop + ONE_MONTH
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_values_match_brute_force(session, descending):
    rng = Random(2)
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([None, 1, 2, 2, 2]),
            row_id,
            rng.choice([None, None, 5, -2]),
        )
        for row_id in range(600)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or 0, row[2]), reverse=descending):
        preceding = values_by_key[row[0]]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                *row,
                len(preceding) + 1,
                sum(non_null),
                non_null[-1] if non_null else None,
            )
        )
        preceding.append(row[3])

    running_values = {
        "n": RowNumber(),
        "sum": PrecedingSum("v"),
        "last": PrecedingLastValue("v"),
    }
    df = create_df(session, "key bigint, t int, id bigint, v bigint", rows)
    assert collect_multiset(
        with_running_values(
            df, "key", ["t", "id"], running_values, descending=descending
        )
    ) == collect_multiset(expected)


def test_ties_share_a_rank(session):
    rng = Random(3)
    rows = [(rng.choice("aaab"), rng.randrange(150)) for _ in range(300)]
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    ranked_df = rank_descending(
        create_df(session, "g string, v int", rows), "g", "v", "rank"
    )
    assert collect_multiset(ranked_df) == collect_multiset(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_find_nearest_in_time_matches_brute_force(session, forward):
    stays = generate_random_stays(seed=4)
    origin_idx, target_idx, sign = (3, 2, 1) if forward else (2, 3, -1)
    expected = []
    for row in stays:
        candidates = [
            ((other[target_idx] - row[origin_idx]) * sign, other[0], other[target_idx])
            for other in stays
            if other is not row and row[1] is not None and other[1] == row[1]
            if row[origin_idx] and other[target_idx]
        ]
        eligible = [candidate for candidate in candidates if candidate[0] > timedelta()]
        expected += [(row[0], *min(eligible)[1:])] if eligible else []

    df = create_df(session, STAYS_SCHEMA, stays)
    time_cols = df.columns[origin_idx], df.columns[target_idx]
    assert collect_multiset(
        find_nearest_in_time(df, "key", "id", *time_cols, forward=forward)
    ) == collect_multiset(expected)


def test_join_within_days_returns_each_pair_once(session):
    stays = generate_random_stays(seed=5)
    df = create_df(session, STAYS_SCHEMA, stays)
    earlier_df = df.selectExpr("id AS one", "key", "stop")
    later_df = df.drop("stop")
    pairs_df = join_within_days(
        earlier_df, later_df, "key", "stop", "start", 30, row_id="id"
    )
    assert collect_multiset(pairs_df, "one", "id") == collect_multiset(links(stays))


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_label_chains_matches_connected_components(spark, seed):
    stays = generate_random_stays(seed)
    chain_by_id = {stay_id: frozenset([stay_id]) for stay_id, *_ in stays}
    for src_id, dst_id in links(stays):
        merged = chain_by_id[src_id] | chain_by_id[dst_id]
        chain_by_id.update(dict.fromkeys(merged, merged))

    key_by_id = {stay_id: key for stay_id, key, *_ in stays}
    actual = defaultdict(set)
    for stay_id, chain in collect_tuples(
        label_chains(
            create_df(spark, STAYS_SCHEMA, stays), "key", "id", "start", "stop", 30
        )
    ):
        actual[key_by_id[stay_id], chain].add(stay_id)
    expected = {chain for chain in chain_by_id.values() if len(chain) > 1}
    assert {frozenset(chain) for chain in actual.values() if len(chain) > 1} == expected
    assert len(expected) > 5


def test_label_chains_handles_very_long_chain(spark):
    starts = [
        parse_timestamp("1900-01-01") + timedelta(days=31 * i) for i in range(1_500)
    ]
    stays = [(i, 1, start, start + timedelta(days=1)) for i, start in enumerate(starts)]
    labels_df = label_chains(
        create_df(spark, STAYS_SCHEMA, stays), "key", "id", "start", "stop", 30
    )
    assert list(collect_multiset(labels_df, "chain").values()) == [1_500]


def test_join_as_of_includes_version_effective_on_same_day(session):
    rng = Random(9)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(40)]
    versions = [(1, day, day.day) for day in days[5::3]] + [
        (2, None, -1),
        (2, days[20], None),
    ]
    rows = [
        (row_id, generate_skewed_key(rng), rng.choice(days)) for row_id in range(400)
    ]
    expected = []
    for row_id, key, day in rows:
        matches = [
            {"v": v}
            for k, valid_from, v in versions
            if k == key and (valid_from or day) <= day
        ]
        expected.append((row_id, matches[-1] if matches else None))

    joined_df = join_as_of(
        create_df(session, "id bigint, key bigint, day date", rows),
        create_df(session, "key bigint, since date, v int", versions),
        by="key",
        row_id="id",
        moment="day",
        valid_from="since",
        columns=["v"],
        name="state",
    )
    assert collect_tuples(joined_df.orderBy("id"), "id", "state") == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_keys_are_consecutive_regardless_of_partitioning(session, partitions):
    ids = Random(10).sample(range(-(10**12), 10**12), 500)
    rows = [(member_id, None) for member_id in ids] + [(2**62, 17), (None, None)]
    members_df = create_df(session, "id bigint, key bigint", rows).repartition(
        partitions
    )
    expected = [
        (member_id, key) for key, member_id in enumerate(sorted(ids), start=41)
    ] + rows[-2:]
    with ScratchDir(session) as scratch:
        assert collect_multiset(
            assign_keys(members_df, "key", ["id"], scratch, last_key=40)
        ) == collect_multiset(expected)


def test_child_keys_are_unique_and_raise_on_overflow(spark):
    rows = [
        (parent, position) for parent in range(1, 70) for position in range(1, 70)
    ] + [(2**25, 2**31 - 1), (2**55, 3)]
    keys = collect_multiset(
        create_df(spark, "parent bigint, place int", rows).select(
            derive_child_key("parent", "place").alias("key")
        )
    )
    assert len(keys) == len(rows) and min(keys) > (0,)
    with pytest.raises(Exception, match="does not fit"):
        create_df(spark, "parent bigint, place int", [(2**55, 9)]).select(
            derive_child_key("parent", "place")
        ).collect()


def test_exact_percentiles_match_brute_force(session):
    rng = Random(13)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(300)) for _ in range(900)] + [
        (3, 5),
        (3, None),
        (4, None),
    ]
    groups = {
        key: sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        for key in (1, 2, 3)
    }
    expected = [
        (key, len(v), *(v[ceil(len(v) * p / 100) - 1] for p in (25, 50, 100)))
        for key, v in groups.items()
    ]
    percentiles = {"low": 25, "middle": 50, "top": 100}
    df = create_df(session, "key bigint, value int", rows)
    assert collect_multiset(
        compute_exact_percentiles(df, "key", "value", percentiles, "n")
    ) == collect_multiset(expected)


def test_join_lookup_handles_null_and_extreme_keys_without_collisions(session):
    keys = [None, 0, -1, 2**63 - 1, -(2**63), 5]
    df = create_df(session, "id bigint", [(key,) for key in keys])
    lookup_df = create_df(
        session, "other bigint, name string", [(key, str(key)) for key in keys[:-1]]
    )
    expected = [(key, None if key in (None, 5) else str(key)) for key in keys]
    assert collect_multiset(
        join_lookup(df, lookup_df, {"id": "other"})
    ) == collect_multiset(expected)


def test_salted_many_to_many_join_does_not_drop_or_duplicate_rows(session):
    rng = Random(11)
    left_rows = [(generate_skewed_key(rng), i) for i in range(30)]
    right_rows = [(generate_skewed_key(rng), i) for i in range(300)]
    dfs = create_df(session, "key bigint, a int", left_rows), create_df(
        session, "key bigint, b bigint", right_rows
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key is not None and key == right_key
    ]
    assert collect_multiset(join_many_to_many(*dfs, "key", "b")) == collect_multiset(
        expected
    )


def test_allocate_amount_assigns_remainder_to_first_row(session):
    amounts = [
        (1, Decimal("1.00")),
        (2, Decimal("-0.05")),
        (3, Decimal("7.77")),
        (4, Decimal("2.50")),
    ]
    rows = [
        (1, 3),
        (1, 1),
        (1, 2),
        (2, -1),
        (2, 0),
        (9, 1),
        *((4, position) for position in range(200)),
    ]
    amounts_df = create_df(session, "key bigint, amount decimal(12,2)", amounts)
    links_df = create_df(session, "key bigint, place int", rows)
    allocated_df = allocate_amount(
        amounts_df, links_df, "key", "amount", ["place"], {"place": 0}
    )
    expected = [
        (1, 1, "0.34"),
        (1, 2, "0.33"),
        (1, 3, "0.33"),
        (2, -1, "-0.03"),
        (2, 0, "-0.02"),
    ]
    expected += [
        (3, 0, "7.77"),
        (4, 0, "0.51"),
        *((4, position, "0.01") for position in range(1, 200)),
    ]
    actual = collect_multiset(allocated_df, "key", "place", "allocated_amount")
    assert actual == collect_multiset(
        (key, position, Decimal(share)) for key, position, share in expected
    )


@pytest.mark.parametrize("length", [80, 1_500])
def test_insert_ignore_resolves_long_conflict_chains(spark, length):
    rng = Random(12)
    chained_conflicts = [(100 + i // 2, f"s{(i + 1) // 2}") for i in range(length)]
    hot_key_conflicts = [
        (rng.choice([1, rng.randrange(30)]), f"c{rng.randrange(30)}") for _ in range(90)
    ]
    candidates = [
        (*values, insert_order)
        for insert_order, values in enumerate(chained_conflicts + hot_key_conflicts)
    ]
    target_rows = [(2, "c3", -1)]
    for row in candidates:
        if all(
            row[0] != existing[0] and row[1] != existing[1] for existing in target_rows
        ):
            target_rows.append(row)

    schema = "a bigint, b string, turn int"
    target_df = create_df(spark, schema, target_rows[:1])
    candidates_df = create_df(spark, schema, candidates[::-1] * 2)
    with ScratchDir(spark) as scratch:
        inserted_df = insert_ignore(
            target_df, candidates_df, ["a", "b"], ["turn"], scratch
        )
        assert collect_multiset(inserted_df) == collect_multiset(target_rows[1:])
