"""Tests that rows are co-located in the tasks that write their month, with identical output when they cannot be."""

from __future__ import annotations

import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from wardmart.model import clinical, tables
from wardmart.operators import placement
from wardmart.operators.placement import TASK, GroupPartitioner
from wardmart.plans.common import REPORTING_DAY, derive_star, run_initial_batch
from wardmart.sources.extracts import Extract
from wardmart.sources.scratch import ScratchDir
from wardmart.warehouse import fact_loads
from wardmart.warehouse.store import Warehouse


def test_large_group_is_split_and_small_groups_stay_in_one_partition(
    spark, monkeypatch
):
    monkeypatch.setattr("wardmart.session.ROWS_PER_TASK", 10_000)
    df = spark.range(-40_000, 40_000).selectExpr(
        "id * 3 AS id", "int(IF(id % 2 = 0, 0, pmod(id, 199))) AS month"
    )
    with ScratchDir(spark) as scratch:
        partitioned_df = (
            GroupPartitioner(df, "id", "month", scratch)
            .deal(df)
            .selectExpr("month", "spark_partition_id() AS task")
        )
        counts = collect_tuples(partitioned_df.groupBy("month", "task").count())
    small_months = [month for month, _, _ in counts if month]
    assert (
        sorted(small_months) == list(range(1, 199))
        and len(counts) - len(small_months) >= 4
    )
    assert (
        sum(size for *_, size in counts) == 80_000
        and max(size for *_, size in counts) < 20_000
    )


@pytest.mark.parametrize("most_blocks", [0, 100])
def test_known_and_unknown_ids_each_map_to_one_partition(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(placement, "MAX_DIRECTORY_BLOCKS", most_blocks)
    known_rows = [
        (None, 1),
        (-(2**63), 1),
        (-1, 2),
        (5, 1),
        (5, 3),
        (1023, 2),
        (2**63 - 1, 3),
    ]
    ids = [(id_,) for id_ in (*dict(known_rows), 4, 6, 1024, 2**40)] * 2
    with ScratchDir(spark) as scratch:
        partitioner = GroupPartitioner(
            create_df(spark, "id bigint, month int", known_rows), "id", "month", scratch
        )
        assignments = collect_tuples(
            partitioner.deal(create_df(spark, "id bigint", ids)), "id", TASK
        )
    assert partitioner.keeps_groups == (most_blocks > 0)
    assert collect_multiset((id_,) for id_, _ in assignments) == collect_multiset(
        ids
    ) and len(set(assignments)) == len(set(ids))


@pytest.mark.parametrize("most_members", [0, 1000])
def test_facts_and_bridges_are_rebalanced_only_after_non_broadcast_lookup(
    spark, awkward_dir, tmp_path, monkeypatch, write_plans, most_members
):
    monkeypatch.setattr("wardmart.warehouse.store.MAX_BROADCAST_MEMBERS", most_members)
    session = spark.newSession()
    bridge = tables.PROCEDURE_BRIDGE
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = Extract(session, awkward_dir)
    columns = (
        "encounter_id",
        "month_key",
        "allowed_amount",
        "diagnosis_count",
        "is_readmission_30day",
    )

    def load_facts_and_bridge(batch):
        encounters = fact_loads.assign_surrogate_keys(
            batch, source, REPORTING_DAY, [tables.DIM_DIAGNOSIS, tables.DIM_PROCEDURE]
        )
        fact_loads.load_facts(
            batch, source, encounters, tables.FACT.only("encounter_key", *columns)
        )
        fact_loads.load_bridge(batch, source, encounters, bridge)

    snapshot = run_initial_batch(
        Warehouse(session, str(tmp_path)), load_facts_and_bridge
    )
    for table in (tables.FACT, bridge):
        assert ("REBALANCE" in write_plans[table.name]) == (most_members == 0)
        assert not most_members or len(
            list((tmp_path / table.name).rglob("*.parquet"))
        ) == len(snapshot.months(table))
    assert collect_multiset(snapshot.facts(*columns)) == collect_multiset(
        derive_star(session, awkward_dir).facts(*columns)
    )
    bridge_cols = [name for name in bridge.columns if name != "etl_loaded_date"]
    expected_df = clinical.build_bridge_rows(
        bridge, source, snapshot.facts(), snapshot, bridge_cols
    )
    assert collect_multiset(snapshot.read(bridge, *bridge_cols)) == collect_multiset(
        expected_df, *bridge_cols
    )
