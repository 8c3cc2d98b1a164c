"""Tests that loads and audits avoid unnecessary shuffles of large tables without changing their results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.support import (
    create_large_scale_session,
    assert_matches_sql,
    parse_timestamp,
    collect_multiset,
    get_executed_plan,
    create_df,
    create_source_dfs,
)
from wardmart.model import clinical, tables
from wardmart.model.declarations import Field, Table
from wardmart.model.summary import build_summary
from wardmart.operators import id_sets
from wardmart.operators.keys import deduplicate_and_assign_keys
from wardmart.plans.common import derive_star, make_fact_step, run_initial_batch
from wardmart.quality import checks, integrity, screening, source_audits
from wardmart.sources.extracts import Extract
from wardmart.sources.scratch import ScratchDir
from wardmart.warehouse.store import Batch, Warehouse

PLAIN_TABLE = Table("plain")


@pytest.fixture
def large(spark):
    return create_large_scale_session(spark)


def count_shuffles(rows) -> int:
    plan = get_executed_plan(rows)
    return (
        plan.count("Exchange")
        - plan.count("BroadcastExchange")
        - plan.count("ReusedExchange")
    )


@pytest.mark.parametrize("most_blocks", [0, 100])
def test_id_sets_are_exact_and_shuffle_only_above_broadcast_limit(
    large, monkeypatch, most_blocks
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_BLOCKS", most_blocks)
    members = [
        (id_,) for id_ in (-(2**63), -1025, -1, 0, 0, 63, 64, 1023, 2**40, 2**63 - 1)
    ]
    non_members = [
        (id_,) for id_ in (None, -1024, -2, 1, 127, 1024, 2**40 + 64, 2**63 - 2)
    ]
    ids_df, df = (
        create_df(large, "id bigint", members + extra_rows)
        for extra_rows in ([(None,)], non_members)
    )
    assert collect_multiset(
        id_sets.unpack_ids(id_sets.pack_ids(ids_df, "id"), "id")
    ) == collect_multiset(set(members))
    with ScratchDir(large) as scratch:
        id_set = id_sets.IdSet(ids_df, "id", scratch)
        assert (
            collect_multiset(id_set.inside(df)),
            collect_multiset(id_set.outside(df)),
        ) == (collect_multiset(members), collect_multiset(non_members))
        assert (count_shuffles(id_set.inside(df)) == 0) == (most_blocks > 0)


def test_read_after_upsert_does_not_shuffle(large, tmp_path):
    warehouse = Warehouse(large, str(tmp_path))
    warehouse.publish(PLAIN_TABLE, large.range(3000))
    snapshot = warehouse.run_batch(
        "edit",
        lambda batch: batch.upsert(
            PLAIN_TABLE, large.range(1), large.range(0, 3000, 2)
        ),
    )
    for df in (
        snapshot.read(PLAIN_TABLE),
        large.sql(snapshot.contents(PLAIN_TABLE).sql(warehouse.folder)),
    ):
        assert collect_multiset(df) == collect_multiset(
            (id_,) for id_ in (0, *range(1, 3000, 2))
        )
        assert count_shuffles(df) == 0


def test_legacy_per_id_delete_markers_are_still_applied(spark, warehouse):
    warehouse.publish(PLAIN_TABLE, spark.range(4))
    legacy_markers_df = create_df(spark, "_marked_id bigint, _through int", [(1, 1)])
    legacy_markers_df.write.parquet(warehouse.folder.locate("_marks/plain/write-2-0"))
    snapshot = warehouse.run_batch(
        "old",
        lambda batch: batch._change(PLAIN_TABLE, marks=("write-2-0",), marked_by="id"),
    )
    sql_df = spark.sql(snapshot.contents(PLAIN_TABLE).sql(warehouse.folder))
    assert (
        collect_multiset(snapshot.read(PLAIN_TABLE))
        == collect_multiset(sql_df)
        == collect_multiset([(0,), (2,), (3,)])
    )
    snapshot = warehouse.run_batch(
        "new",
        lambda batch: batch.upsert(PLAIN_TABLE, spark.range(0), spark.range(2, 3)),
    )
    assert (
        collect_multiset(snapshot.read(PLAIN_TABLE)) == collect_multiset([(0,), (3,)])
        and not snapshot.contents(PLAIN_TABLE).has_listed_marks
    )


@pytest.mark.parametrize("bridge", tables.BRIDGES, ids=lambda bridge: bridge.name)
def test_grouped_links_shuffle_once_and_match_bridge_rows_under_skew(
    spark, large, awkward_dir, bridge
):
    for session in (spark, large):
        star = derive_star(session, awkward_dir)
        with ScratchDir(session) as scratch:
            facts_df = scratch.stage(
                star.facts("encounter_id", "encounter_key", "month_key")
            )
            links_df = clinical.build_grouped_links(bridge, star.source, facts_df, star)
            expected_df = clinical.build_bridge_rows(
                bridge, star.source, facts_df, star, bridge.columns
            )
            assert collect_multiset(
                clinical.with_link_keys(links_df, bridge, bridge.columns),
                *expected_df.columns,
            ) == collect_multiset(expected_df)
            assert session is large or count_shuffles(links_df) == 1


def test_ascending_keys_compress_to_under_one_byte_each(spark, warehouse):
    assert (
        warehouse.publish(
            PLAIN_TABLE, spark.range(0, 700_000, 7, numPartitions=1)
        ).count()
        == 100_000
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(warehouse.folder.path).rglob("*.parquet")
        )
        < 100_000
    )


def test_summary_computes_distinct_counts_without_expand(spark):
    group_exprs = [
        "202401 AS month_key",
        *(
            f"1L AS {name}_key"
            for name in ("specialty", "department", "encounter_type")
        ),
    ]
    facts_df = spark.range(90).selectExpr(
        *group_exprs, "id % 30 * 100000 - 1 AS patient_key", "id % 7 AS provider_key"
    )
    summary_df = build_summary(facts_df, 1, parse_timestamp("2024-02-01"))
    assert collect_multiset(
        summary_df, "encounter_count", "unique_patients", "unique_providers"
    ) == collect_multiset([(90, 30, 7)])
    assert "Expand" not in get_executed_plan(summary_df)


def test_deduplicate_and_assign_keys_preserves_id_order_and_stages_once(
    spark, monkeypatch
):
    monkeypatch.setattr("wardmart.session.ROWS_PER_TASK", 300)
    df = spark.range(3000).selectExpr(
        "nullif(id * 7 % 1000, 0) * 3 AS id", "'x' AS text"
    )
    shuffle_counts = []
    with ScratchDir(spark) as scratch:
        original_stage = scratch.stage
        monkeypatch.setattr(
            scratch,
            "stage",
            lambda staged_df: shuffle_counts.append(count_shuffles(staged_df))
            or original_stage(staged_df),
        )
        actual = collect_multiset(
            deduplicate_and_assign_keys(df, "key", "id", scratch), "id", "key"
        )
    assert actual == collect_multiset(
        [(None, None), *((3 * key, key) for key in range(1, 1000))]
    )
    assert shuffle_counts == [1]


def test_patient_keys_follow_id_order_across_range_partitions(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr("wardmart.session.ROWS_PER_TASK", 10)
    snapshot = run_initial_batch(
        warehouse, make_fact_step(Extract(spark, awkward_dir), ["patient_key"])
    )
    keys = [
        key
        for _, key in sorted(
            collect_multiset(
                snapshot.members(tables.DIM_PATIENT).where("patient_key > 0")
            )
        )
    ]
    assert len(keys) > 10 and keys == list(range(1, len(keys) + 1))


def test_initial_load_shuffles_billing_once_before_partitioning_facts(
    large, awkward_dir, tmp_path, monkeypatch
):
    shuffle_inputs = []
    original_replace = Batch.replace

    def spy_replace(batch, table, rows, *args):
        if table.name == tables.FACT.name:
            plan = large._jvm.PythonSQLUtils.explainString(
                rows._jdf.queryExecution(), "formatted"
            )
            shuffle_inputs.extend(re.findall(r"\) Exchange\nInput (.*)", plan))
        original_replace(batch, table, rows, *args)

    monkeypatch.setattr(Batch, "replace", spy_replace)
    columns = (
        "encounter_id",
        "allowed_amount",
        "encounter_sequence_number",
        "length_of_stay_hours",
    )
    snapshot = run_initial_batch(
        Warehouse(large, str(tmp_path)),
        make_fact_step(Extract(large, awkward_dir), columns),
    )
    assert collect_multiset(snapshot.facts(*columns)) == collect_multiset(
        derive_star(large, awkward_dir).facts(*columns)
    )
    assert shuffle_inputs and not any(
        "allowed_amount" in shuffled_cols and "source_patient_id" in shuffled_cols
        for shuffled_cols in shuffle_inputs
    )


@pytest.mark.parametrize("tasks", [None, 3])
def test_duplicate_check_does_not_cast_integer_keys_to_string(spark, tasks):
    df = create_df(
        spark,
        "a bigint, b int",
        [(1, 2), (1, 2), (1, 3), (None, 2), (None, 2), (4, None)],
    )
    keys = [checks.UniqueKey("a", "t", ("a",)), checks.UniqueKey("ab", "t", ("a", "b"))]
    counts_df = checks.duplicate_counts({"t": df}, keys, tasks)
    assert collect_multiset(counts_df) == collect_multiset(
        [("a", 4, 1, 2, 3), ("ab", 3, 1, 1, 2)]
    )
    assert "as string" not in get_executed_plan(counts_df)


def test_detail_rows_of_valid_encounters_are_screened_with_broadcast_join(large):
    source = create_source_dfs(
        large,
        encounter_procedures=[{"line_id": n, "encounter_id": n} for n in range(50)],
    )
    with ScratchDir(large) as scratch:
        facts_df = large.range(49).toDF("encounter_id")
        [flagged_df] = screening.flag_invalid_rows(
            source, ["encounter_procedures"], facts_df, scratch
        ).values()
        assert collect_multiset(flagged_df, "line_id", "reasons") == collect_multiset(
            [*((n, None) for n in range(49)), (49, "no_fact")]
        )
        assert re.search("BroadcastHashJoin.*LeftAnti", get_executed_plan(flagged_df))


def test_foreign_key_audit_scales_partitions_with_row_count(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("wardmart.session.ROWS_PER_TASK", 100)
    source = Extract(spark, awkward_dir)
    audit_df = source_audits.orphans(source)
    assert_matches_sql(audit_df, "foreign_key_audit", awkward_dir)
    exchanges = re.findall(r"- Exchange (.*)", get_executed_plan(audit_df))
    assert (
        all("REPARTITION_BY_NUM" in exchange for exchange in exchanges[1:])
        and len(exchanges) == 7
    )
    assert (
        int(re.search(r"(\d+)\), REPARTITION", exchanges[1])[1])
        > source["encounter_procedures"].count() / 100
    )


def test_orphans_are_counted_only_after_foreign_key_violation(
    spark, warehouse, monkeypatch
):
    child = Table(
        "child",
        tuple(
            Field(dim.key, "bigint", parent=dim.name) for dim in tables.DIMENSIONS[2:4]
        ),
    )
    for key_value, parent in enumerate(tables.DIMENSIONS[2:4], start=1):
        warehouse.publish(
            parent.only(parent.key),
            create_df(spark, f"{parent.key} bigint", [(key_value,)]),
        )
    warehouse.publish(child, create_df(spark, child.schema, [(1, 2), (2, 2)]))
    with pytest.raises(integrity.IntegrityError, match="specialty_key"):
        integrity.verify_foreign_keys(warehouse.snapshot(), [child])
    warehouse.publish(child, create_df(spark, child.schema, [(1, 2), (None, 2)]))
    monkeypatch.delattr(checks, "orphan_counts")
    integrity.verify_foreign_keys(warehouse.snapshot(), [child])
