"""Tests that batches commit atomically and leave readers' existing snapshots intact."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from wardmart.model.declarations import Field, Table
from wardmart.warehouse import store
from wardmart.warehouse.journal import ConcurrentLoadError
from wardmart.warehouse.store import Warehouse

MONTHLY_TABLE = Table("monthly", key="id", partition_by="month_key")
PLAIN_TABLE = Table("plain")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id bigint, month_key int", values)


def fail(batch):
    raise OSError("made-up failure")


def test_replace_months_leaves_other_partitions_untouched(warehouse, rows):
    initial_df = warehouse.publish(
        MONTHLY_TABLE, rows((1, 202401), (2, 202402), (3, 202403), (9, -1))
    )
    snapshot = warehouse.run_batch(
        "second",
        lambda batch: batch.replace_months(
            MONTHLY_TABLE, [202401, 202402], rows((4, 202401), (5, 202403))
        ),
    )
    assert collect_multiset(snapshot.read(MONTHLY_TABLE)) == collect_multiset(
        [(4, 202401), (3, 202403), (5, 202403), (9, -1)]
    )
    assert snapshot.months(MONTHLY_TABLE) == [-1, 202401, 202403]
    assert (
        len(
            set(initial_df.inputFiles())
            & set(snapshot.read(MONTHLY_TABLE).inputFiles())
        )
        == 2
    )
    assert [Path(folder).name for folder in warehouse.superseded_folders()] == [
        "month_key=202401",
        "month_key=202402",
    ]


def test_snapshot_is_isolated_from_later_writes(warehouse, rows):
    old_df = warehouse.publish(PLAIN_TABLE, rows((1, 1)))
    new_df = warehouse.publish(
        PLAIN_TABLE, old_df.selectExpr("id + 1 AS id", "month_key")
    )
    assert (collect_tuples(old_df), collect_tuples(new_df)) == ([(1, 1)], [(2, 1)])


def test_failed_batch_commits_nothing(warehouse, rows):
    warehouse.publish(PLAIN_TABLE, rows((1, 1)))
    with pytest.raises(OSError, match="made-up"):
        warehouse.run_batch(
            "broken", {"write": lambda b: b.replace(PLAIN_TABLE, rows()), "fail": fail}
        )
    assert collect_tuples(warehouse.snapshot().read(PLAIN_TABLE)) == [(1, 1)]
    assert collect_tuples(warehouse.run_batch("other", {}).read(PLAIN_TABLE)) == [
        (1, 1)
    ]


def test_batch_resumes_after_last_completed_step_and_is_idempotent(
    spark, warehouse, rows
):
    steps = {
        "first": lambda batch: batch.append(PLAIN_TABLE, rows((batch.id, 1))),
        "second": fail,
    }
    with pytest.raises(OSError, match="made-up"):
        warehouse.run_batch("day 1/a", steps, once=True)
    steps["second"] = lambda batch: batch.append(PLAIN_TABLE, rows((batch.id, 2)))
    for _ in range(2):
        snapshot = Warehouse(spark, warehouse.folder.path).run_batch(
            "day 1/a", steps, once=True
        )
    assert collect_multiset(snapshot.read(PLAIN_TABLE)) == collect_multiset(
        [(1, 1), (1, 2)]
    )


def test_reset_allows_completed_batches_to_rerun(warehouse):
    batch_ids = []
    for should_reset in (False, False, True):
        if should_reset:
            warehouse.run_batch("reload", {}, start_over_as=5)
        warehouse.run_batch("day", lambda batch: batch_ids.append(batch.id), once=True)
    assert batch_ids == [1, 6]


def test_detects_concurrent_writer(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.folder.path)
    with pytest.raises(ConcurrentLoadError):
        warehouse.run_batch(
            "slow", lambda batch: concurrent_writer.run_batch("quick", {})
        )


def test_key_high_water_mark_is_retained_after_delete(warehouse, rows):
    warehouse.publish(MONTHLY_TABLE, rows((41, 1)))
    assert warehouse.publish(MONTHLY_TABLE, rows()).isEmpty()
    assert warehouse.snapshot().last_key(MONTHLY_TABLE) == 41


def test_upsert_writes_only_changed_rows_and_hides_superseded_versions(
    spark, warehouse, rows
):
    initial_df = warehouse.publish(
        MONTHLY_TABLE, rows((1, 202401), (2, 202401), (3, 202402))
    )
    for new_rows, stale_ids in (
        ([(1, 202403)], (1, 2)),
        ([(2, 202402), (1, 202404)], (1,)),
    ):
        stale_ids_df = create_df(
            spark, "id bigint", [(row_id,) for row_id in stale_ids]
        )
        snapshot = warehouse.run_batch(
            "edit",
            lambda batch: batch.upsert(MONTHLY_TABLE, rows(*new_rows), stale_ids_df),
        )
    assert collect_multiset(snapshot.read(MONTHLY_TABLE)) == collect_multiset(
        [(1, 202404), (2, 202402), (3, 202402)]
    )
    assert collect_multiset(snapshot.hidden_rows(MONTHLY_TABLE)) == collect_multiset(
        [(1, 202401), (2, 202401), (1, 202403)]
    )
    assert collect_multiset(
        spark.sql(snapshot.contents(MONTHLY_TABLE).sql(warehouse.folder))
    ) == collect_multiset(snapshot.read(MONTHLY_TABLE))
    assert set(initial_df.inputFiles()) < set(snapshot.read(MONTHLY_TABLE).inputFiles())
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(warehouse.folder.locate(MONTHLY_TABLE.name)).count()


def test_appends_are_compacted_without_rewriting_base_files(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER_APPENDS", 3)
    initial_df = warehouse.publish(PLAIN_TABLE, rows((0, 0), (1, 1)))

    def upsert_rows(batch):
        batch.upsert(
            PLAIN_TABLE, rows((0, batch.id), (batch.id, 1)), rows((0, 0)).select("id")
        )

    for _ in range(5):
        snapshot = warehouse.run_batch("more", upsert_rows)
    assert collect_multiset(snapshot.read(PLAIN_TABLE)) == collect_multiset(
        [(0, 6), *((row_id, 1) for row_id in range(1, 7))]
    )
    assert set(initial_df.inputFiles()) < set(snapshot.read(PLAIN_TABLE).inputFiles())
    assert (
        len(snapshot.contents(PLAIN_TABLE).folders),
        len(snapshot.contents(PLAIN_TABLE).marks),
    ) == (3, 2)


def test_free_space_preserves_files_written_by_other_runs(spark, warehouse, rows):
    other_run_df = Warehouse(spark, warehouse.folder.path).publish(
        PLAIN_TABLE, rows((1, 1))
    )
    for value in (2, 3):
        latest_df = warehouse.publish(PLAIN_TABLE, rows((value, 1)))
    warehouse.free_space()
    assert (collect_tuples(other_run_df), collect_tuples(latest_df)) == (
        [(1, 1)],
        [(3, 1)],
    )
    assert len(warehouse.superseded_folders()) == 1


def test_conform_applies_defaults_and_enforces_required_columns(spark):
    table = Table(
        "t", (Field("id", "bigint", required=True), Field("n", "int", default="7"))
    )
    input_df = create_df(spark, "n string, id string, extra int", [(None, "1", 0)])
    assert collect_tuples(table.conform(input_df)) == [(1, None)]
    assert collect_tuples(table.conform(input_df, fill_nulls=True)) == [(1, 7)]
    assert collect_tuples(table.conform(input_df.drop("n"))) == [(1, 7)]
    with pytest.raises(ValueError, match="t.id is required"):
        table.conform(input_df.drop("id"))
