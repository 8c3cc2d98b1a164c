"""Tests that load-time duplicate checks compare only candidate rows and still catch every duplicate."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import collect_multiset, create_df, create_source_dfs
from wardmart.model.tables import DIAGNOSIS_BRIDGE
from wardmart.quality import checks, integrity
from wardmart.quality.screening import QUARANTINE
from wardmart.warehouse import fact_loads


def test_bridge_compares_full_keys_only_for_possible_duplicate_sequences(
    spark, warehouse, monkeypatch
):
    bridge = DIAGNOSIS_BRIDGE.only(
        "bridge_key",
        "encounter_key",
        "diagnosis_key",
        "diagnosis_sequence",
        "month_key",
    )
    bridge_rows = [
        (1, 7, 1),
        (1, 7, 2),
        (2, 7, 1),
        (2, 8, 1),
        (3, 7, 1),
        (3, 7, 65),
        (4, 7, -1),
    ]
    compared_keys = []
    original_duplicate_counts = checks.duplicate_counts

    def spy_duplicate_counts(tables, keys, *args):
        compared_keys.append(collect_multiset(tables[keys[-1].table], "encounter_key"))
        return original_duplicate_counts(tables, keys, *args)

    def publish_and_verify(rows):
        warehouse.publish(
            bridge,
            create_df(
                spark, bridge.schema, [(n, *row, 202401) for n, row in enumerate(rows)]
            ),
        )
        integrity.verify_unique_keys(warehouse.snapshot(), [bridge])

    monkeypatch.setattr(checks, "duplicate_counts", spy_duplicate_counts)
    publish_and_verify(bridge_rows)
    assert compared_keys == [collect_multiset([(2,), (2,), (3,), (3,)])]
    with pytest.raises(
        integrity.IntegrityError, match="'checked_rows': 8, 'duplicate_keys': 1"
    ):
        publish_and_verify([*bridge_rows, bridge_rows[-1]])


def test_quarantine_deduplicates_only_against_rows_of_matching_encounters(
    spark, warehouse, write_plans
):
    for bills in ([(1, 5), (2, None), (3, 6)], [(1, 5), (2, None), (0, 5), (5, None)]):
        source = create_source_dfs(
            spark,
            billing=[
                {"billing_id": billing_id, "encounter_id": encounter_id}
                for billing_id, encounter_id in bills
            ],
        )
        facts_df = spark.range(1).toDF("encounter_id")
        step = partial(
            fact_loads.quarantine, source=source, facts=facts_df, tables=["billing"]
        )
        snapshot = warehouse.run_batch("screen", step)
    assert collect_multiset(
        snapshot.read(QUARANTINE, "row_id", "etl_batch_id")
    ) == collect_multiset([(1, 1), (2, 1), (3, 1), (0, 2), (5, 2)])
    plan = write_plans[f"warehouse/{QUARANTINE.name}"]
    assert (plan.count("LeftSemi"), plan.count("LeftAnti")) == (1, 1)
