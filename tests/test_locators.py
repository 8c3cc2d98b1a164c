"""Tests that bulk ID lookups do not shuffle the stored fact table."""

from __future__ import annotations

from tests.support import (
    create_large_scale_session,
    collect_multiset,
    get_executed_plan,
    create_df,
)
from wardmart.model.tables import FACT
from wardmart.warehouse import locators
from wardmart.warehouse.store import Warehouse


def test_locators_shuffle_once_on_build_and_never_on_lookup(
    spark, tmp_path, write_plans
):
    session = create_large_scale_session(spark)
    facts_df = session.range(60).selectExpr(
        "id AS encounter_id",
        "nullif(id % 10, 0) AS source_patient_id",
        "202401 + id % 3 AS month_key",
        "20240101 + id % 3 * 100 AS date_key",
    )
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.publish(FACT.only(*facts_df.columns), facts_df)
    snapshot = warehouse.run_batch("locators", locators.build_locators)
    assert snapshot.read(locators.BY_PATIENT).count() == 27

    ids_df = create_df(session, "id bigint", [(7,), (7,), (None,), (99,)])
    for locator, expected_ids in (
        (locators.BY_PATIENT, range(7, 60, 10)),
        (locators.BY_ENCOUNTER, [7]),
    ):
        actual_df = locators.find_facts(snapshot, locator, ids_df)
        assert collect_multiset(actual_df, "encounter_id") == collect_multiset(
            (id_,) for id_ in expected_ids
        )
        assert (
            " Exchange " not in get_executed_plan(actual_df)
            and write_plans[locator.name].count(" Exchange ") == 1
        )
    assert (
        locators.find_facts(
            snapshot, locators.BY_PATIENT, ids_df.where("id < 0")
        ).count()
        == 0
    )
