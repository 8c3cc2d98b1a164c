"""Test that archiving copies month partitions without repartitioning them."""

from __future__ import annotations

from tests.support import collect_multiset
from wardmart.model.tables import FACT
from wardmart.warehouse.archive import archive_months
from wardmart.warehouse.store import ARCHIVE


def test_archives_current_rows_without_shuffle_or_staging(
    spark, warehouse, tmp_path, write_plans
):
    facts_df = spark.range(30).selectExpr(
        "id AS encounter_key", "id AS encounter_id", "202401 + id % 3 AS month_key"
    )
    table = FACT.only(*facts_df.columns)
    warehouse.publish(table, facts_df)
    deleted_keys_df = spark.range(10).toDF("encounter_key")
    warehouse.run_batch(
        "edit",
        lambda batch: batch.upsert(
            table, facts_df.where("encounter_key = 3"), deleted_keys_df
        ),
    )

    snapshot = archive_months(warehouse, str(tmp_path / "archive"), 202403)
    current_rows = [(key, key, 202401 + key % 3) for key in (3, *range(10, 30))]
    assert collect_multiset(
        snapshot.in_stores(ARCHIVE).facts(*facts_df.columns)
    ) == collect_multiset(row for row in current_rows if row[2] < 202403)
    assert collect_multiset(snapshot.facts(*facts_df.columns)) == collect_multiset(
        row for row in current_rows if row[2] == 202403
    )
    plan = write_plans[f"archive/{FACT.name}"]
    assert " Exchange " not in plan and "LeftAnti" in plan
