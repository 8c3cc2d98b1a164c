"""Tests for merging deliveries into dimension tables. All people and codes are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tests.support import collect_multiset, create_df, create_source_dfs, collect_tuples
from wardmart.model import tables
from wardmart.model.declarations import Dimension, Field, Table
from wardmart.plans.deliveries import ingest_code_release
from wardmart.quality import integrity
from wardmart.warehouse import dimension_loads

TODAY = date(2027, 1, 7)
DIM_PEOPLE = Dimension("people", key="key", member_id="id")


def load(warehouse, source, *dimensions):
    step = partial(
        dimension_loads.load_dimensions,
        source=source,
        as_of=TODAY,
        dimensions=dimensions,
    )
    return warehouse.run_batch("load", step)


def test_scd1_upsert_orders_by_change_id_not_arrival(spark, warehouse):
    def upsert(*rows):
        updates_df = create_df(spark, "id bigint, change_id bigint, name string", rows)
        step = partial(
            dimension_loads.overwrite_members,
            dimension=DIM_PEOPLE,
            delivered=updates_df,
        )
        return collect_multiset(
            warehouse.run_batch("merge", step).read(DIM_PEOPLE), "key", "id", "name"
        )

    assert upsert((8, None, "a"), (9, 5, "b")) == collect_multiset(
        [(1, 8, "a"), (2, 9, "b")]
    )
    updates = [(8, -3, None), (9, 4, "older"), (7, 6, "c"), (7, 7, "d"), (7, 7, "d")]
    assert (
        upsert(*updates)
        == upsert(*updates)
        == collect_multiset([(1, 8, None), (2, 9, "b"), (3, 7, "d")])
    )


def test_backdated_changes_split_and_merge_scd2_versions(spark, warehouse):
    def merge_changes(*changes):
        rows = [
            (member_id, change_id, date(2024, month, 1), unit)
            for member_id, change_id, month, unit in changes
        ]
        changes_df = create_df(
            spark, "id bigint, change_id bigint, effective_date date, unit string", rows
        )
        step = partial(
            dimension_loads.merge_history,
            history=DIM_PEOPLE,
            changes=changes_df,
            tracked=["unit"],
        )
        versions_df = (
            warehouse.run_batch("merge", step)
            .read(DIM_PEOPLE)
            .orderBy("id", "version_number")
        )
        return collect_tuples(
            versions_df.selectExpr(
                "key", "id", "month(effective_date) AS month", "unit"
            )
        )

    unaffected_version = (3, 2, 1, None)
    initial_versions = merge_changes(
        (1, 1, 1, "A"), (1, 2, 5, "A"), (1, 3, 9, "B"), (2, 4, 1, None)
    )
    assert initial_versions == [(1, 1, 1, "A"), (2, 1, 9, "B"), unaffected_version]
    # The May change is a no-op until a backdated March change turns it into a revert to "A".
    split_versions = [
        (1, 1, 1, "A"),
        (4, 1, 3, "C"),
        (5, 1, 5, "A"),
        (2, 1, 9, "B"),
        unaffected_version,
    ]
    assert (
        merge_changes((1, 5, 3, "C")) == merge_changes((1, 5, 3, "C")) == split_versions
    )
    assert merge_changes((1, 6, 3, "A")) == initial_versions


def test_code_release_is_insert_only(spark, warehouse):
    def make_code_release(description, *ids):
        rows = [
            {"diagnosis_id": id_, "icd10_code": "A00", "icd10_description": description}
            for id_ in ids
        ]
        return create_source_dfs(spark, diagnosis_codes=rows)

    load(
        warehouse,
        make_code_release("old", 20, 30),
        tables.DIM_DIAGNOSIS,
        tables.DIM_PROCEDURE,
    )
    columns = ("code_id", "description", "action", "key_after")
    first_result = collect_multiset(
        ingest_code_release(warehouse, make_code_release("new", 10, 30)), *columns
    )
    assert first_result == collect_multiset(
        [(20, "old", "kept", 1), (30, "old", "ignored", 2), (10, "new", "added", 3)]
    )
    second_result = collect_multiset(
        ingest_code_release(warehouse, make_code_release("newer", 10, 30)), *columns
    )
    assert second_result == collect_multiset(
        [(20, "old", "kept", 1), (30, "old", "ignored", 2), (10, "new", "ignored", 3)]
    )


def test_department_rename_propagates_to_providers(spark, warehouse):
    def make_departments(*names):
        return [
            {"department_id": id_, "department_name": name}
            for id_, name in enumerate(names)
        ]

    providers = [{"provider_id": 1, "department_id": 0}]
    org_dimensions = (tables.DIM_SPECIALTY, tables.DIM_DEPARTMENT, tables.DIM_PROVIDER)
    load(
        warehouse,
        create_source_dfs(
            spark, departments=make_departments("East"), providers=providers
        ),
        *org_dimensions,
    )
    incoming_dfs = {
        "departments": create_source_dfs(
            spark, departments=make_departments("West", "New")
        )["departments"]
    }
    snapshot = warehouse.run_batch(
        "rename", partial(dimension_loads.merge_organization, delivered=incoming_dfs)
    )
    expected = [(-1, "Unknown Department"), (1, "West")]
    columns = ("department_key", "department_name")
    assert collect_multiset(
        snapshot.read(tables.DIM_DEPARTMENT), *columns
    ) == collect_multiset([*expected, (2, "New")])
    assert collect_multiset(
        snapshot.read(tables.DIM_PROVIDER), *columns
    ) == collect_multiset(expected)


def test_unknown_members_are_added_only_where_missing(spark, warehouse):
    specialties = [
        {"specialty_id": 5, "specialty_name": "Heart", "specialty_code": "H"}
    ]
    snapshot = load(
        warehouse,
        create_source_dfs(spark, specialties=specialties),
        tables.DIM_SPECIALTY,
        tables.DIM_DATE,
    )
    warehouse.publish(
        tables.DIM_SPECIALTY,
        snapshot.read(tables.DIM_SPECIALTY).where("specialty_key > 0"),
    )
    with pytest.raises(integrity.IntegrityError, match="dim_specialty"):
        integrity.verify_unknown_members(warehouse.snapshot())
    for _ in range(2):
        snapshot = warehouse.run_batch("seed", dimension_loads.add_unknown_members)
    integrity.verify_unknown_members(snapshot)
    assert collect_multiset(snapshot.members(tables.DIM_SPECIALTY)) == collect_multiset(
        [(5, 1), (-1, -1)]
    )


def test_refresh_ages_updates_only_age_columns(spark, warehouse):
    birth_dates = [date(2009, 2, 1), date(1900, 1, 1), None, date(2027, 2, 1)]
    patients = [
        {
            "patient_id": id_,
            "change_id": id_,
            "date_of_birth": birth_date,
            "effective_date": TODAY,
        }
        for id_, birth_date in enumerate(birth_dates)
    ]
    before = load(
        warehouse, create_source_dfs(spark, patients=patients), tables.DIM_PATIENT
    )
    after = warehouse.run_batch(
        "ages", partial(dimension_loads.refresh_ages, as_of=date(2028, 1, 1))
    )
    age_columns = ("age", "age_group", "age_decade")
    old_df, new_df = (snapshot.read(tables.DIM_PATIENT) for snapshot in (before, after))
    assert collect_multiset(new_df.drop(*age_columns)) == collect_multiset(
        old_df.drop(*age_columns)
    )
    unknown_ages = [(0, "Unknown", "Unknown")] * 3
    assert collect_multiset(new_df, *age_columns) == collect_multiset(
        [(18, "18-35", "10-19"), (128, "66+", "120-129"), *unknown_ages]
    )


def test_insert_ignoring_conflicts_reports_skipped_row_count(spark, warehouse):
    index_table = Table(
        "index", (Field("a", "int"), Field("b", "int")), unique=(("a",), ("b",))
    )
    incoming_df = create_df(
        spark, "a int, b int, turn int", [(1, 1, 1), (1, 2, 2), (2, 2, 3), (2, 2, 3)]
    )
    skipped_counts = []

    def insert(batch):
        skipped_counts.append(
            dimension_loads.insert_ignoring_conflicts(
                batch, index_table, incoming_df, ["turn"]
            )
        )

    snapshot = warehouse.run_batch("insert", {"once": insert, "again": insert})
    assert skipped_counts == [1, 3]
    assert collect_multiset(
        snapshot.read(dimension_loads.INSERT_COUNTS), "inserted", "skipped"
    ) == collect_multiset([(2, 1), (0, 3)])
    assert collect_multiset(snapshot.read(index_table)) == collect_multiset(
        [(1, 1), (2, 2)]
    )
