"""End-to-end tests that the daily load matches a full rebuild and rewrites only the affected data."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_extract import (
    DAILY_EXTRACTS,
    FULL_EXTRACT,
    generate_edge_case_tables,
)
from tests.support import (
    append_source_file,
    create_large_scale_session,
    parse_timestamp,
    collect_multiset,
    get_executed_plan,
    create_source_dfs,
    collect_tuples,
    write_extract,
)
from wardmart import cli
from wardmart.model import tables
from wardmart.model.facts import AUDIT_COLUMNS
from wardmart.model.summary import SUMMARY_MEASURES
from wardmart.plans import aggregates, audits
from wardmart.plans.deliveries import ingest_late_bills
from wardmart.quality import integrity
from wardmart.quality.control_totals import compute_control_totals
from wardmart.quality.reconciliation import IS_UNEXPLAINED
from wardmart.quality.screening import QUARANTINE
from wardmart.reports import star_questions
from wardmart.session import run_concurrently
from wardmart.sources.extracts import Extract, delivered_through, override_tables
from wardmart.warehouse import fact_repairs, loads, locators
from wardmart.warehouse.aggregates import AGGREGATE_BUILDERS, MONTHLY_DIAGNOSIS_TREND
from wardmart.warehouse.archive import archive_months
from wardmart.warehouse.compaction import compact
from wardmart.warehouse.companions import refresh_aggregates
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.fact_changes import FACT_CHANGES
from wardmart.warehouse.store import ARCHIVE, Snapshot, Warehouse


def collect_comparable_rows(snapshot: Snapshot, table) -> list[tuple]:
    """Collect a table's rows, replacing surrogate keys with natural keys and dropping load-specific columns."""
    natural_keys = {
        tables.FACT.name: dict(
            collect_tuples(snapshot.facts("encounter_key", "encounter_id"))
        )
    }
    for dimension in tables.DIMENSIONS:
        if dimension.member_id and any(
            field.parent == dimension.name for field in table.fields
        ):
            natural_keys[dimension.name] = dict(
                collect_tuples(
                    snapshot.read(dimension, dimension.key, dimension.member_id)
                )
            )
    excluded_columns = {
        table.key,
        *AUDIT_COLUMNS,
        "diagnosis_group_key",
        "procedure_group_key",
    }
    fields = [field for field in table.fields if field.name not in excluded_columns]
    return [
        tuple(
            natural_keys.get(f.parent, {}).get(value, value)
            for f, value in zip(fields, row)
        )
        for row in collect_tuples(
            snapshot.read(table, *(field.name for field in fields))
        )
    ]


def test_out_of_order_daily_loads_match_full_rebuild(spark, tmp_path):
    source_tables = generate_edge_case_tables(seed=1, visits=300)
    # Existing encounters keep their specialty when a provider changes specialty, so exclude
    # provider updates and keep only late-arriving providers.
    existing_provider_ids = {row["provider_id"] for row in source_tables["providers"]}
    changes_by_provider = {
        row["provider_id"]: row for row in source_tables["provider_changes"]
    }
    source_tables["provider_changes"] = [
        row
        for id_, row in changes_by_provider.items()
        if id_ not in existing_provider_ids
    ]

    def apply_changes(table: str, change_feed: str, id_column: str) -> list[dict]:
        changes = sorted(source_tables[change_feed], key=lambda row: row["change_id"])
        prefix = id_column.removesuffix("id")
        renamed_changes = [
            {name.replace("member_", prefix): value for name, value in row.items()}
            for row in changes
        ]
        latest_by_id = {
            row[id_column]: row
            for row in source_tables[table] + renamed_changes
            if row[id_column] is not None
        }
        return [row for row in latest_by_id.values() if not row.get("is_deleted")]

    final_tables = source_tables | {
        "specialties": apply_changes(
            "specialties", "organization_changes", "specialty_id"
        ),
        "departments": apply_changes(
            "departments", "organization_changes", "department_id"
        ),
        "providers": source_tables["providers"] + source_tables["provider_changes"],
        "encounters": apply_changes("encounters", "encounter_changes", "encounter_id"),
        "encounter_diagnoses": source_tables["encounter_diagnoses"]
        + source_tables["late_diagnoses"],
        "encounter_procedures": apply_changes(
            "encounter_procedures", "late_procedures", "line_id"
        ),
        "billing": apply_changes("billing", "late_billing", "billing_id"),
    }

    def load_incrementally() -> Snapshot:
        source = Extract(spark, write_extract(tmp_path / "daily", source_tables))
        initial_source = override_tables(
            source, patients=delivered_through(source["patients"], FULL_EXTRACT)
        )
        loads.full_load(
            Warehouse(spark, str(tmp_path / "merged")),
            initial_source,
            as_of=FULL_EXTRACT,
        )
        for session, day in zip(
            (spark, create_large_scale_session(spark)), reversed(DAILY_EXTRACTS)
        ):
            warehouse = Warehouse(session, str(tmp_path / "merged"))
            loads.nightly_run(warehouse, Extract(session, str(tmp_path / "daily")), day)
        return Warehouse(spark, str(tmp_path / "merged")).snapshot()

    def rebuild() -> Snapshot:
        session = create_large_scale_session(spark)
        source = Extract(session, write_extract(tmp_path / "final", final_tables))
        return loads.full_load(
            Warehouse(session, str(tmp_path / "rebuilt")),
            source,
            as_of=DAILY_EXTRACTS[0],
        )

    merged, rebuilt = run_concurrently(spark, [load_incrementally, rebuild])
    integrity.verify_tables(merged)
    for table in (
        tables.DIM_PATIENT,
        tables.FACT,
        *tables.BRIDGES,
        tables.MONTHLY_SUMMARY,
    ):
        assert collect_multiset(
            collect_comparable_rows(merged, table)
        ) == collect_multiset(collect_comparable_rows(rebuilt, table)), table.name
    for table, build_aggregate in AGGREGATE_BUILDERS.items():
        assert collect_multiset(merged.read(table)) == collect_multiset(
            build_aggregate(merged)
        ), table.name
    reconciliations_df = merged.read(loads.RECONCILIATIONS)
    assert {
        day for (day,) in collect_multiset(reconciliations_df, "extract_date")
    } == set(DAILY_EXTRACTS)
    assert reconciliations_df.where(IS_UNEXPLAINED).isEmpty()
    top_pairs_df = aggregates.top_pairs_from_stored_pairs(
        spark, "unused", warehouse_dir=str(tmp_path / "merged")
    )
    assert collect_tuples(top_pairs_df) == collect_tuples(
        star_questions.top_pairs(rebuilt)
    )


def make_inpatient_encounter(
    encounter_id: int, patient_id: int, admitted: str, discharged: str
) -> dict:
    return {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        "provider_id": 1,
        "encounter_type": "Inpatient",
        "encounter_date": parse_timestamp(f"2024-{admitted}"),
        "discharge_date": parse_timestamp(f"2024-{discharged}"),
    }


def make_change_record(change_id: int, record: dict, is_deleted: bool = False) -> dict:
    return record | {"change_id": change_id, "is_deleted": is_deleted}


def bill(billing_id: int, encounter_id: int | None, amount: str) -> dict:
    return {
        "billing_id": billing_id,
        "encounter_id": encounter_id,
        "allowed_amount": Decimal(amount),
    }


JANUARY = make_inpatient_encounter(10, 1, "01-05", "01-06")
MARCH = make_inpatient_encounter(20, 1, "03-10", "03-12")
MAY = make_inpatient_encounter(30, 2, "05-01", "05-02")
JUNE = make_inpatient_encounter(40, 3, "06-01", "06-02")
SMALL_EXTRACT = {
    "specialties": [
        {"specialty_id": n, "specialty_name": f"S{n}", "specialty_code": "S"}
        for n in (1, 2)
    ],
    "providers": [{"provider_id": 1, "specialty_id": 1}],
    "encounters": [JANUARY, MARCH, MAY, JUNE],
    "encounter_procedures": [
        {"line_id": n, "encounter_id": n} for n in (10, 30, 40, 50)
    ],
    "encounter_diagnoses": [
        {"encounter_id": n, "diagnosis_id": 7, "diagnosis_sequence": 1}
        for n in (10, 30)
    ],
    "billing": [bill(1, 30, "5.00")],
}


@pytest.fixture(scope="module")
def small_load(spark, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("small") / "warehouse"
    clock = loads.get_nightly_load_time(FULL_EXTRACT)
    loads.full_load(
        Warehouse(spark, str(warehouse_dir)),
        create_source_dfs(spark, **SMALL_EXTRACT),
        clock=clock,
    )
    return warehouse_dir


@pytest.fixture
def loaded(spark, small_load, tmp_path) -> Warehouse:
    """Return a copy of a warehouse with four inpatient encounters, each in a different month."""
    return Warehouse(spark, str(shutil.copytree(small_load, tmp_path / "copy")))


def run_delivery_batch(
    warehouse: Warehouse, label: str = "delivery", after_step=None, **rows
) -> Snapshot:
    all_bills = SMALL_EXTRACT["billing"] + rows.get("billing", [])
    source = create_source_dfs(
        warehouse.spark, **SMALL_EXTRACT | {"billing": all_bills}
    )
    incoming_dfs = create_source_dfs(warehouse.spark, **rows)
    steps = Delivery({name: incoming_dfs[name] for name in rows}, source).steps()
    return warehouse.run_batch(label, steps, once=True, after_step=after_step)


def get_rewritten_months(before: Snapshot, after: Snapshot, table) -> set[str]:
    changed_partitions = set(before.contents(table).folders) ^ set(
        after.contents(table).folders
    )
    return {partition[-2:] for partition in changed_partitions}


def fail_after_step(step_name: str):
    def inject_failure(step: str) -> None:
        if step == step_name:
            raise InterruptedError(step)

    return inject_failure


def test_late_encounter_rewrites_only_affected_partitions(loaded):
    before = loaded.snapshot()
    late_encounter = make_change_record(
        1, make_inpatient_encounter(50, 1, "02-20", "02-25")
    )
    after = run_delivery_batch(
        loaded, encounter_changes=[late_encounter, make_change_record(2, JUNE)]
    )
    columns = (
        "encounter_id",
        "encounter_sequence_number",
        "is_readmission_30day",
        "etl_batch_id",
    )
    assert collect_tuples(after.facts(*columns).orderBy("encounter_id")) == [
        (10, 1, False, 1),
        (20, 3, True, 1),
        (30, 1, False, 1),
        (40, 1, False, 1),
        (50, 2, False, 2),
    ]
    assert get_rewritten_months(before, after, tables.FACT) == {"02", "03"}
    assert get_rewritten_months(before, after, tables.MONTHLY_SUMMARY) == {"02", "03"}
    assert get_rewritten_months(before, after, tables.PROCEDURE_BRIDGE) == {"02"}


def test_dimension_lookups_run_only_for_affected_facts(loaded, monkeypatch):
    resolved_keys = {key: 1 for key in ("patient_key", "department_key")}
    loaded.publish(
        tables.FACT,
        loaded.snapshot()
        .facts()
        .replace(-1, None, list(resolved_keys))
        .fillna(resolved_keys),
    )
    looked_up_ids = []
    original_lookup = fact_repairs._with_current_members

    def lookup_spy(rows, *args):
        looked_up_ids.extend(collect_tuples(rows, "encounter_id"))
        return original_lookup(rows, *args)

    monkeypatch.setattr(fact_repairs, "_with_current_members", lookup_spy)
    with pytest.raises(InterruptedError):
        run_delivery_batch(
            loaded,
            encounter_changes=[
                make_change_record(1, make_inpatient_encounter(50, 1, "02-20", "02-25"))
            ],
            after_step=fail_after_step("facts"),
        )
    assert sorted(looked_up_ids) == [(20,), (50,)]


def count_rows_on_disk(warehouse_dir: str, table) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse_dir, table.name).rglob("*.parquet")
    )


def test_load_writes_only_deltas_and_compaction_merges_them(loaded):
    bulk_changes = [
        make_change_record(n, make_inpatient_encounter(n, n, "05-03", "05-04"))
        for n in range(100, 300)
    ]
    patients = [
        {"patient_id": n, "change_id": n, "effective_date": FULL_EXTRACT}
        for n in range(100, 300)
    ]
    run_delivery_batch(
        loaded, "crowd", encounter_changes=bulk_changes, patients=patients
    )
    checked_tables = (tables.FACT, tables.PROCEDURE_BRIDGE, tables.DIM_PATIENT)
    counts_before = [
        count_rows_on_disk(loaded.folder.path, table) for table in checked_tables
    ]
    changes = [
        make_change_record(301, MAY | {"wait_time_minutes": 1}),
        make_change_record(302, JANUARY, is_deleted=True),
    ]
    updated = run_delivery_batch(
        loaded,
        "few",
        encounter_changes=changes,
        patients=[patients[5] | {"change_id": 303}],
    )
    assert collect_multiset(updated.read(FACT_CHANGES), "action") == collect_multiset(
        [("update",), ("delete",), ("repair",)]
    )
    assert [
        count_rows_on_disk(loaded.folder.path, table) - count
        for table, count in zip(checked_tables, counts_before)
    ] == [2, 1, 1]

    expected_rows = [collect_multiset(updated.read(table)) for table in checked_tables]
    with pytest.raises(InterruptedError):
        compact(loaded, after_step=fail_after_step("compaction"))
    compacted = compact(loaded)
    assert [
        collect_multiset(compacted.read(table)) for table in checked_tables
    ] == expected_rows
    assert get_rewritten_months(updated, compacted, tables.FACT) == {"01", "03", "05"}
    assert len(compacted.facts().inputFiles()) == 3
    assert (
        run_delivery_batch(
            loaded, "older", encounter_changes=[make_change_record(1, JANUARY)]
        )
        .facts()
        .count()
        == 203
    )


def test_daily_rerun_picks_up_late_arriving_files(spark, loaded, tmp_path, capsys):
    source_dir = write_extract(tmp_path / "source", SMALL_EXTRACT)
    day = DAILY_EXTRACTS[0]
    command = [
        "daily",
        "--warehouse",
        loaded.folder.path,
        "--source",
        source_dir,
        "--day",
        str(day),
    ]
    loads.daily_load(
        loaded, Extract(spark, source_dir), day, tables=["encounter_changes"]
    )
    append_source_file(
        tmp_path / "source",
        "encounter_changes",
        [make_change_record(1, JUNE, is_deleted=True) | {"extract_date": day}],
    )
    append_source_file(
        tmp_path / "source",
        "late_billing",
        [bill(1, 10, "6.00") | {"change_id": 1, "extract_date": day}],
    )
    cli.main(command)
    amounts_df = loaded.snapshot().facts("encounter_id", "allowed_amount")
    assert collect_multiset(amounts_df) == collect_multiset([(10, 6), (20, 0), (30, 0)])
    latest_entry = loaded.journal.latest()
    cli.main(command)
    assert (
        loaded.journal.latest() == latest_entry
        and "Nothing new" in capsys.readouterr().out
    )


def test_code_release_repairs_bridge_keys_idempotently(spark, loaded):
    release = create_source_dfs(
        spark,
        diagnosis_codes=[
            {"diagnosis_id": 7, "icd10_code": "A00", "icd10_description": "x"}
        ],
    )
    delivery = Delivery(
        {"diagnosis_codes": release["diagnosis_codes"]},
        create_source_dfs(spark, **SMALL_EXTRACT),
    )
    after = loads.load_delivery(loaded, delivery, "release")
    assert collect_multiset(
        after.read(tables.DIAGNOSIS_BRIDGE), "diagnosis_key"
    ) == collect_multiset([(1,), (1,)])
    assert collect_multiset(
        loads.load_delivery(loaded, delivery, "the same again").facts()
    ) == collect_multiset(after.facts())


def test_locator_lookups_reflect_new_loads_and_prune_partitions(loaded):
    loaded.run_batch("locators", locators.build_locators)
    after = run_delivery_batch(
        loaded,
        encounter_changes=[
            make_change_record(1, make_inpatient_encounter(30, 1, "07-01", "07-02"))
        ],
    )
    history_df = locators.find_facts(after, locators.BY_PATIENT, [1, 2, 99])
    assert collect_multiset(
        history_df, "encounter_id", "encounter_sequence_number"
    ) == collect_multiset([(10, 1), (20, 2), (30, 3)])
    encounter_df = locators.find_facts(after, locators.BY_ENCOUNTER, [40])
    assert collect_tuples(encounter_df, "encounter_id") == [
        (40,)
    ] and "= 202406" in get_executed_plan(encounter_df)


def test_builtin_audits_detect_injected_errors(spark, loaded, tmp_path):
    paid_extract = SMALL_EXTRACT | {
        "billing": [bill(1, 30, "5.00") | {"claim_status": "Paid"}]
    }
    facts_df = loaded.snapshot().facts()
    loaded.publish(
        tables.FACT,
        facts_df.where("encounter_id != 30").union(facts_df.where("encounter_id = 40")),
    )
    audit_args = (
        spark,
        write_extract(tmp_path / "source", paid_extract),
        loaded.folder.path,
    )
    assert (
        audits.warehouse_foreign_key_audit(*audit_args).where("orphan_rows > 0").count()
        == 2
    )
    assert (
        audits.warehouse_uniqueness_audit(*audit_args)
        .where("duplicate_keys > 0")
        .count()
        == 2
    )
    unexplained_df = audits.reconcile_source_and_warehouse(*audit_args).where(
        "unexplained != 0"
    )
    assert collect_tuples(unexplained_df, "month_key", "unexplained") == [(202405, -5)]


def test_interrupted_load_is_atomic_and_resumable(spark, loaded):
    changes = [
        make_change_record(1, make_inpatient_encounter(30, 2, "07-01", "07-02")),
        make_change_record(2, JUNE, is_deleted=True),
    ]
    metrics = ("fact_rows", "procedure_links", "summary_encounters")
    totals_before = collect_multiset(
        compute_control_totals(loaded.snapshot(), *metrics)
    )
    with pytest.raises(InterruptedError):
        run_delivery_batch(
            loaded, encounter_changes=changes, after_step=fail_after_step("facts")
        )
    assert (
        collect_multiset(compute_control_totals(loaded.snapshot(), *metrics))
        == totals_before
    )

    executed_steps = []
    restarted = Warehouse(spark, loaded.folder.path)
    for _ in range(2):
        after = run_delivery_batch(
            restarted, encounter_changes=changes, after_step=executed_steps.append
        )
    assert executed_steps == ["bridges and summary", "aggregates"]
    expected_totals = [(202401, 1, 1, 1), (202403, 1, 0, 1), (202407, 1, 1, 1)]
    assert collect_multiset(
        compute_control_totals(after, *metrics)
    ) == collect_multiset(expected_totals)
    assert collect_multiset(
        after.facts("encounter_id", "encounter_key")
    ) == collect_multiset([(10, 1), (20, 2), (30, 3)])


def test_provider_specialty_change_applies_only_to_new_encounters(loaded):
    specialty_change = {
        "change_id": 1,
        "provider_id": 1,
        "specialty_id": 2,
        "effective_date": date(2024, 1, 1),
    }
    changes = [
        make_change_record(1, MAY | {"wait_time_minutes": 5}),
        make_change_record(2, make_inpatient_encounter(50, 1, "01-01", "01-02")),
    ]
    after = run_delivery_batch(
        loaded, provider_changes=[specialty_change], encounter_changes=changes
    )
    specialties_df = after.identify(after.facts(), tables.DIM_SPECIALTY)
    expected = [(10, 1), (20, 1), (30, 1), (40, 1), (50, 2)]
    assert collect_multiset(
        specialties_df, "encounter_id", "specialty_id"
    ) == collect_multiset(expected)


def test_late_bills_replace_amounts_and_unmatched_bills_are_quarantined(loaded):
    bills = [
        bill(2, 30, "7.00"),
        bill(3, 10, "1.00"),
        bill(4, 99, "9.00"),
        bill(5, None, "9.00"),
    ]
    source = create_source_dfs(
        loaded.spark, **SMALL_EXTRACT | {"billing": SMALL_EXTRACT["billing"] + bills}
    )
    totals_df = ingest_late_bills(
        loaded, source["billing"].where("billing_id > 1"), source
    )
    assert collect_multiset(totals_df, "month", "total_allowed") == collect_multiset(
        [(1, 1), (3, 0), (5, 7), (6, 0)]
    )
    quarantined_df = loaded.snapshot().read(QUARANTINE).where("etl_batch_id = 2")
    expected = [(1, "superseded"), (4, "no_fact"), (5, "no_fact")]
    assert collect_multiset(
        quarantined_df.selectExpr("billing.billing_id", "reasons")
    ) == collect_multiset(expected)


def test_archiving_is_resumable_and_archived_encounters_accept_updates(
    loaded, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    with pytest.raises(InterruptedError):
        archive_months(loaded, archive_dir, 202403, after_step=fail_after_step("copy"))
    assert loaded.snapshot().facts().count() == 4
    for _ in range(2):
        archive_months(loaded, archive_dir, 202403)
    assert collect_multiset(
        refresh_aggregates(loaded).read(MONTHLY_DIAGNOSIS_TREND), "month_key"
    ) == collect_multiset([(202401,), (202405,)])

    changes = [
        make_change_record(1, make_inpatient_encounter(50, 1, "01-01", "01-02")),
        make_change_record(2, make_inpatient_encounter(30, 2, "02-01", "02-02")),
    ]
    live = run_delivery_batch(loaded, encounter_changes=changes)
    archived = live.in_stores(ARCHIVE)
    columns = (
        "encounter_id",
        "encounter_key",
        "encounter_sequence_number",
        "is_readmission_30day",
    )
    assert collect_multiset(archived.facts(*columns)) == collect_multiset(
        [(50, 5, 1, False), (10, 1, 2, True), (30, 3, 1, False)]
    )
    assert collect_multiset(live.facts(*columns)) == collect_multiset(
        [(20, 2, 3, False), (40, 4, 1, False)]
    )
    assert all(
        archive_dir in file
        for file in archived.facts().inputFiles()
        if "month_key" in file
    )
    assert collect_multiset(
        live.read(tables.PROCEDURE_BRIDGE), "line_id"
    ) == collect_multiset([(40,)])
    assert collect_multiset(
        live.read(MONTHLY_DIAGNOSIS_TREND), "month_key"
    ) == collect_multiset([(202401,), (202402,)])
    totals_df = compute_control_totals(
        live.whole(), "fact_rows", "procedure_links", "summary_encounters"
    )
    assert collect_multiset(totals_df) == collect_multiset(
        [(202401, 2, 2, 2), (202402, 1, 1, 1), (202403, 1, 0, 1), (202406, 1, 1, 1)]
    )
    integrity.verify_foreign_keys(live, [tables.FACT, *tables.BRIDGES])


def test_summary_refresh_clears_month_without_facts(loaded):
    before = loaded.run_batch(
        "drop", lambda batch: batch.drop_months(tables.FACT, [202405])
    )
    assert (
        loads.refresh_summary_month(loaded, 2024, 5) == "Summary refreshed for 2024-05"
    )
    loads.refresh_summary_month(loaded, 2024, 6)
    after = loaded.snapshot()
    assert get_rewritten_months(before, after, tables.MONTHLY_SUMMARY) == {"05", "06"}
    columns = ("month_key", *SUMMARY_MEASURES)
    old_df, new_df = (
        snapshot.read(tables.MONTHLY_SUMMARY, *columns) for snapshot in (before, after)
    )
    assert collect_multiset(new_df) == collect_multiset(
        old_df.where("month_key != 202405")
    )


@pytest.mark.parametrize(("year", "month"), [(2024, 0), (2024, 13), (1999, 1)])
def test_summary_refresh_rejects_invalid_month(warehouse, year, month):
    with pytest.raises(ValueError, match="no month"):
        loads.refresh_summary_month(warehouse, year, month)


def test_full_load_is_idempotent(spark, loaded):
    before = loaded.snapshot()
    clock = loads.get_nightly_load_time(FULL_EXTRACT)
    after = loads.full_load(
        loaded, create_source_dfs(spark, **SMALL_EXTRACT), clock=clock
    )
    for table in tables.TABLES:
        assert collect_multiset(after.read(table)) == collect_multiset(
            before.read(table)
        ), table.name
    assert after.read(QUARANTINE).count() == 1


def test_load_failing_integrity_checks_is_not_published(spark, loaded):
    source = create_source_dfs(
        spark, encounters=[MAY], providers=SMALL_EXTRACT["providers"] * 2
    )
    with pytest.raises(integrity.IntegrityError, match=r"dim_provider\(provider_id\)"):
        loads.full_load(loaded, source)
    assert loaded.snapshot().facts().count() == 4


def test_install_truncates_only_builtin_tables(spark, loaded):
    notes_table = tables.Table("notes")
    loaded.publish(notes_table, spark.range(3))
    snapshot = loads.install(loaded)
    assert snapshot.read(notes_table).count() == 3
    assert (
        snapshot.facts().columns == tables.FACT.columns and snapshot.facts().isEmpty()
    )
    assert len(spark.table("vw_encounter_summary").columns) == 57


def test_delivery_requires_initialized_warehouse_and_supported_tables(warehouse):
    with pytest.raises(LookupError, match="installed or loaded"):
        run_delivery_batch(warehouse, encounter_changes=[])
    with pytest.raises(ValueError, match="cannot hold encounters"):
        run_delivery_batch(warehouse, encounters=[])
