"""Tests for reports, query plans and the CLI on a persisted warehouse whose surrogate and business keys differ."""

from __future__ import annotations

import re
import shutil
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.awkward_extract import DAILY_EXTRACTS, generate_edge_case_tables
from tests.support import (
    append_source_file,
    create_large_scale_session,
    assert_matches_sql,
    parse_timestamp,
    collect_multiset,
    get_executed_plan,
    collect_tuples,
    write_extract,
)
from wardmart import cli
from wardmart.functions.dates import DateRange
from wardmart.model import tables
from wardmart.model.derived import DerivedStar
from wardmart.plans.common import REPORTING_DAY
from wardmart.plans.predictions import forecast_open_stays
from wardmart.quality import integrity
from wardmart.reports import star_questions, views
from wardmart.sources.extracts import Extract
from wardmart.warehouse.loads import full_load
from wardmart.warehouse.publishing import publish_views
from wardmart.warehouse.store import Warehouse

# Maps each report to the job whose reference SQL defines its expected result.
REPORT_JOBS = {
    "monthly-encounters": "warehouse_monthly_encounters",
    "revenue": "warehouse_revenue",
    "daily-census": "department_daily_census",
    "top-pairs": "warehouse_top_pairs",
    "readmission-rate": "warehouse_readmission_rate",
    "readmission-analysis": "readmission_analysis_view",
    "financial-summary": "financial_summary_view",
    "fiscal-rollup": "fiscal_period_rollup",
    "quarterly-dashboard": "report_from_summary",
    "revenue-by-diagnosis": "allocate_revenue_to_diagnoses",
    "revenue-by-procedure": "allocate_revenue_to_procedures",
    "diagnosis-load": "diagnosis_load_by_month",
    "outcomes": "outcomes_by_primary_diagnosis",
    "readmitted-encounters": "readmitted_encounters",
    "readmission-attribution": "compare_readmission_attribution",
    "readmission-chains": "readmission_chains",
    "demographics": "demographic_metrics",
    "departments": "department_metrics",
    "visit-frequency": "visit_frequency",
    "stay-percentiles": "approx_stay_percentiles",
    "providers": "provider_drilldown",
    "shared-record-numbers": "shared_record_numbers",
}


@pytest.fixture(scope="module")
def location(spark, awkward_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("stored") / "warehouse")
    cli.main(
        [
            "load",
            "--warehouse",
            location,
            "--source",
            awkward_dir,
            "--as-of",
            str(REPORTING_DAY),
        ]
    )
    return location


@pytest.fixture(scope="module")
def state(spark, location):
    return Warehouse(spark, location).snapshot()


@pytest.fixture
def run(location, tmp_path):
    """Return a function that runs a CLI command against the warehouse and reads its output."""

    def run_command(*arguments: str):
        cli.main(
            [*arguments, "--warehouse", location, "--output", str(tmp_path / "output")]
        )
        return pq.read_table(tmp_path / "output")

    return run_command


def test_sql_command_queries_views(run, awkward_dir):
    assert_matches_sql(
        run("sql", views.YEARLY_OVERVIEW_SQL), "sql_over_views", awkward_dir
    )


def test_sql_command_queries_quarantine_table(run, awkward_dir):
    assert_matches_sql(
        run("sql", "SELECT * FROM etl_quarantine"), "quarantine_bad_rows", awkward_dir
    )


def test_verify_command_returns_control_totals(run, awkward_dir):
    assert_matches_sql(run("verify"), "full_warehouse_load", awkward_dir)


def test_fact_table_reconciles_with_source(run, awkward_dir):
    reconciliation = run("reconcile", "--source", awkward_dir)
    assert_matches_sql(reconciliation, "reconcile_source_and_warehouse", awkward_dir)


def test_grouped_metrics_include_all_fact_rows(run, state):
    group_cols = ["credential", "is_weekend", "age_decade", "body_system"]
    metrics = run("metrics", "--by", *group_cols, "--measures", "encounter_count")
    assert sum(metrics["encounter_count"].to_pylist()) == state.facts().count()


def test_scd2_history_can_start_on_any_day(run, location, awkward_dir):
    for day in DAILY_EXTRACTS:
        cli.main(
            [
                "keep-history",
                "--warehouse",
                location,
                "--source",
                awkward_dir,
                "--day",
                str(day),
            ]
        )
    assert_matches_sql(
        run("sql", "TABLE dim_provider_history"), "provider_history_type2", awkward_dir
    )


def test_full_load_is_deterministic_across_file_and_partition_counts(
    spark, location, state, tmp_path
):
    session = create_large_scale_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    load_time = parse_timestamp(Warehouse(spark, location).journal.entries()[0].clock)
    source = Extract(
        session,
        write_extract(tmp_path / "source", generate_edge_case_tables(), files=5),
    )
    reloaded = full_load(
        Warehouse(session, str(tmp_path / "again")),
        source,
        clock=load_time,
        as_of=REPORTING_DAY,
    )
    for table in tables.TABLES:
        assert collect_multiset(reloaded.read(table)) == collect_multiset(
            state.read(table)
        ), table.name


def test_publish_views_matches_library_views_and_preserves_unrelated_views(
    spark, location, state, tmp_path
):
    warehouse = Warehouse(spark, str(shutil.copytree(location, tmp_path / "published")))
    publish_views(warehouse, "ward")
    spark.sql("CREATE VIEW ward.notes AS SELECT 1 AS note")
    publish_views(warehouse, "ward")
    reader_session = spark.newSession()
    assert len(reader_session.sql("SHOW VIEWS IN ward").collect()) == 16
    for name, build_view in views.VIEWS.items():
        published_df = reader_session.table(f"ward.{name}")
        assert (published_df.dtypes, collect_multiset(published_df)) == (
            build_view(state).dtypes,
            collect_multiset(build_view(state)),
        ), name


def test_top_pairs_reads_both_bridge_tables(spark, awkward_dir):
    star = DerivedStar(spark, Extract(spark, awkward_dir), REPORTING_DAY)
    star.read, star.links = spies = Mock(wraps=star.read), Mock(wraps=star.links)
    star_questions.top_pairs(star)
    assert set(tables.BRIDGES) <= {
        call.args[0] for spy in spies for call in spy.call_args_list
    }


def test_forecast_reuses_saved_model_without_retraining(
    spark, run, awkward_dir, tmp_path
):
    initial_forecast = run(
        "forecast", "--model", str(tmp_path / "model"), "--as-of", "2027-01-03"
    )
    model_files = sorted(tmp_path.glob("model/**/*"))
    assert collect_multiset(
        forecast_open_stays(spark, awkward_dir, str(tmp_path / "model"))
    ) == collect_multiset(initial_forecast)
    assert sorted(tmp_path.glob("model/**/*")) == model_files


def test_cli_exits_when_warehouse_does_not_exist(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["stats", "--warehouse", str(tmp_path)])


def test_newly_installed_warehouse_accepts_deliveries(
    spark, awkward_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    append_source_file(
        tmp_path / "delivery",
        "departments",
        [{"department_id": 1, "department_name": "New"}],
    )
    delivery_args = [
        "--source",
        awkward_dir,
        "--delivery",
        str(tmp_path / "delivery"),
        "--label",
        "units",
    ]
    for command in (
        ["install"],
        ["deliver", *delivery_args],
        ["refresh-ages"],
        ["batches"],
    ):
        cli.main([*command, *warehouse_args])
    assert re.search("units-[0-9a-f]{16}  completed", capsys.readouterr().out)
    row_counts = dict(
        collect_tuples(
            integrity.count_table_rows(Warehouse(spark, warehouse_args[1]).snapshot())
        )
    )
    assert row_counts["dim_department"] == 2 and list(row_counts) == sorted(row_counts)


@pytest.mark.parametrize(
    "period",
    [
        DateRange(date(2024, 2, 29), date(2024, 3, 5)),
        DateRange(date(2014, 12, 25), date(2015, 1, 1)),
    ],
)
def test_period_read_matches_filtered_full_scan(state, period):
    admissions = collect_tuples(state.facts("encounter_id", "encounter_date"))
    expected = [
        row for row in admissions if period.first <= row[1].date() <= period.last
    ]
    assert expected and collect_multiset(
        state.facts("encounter_id", "encounter_date", period=period)
    ) == collect_multiset(expected)


def test_yearly_report_prunes_month_partitions(state):
    plan = get_executed_plan(star_questions.revenue(state, 2026))
    assert ">= 202601" in plan and "<= 202612" in plan


def test_encounter_summary_filter_uses_dynamic_partition_pruning(state):
    filtered_df = views.encounter_summary(state).where("fiscal_year = 2026")
    assert "dynamicpruningexpression(month_key" in get_executed_plan(filtered_df)


def test_integrity_checks_detect_orphan_rows_and_duplicate_keys(
    spark, state, warehouse
):
    def copy_with_violations(batch):
        batch.replace(tables.FACT, state.facts().where("encounter_key != 1"))
        batch.replace(tables.DIM_DIAGNOSIS, state.read(tables.DIM_DIAGNOSIS))
        batch.append(
            tables.DIM_DIAGNOSIS,
            state.read(tables.DIM_DIAGNOSIS).where("diagnosis_key = 2"),
        )
        batch.replace(tables.DIAGNOSIS_BRIDGE, state.read(tables.DIAGNOSIS_BRIDGE))

    invalid_snapshot = warehouse.run_batch("faults", copy_with_violations)
    orphan_count = (
        state.read(tables.DIAGNOSIS_BRIDGE).where("encounter_key = 1").count()
    )
    orphans_df = integrity.check_foreign_keys(
        invalid_snapshot, [tables.DIAGNOSIS_BRIDGE]
    )
    expected = [("encounter_key", orphan_count, 1), ("diagnosis_key", 0, 0)]
    assert collect_multiset(
        orphans_df, "child_column", "orphan_rows", "orphan_ids"
    ) == collect_multiset(expected)
    duplicates_df = integrity.check_unique_keys(
        invalid_snapshot, [tables.DIM_DIAGNOSIS]
    )
    assert collect_tuples(duplicates_df, "duplicate_keys", "max_copies") == [
        (1, 2),
        (1, 2),
    ]
