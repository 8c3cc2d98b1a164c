"""Tests for the built-in jobs against their reference SQL, and for properties that SQL cannot express."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.job_runs import JobResultCache
from tests.support import (
    parse_timestamp,
    collect_multiset,
    run_duckdb_query,
    get_expected_result,
    collect_tuples,
)
from wardmart.model.tables import TABLES
from wardmart.plans.catalog import JOBS

JOBS_WITHOUT_REFERENCE_SQL = {
    "approx_unique_patients_rollup",
    "insert_ignore_patients",
    "warehouse_column_audit",
    "warehouse_foreign_key_audit",
    "warehouse_uniqueness_audit",
}
# Each of these runs a full load and several daily loads, which other jobs already cover on every extract.
END_TO_END_JOBS = {
    "compact_warehouse",
    "load_after_archive",
    "lookup_patient_history",
    "nightly_warehouse_run",
    "publish_warehouse",
    "rekey_late_codes",
}


@pytest.fixture(params=["sample", "awkward"])
def results(request, job_runs) -> JobResultCache:
    return job_runs[request.param]


@pytest.mark.parametrize(
    ("job", "key"),
    [
        ("patient_history_type2", "patient_key"),
        ("provider_history_type2", "provider_key"),
    ],
)
def test_scd2_surrogate_keys_are_unique_and_positive(results, job, key):
    keys = results[job][key].to_pylist()
    assert len(set(keys)) == len(keys) and min(keys) > 0


@pytest.mark.parametrize("results", ["awkward"], indirect=True)
@pytest.mark.parametrize(
    ("job", "scope"),
    [("compact_warehouse", []), ("merge_organization_type1", ["dimension"])],
)
def test_surrogate_keys_are_stable_across_merge_and_compaction(results, job, scope):
    keys = collect_tuples(results[job], "key_before", "key_after")
    assert all(after > 0 and before in (None, after) for before, after in keys)
    assert len(collect_multiset(results[job], *scope, "key_after")) == len(keys)


@pytest.mark.parametrize("results", ["awkward"], indirect=True)
@pytest.mark.parametrize("job", ["compact_warehouse"])
def test_compaction_writes_one_file_per_month(results, job):
    month_files = collect_multiset(results[job], "month_key", "file_name")
    assert (
        len(month_files)
        == len(collect_multiset(results[job], "month_key"))
        == len(collect_multiset(results[job], "file_name"))
    )


@pytest.mark.parametrize("job", ["forecast_open_stays"])
def test_forecast_discharge_is_admission_plus_truncated_expected_hours(results, job):
    for _, _, admitted_at, hours, forecast_discharge, is_overdue in collect_tuples(
        results[job]
    ):
        assert hours >= 0 and forecast_discharge == admitted_at + timedelta(
            hours=int(hours)
        )
        assert is_overdue == (forecast_discharge < parse_timestamp("2027-01-03"))


def test_clustered_files_are_range_partitioned_and_sorted(results):
    clustered_df = JOBS["cluster_fact_for_lookups"](
        results.spark, results.source_dir, files=5
    )
    keys_by_file = defaultdict(list)
    for file_name, *cluster_key in collect_tuples(
        clustered_df, "file_name", "date_key", "specialty_id"
    ):
        keys_by_file[file_name].append(cluster_key)
    ranges = sorted((min(keys), max(keys)) for keys in keys_by_file.values())
    assert len(ranges) == 5
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(ranges)
    )
    assert all(keys == sorted(keys) for keys in keys_by_file.values())


@pytest.mark.parametrize("job", ["insert_ignore_patients"])
def test_patient_index_matches_sequential_inserts(results, job):
    patients = pq.read_table(f"{results.source_dir}/patients.parquet")
    candidates = set(
        collect_tuples(patients, "extract_date", "change_id", "patient_id", "mrn")
    )
    expected = [(-1, "UNKNOWN", None)]
    for _, change_id, patient_id, mrn in sorted(candidates):
        if mrn is not None and all(
            patient_id != row[0] and mrn != row[1] for row in expected
        ):
            expected.append((patient_id, mrn, change_id))
    assert collect_multiset(results[job]) == collect_multiset(expected)


@pytest.mark.parametrize("job", ["approx_unique_patients_rollup"])
def test_approx_patient_counts_are_within_tolerance(results, job):
    approx_counts = {row[:-1]: row[-1] for row in collect_tuples(results[job])}
    exact_counts = {
        row[:-1]: row[-1]
        for row in collect_tuples(get_expected_result(job, results.source_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[group] - n) <= max(0.05 * n, 2)
        for group, n in exact_counts.items()
    )


def test_approx_percentiles_are_within_rank_tolerance(results):
    query = """
        SELECT department_id, encounter_type, list_sort(list(length_of_stay_hours)) AS hours
        FROM facts WHERE discharge_date >= encounter_date GROUP BY 1, 2"""
    hours_by_group = {
        row[:2]: row[2]
        for row in collect_tuples(run_duckdb_query(query, results.source_dir))
    }
    for row in results["approx_stay_percentiles"].to_pylist():
        hours = hours_by_group[row["department_id"], row["encounter_type"]]
        for percentile in (50, 90, 99):
            target_rank, tolerance = (
                percentile / 100 * len(hours),
                0.005 * len(hours) + 1,
            )
            acceptable_values = [
                h
                for rank, h in enumerate(hours, start=1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_hours"] in acceptable_values


@pytest.mark.parametrize(
    ("job", "checks", "failures"),
    [
        ("warehouse_foreign_key_audit", 21, "orphan_rows"),
        ("warehouse_uniqueness_audit", 24, "duplicate_keys"),
    ],
)
def test_loaded_warehouse_satisfies_key_constraints(results, job, checks, failures):
    assert results[job][failures].to_pylist() == [0] * checks


@pytest.mark.parametrize("job", ["warehouse_column_audit"])
def test_loaded_warehouse_has_required_values_and_does_not_truncate_text(results, job):
    audit_rows = collect_tuples(
        results[job], "table_name", "column_name", "rule", "failing_rows"
    )
    failure_counts = {row[:3]: row[3] for row in audit_rows}
    assert {table for table, _, _ in failure_counts} == {table.name for table in TABLES}
    assert not any(
        count for (_, _, rule), count in failure_counts.items() if rule == "required"
    )
    query = "SELECT count(*) AS n FROM patient_members WHERE length(first_name) > 100"
    [(too_long_count,)] = collect_tuples(run_duckdb_query(query, results.source_dir))
    assert failure_counts["dim_patient", "first_name", "length"] == too_long_count
