"""Scalability tests for query plans: partition balance under key skew, and scan pushdown."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.support import (
    create_large_scale_session,
    assert_matches_sql,
    collect_multiset,
    get_executed_plan,
    collect_tuples,
)
from wardmart.operators.joins import join_within_days, join_many_to_many, join_lookup
from wardmart.operators.keys import assign_keys
from wardmart.operators.ordered import RowNumber, with_running_values
from wardmart.operators.pairs import CodeList, build_distinct_pairs
from wardmart.plans.catalog import JOBS
from wardmart.sources.scratch import ScratchDir

NUM_ROWS = 60_000


@pytest.fixture
def session(spark):
    """Return a session with 16 shuffle partitions and coalescing disabled, so partition sizes reveal skew."""
    session = create_large_scale_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def create_skewed_df(session, hot_key: str = "0") -> DataFrame:
    """Create a DataFrame in which a third of the rows share one key and all rows have the same time."""
    key_expr = f"IF(id < {NUM_ROWS // 3}, {hot_key}, id DIV 2)"
    return session.range(NUM_ROWS, numPartitions=30).selectExpr(
        "id", f"{key_expr} AS key", "0 AS time"
    )


def get_max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of ``rows`` in the largest partition."""
    partition_ids_df = rows.select(
        spark_partition_id().alias("partition"), F.hash(*rows.columns).alias("h")
    )
    sizes = [
        size
        for _, size, _ in collect_tuples(
            partition_ids_df.groupBy("partition").agg(count("h"), F.max("h"))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_running_values_distribute_hot_key_across_partitions(session, hot_key):
    numbered_df = with_running_values(
        create_skewed_df(session, hot_key), "key", ["time", "id"], {"n": RowNumber()}
    )
    assert get_max_partition_share(numbered_df) < 0.15


def test_assign_keys_distributes_rows_across_partitions(session):
    with ScratchDir(session) as scratch:
        assert (
            get_max_partition_share(
                assign_keys(create_skewed_df(session), "surrogate", ["id"], scratch)
            )
            < 0.2
        )


def test_assign_keys_evaluates_input_once(session):
    evaluated_rows = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    with ScratchDir(session) as scratch:
        assign_keys(
            session.range(500).mapInArrow(count_rows, "id bigint"),
            "key",
            ["id"],
            scratch,
        ).collect()
    assert evaluated_rows.value == 500


def test_range_join_distributes_hot_key_across_partitions(session):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE"
    earlier_df = session.range(400).selectExpr("0L AS key", f"{timestamp_expr} AS stop")
    later_df = session.range(400).selectExpr(
        "id", "0L AS key", f"{timestamp_expr} AS start"
    )
    pairs_df = join_within_days(
        earlier_df, later_df, "key", "stop", "start", 30, row_id="id"
    )
    assert (
        pairs_df.count() == 400 * 399 // 2 and get_max_partition_share(pairs_df) < 0.3
    )


def test_distinct_pairs_shuffle_each_side_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    code_lists = [
        CodeList(
            session.range(9).selectExpr(f"id AS {key}", "id % 7 AS text"), key, ["text"]
        )
        for key in "ab"
    ]
    bridge_dfs = [
        session.range(NUM_ROWS).selectExpr("id DIV 3 AS owner", f"id % 9 AS {key}")
        for key in "ab"
    ]
    plan = get_executed_plan(
        build_distinct_pairs(*bridge_dfs, "owner", *code_lists)
        .groupBy("a", "b")
        .count()
    )
    assert (
        plan.count("Exchange hashpartitioning(owner") == 2
        and "hashpartitioning(~" not in plan
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(session):
    uniform_df = session.range(NUM_ROWS).selectExpr(
        "id AS key", "explode(array(1, 2)) AS partner"
    )
    assert (
        get_max_partition_share(
            join_many_to_many(uniform_df, create_skewed_df(session), "key", "id")
        )
        < 0.15
    )


def test_running_values_use_single_window_without_skew(session):
    df = session.range(NUM_ROWS).selectExpr("id", "id DIV 4 AS key")
    plan = get_executed_plan(with_running_values(df, "key", ["id"], {"n": RowNumber()}))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_aqe_skew_join_applies_to_aggregated_lookup(session):
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key_counts_df = (
        create_skewed_df(session).groupBy("key").agg(count("*").alias("size"))
    )
    aggregated_df = (
        join_lookup(create_skewed_df(session), key_counts_df, "key")
        .groupBy("key")
        .agg(F.max("size"), F.max("id"))
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_is_salted_when_aqe_is_disabled(session, hot_key):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = create_skewed_df(session, hot_key)
    lookup_df = session.range(0, NUM_ROWS, 2).selectExpr(
        "int(id) AS number", "id + 1 AS successor"
    )
    assert (
        get_max_partition_share(join_lookup(skewed_df, lookup_df, {"key": "number"}))
        < 0.15
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        expected_df = skewed_df.join(lookup_df, expr("key = number"), how).drop(
            "number"
        )
        assert collect_multiset(
            join_lookup(skewed_df, lookup_df, {"key": "number"}, how)
        ) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    "job",
    [
        "compare_readmission_attribution",
        "provider_version_at_encounter",
        "allocate_revenue_to_diagnoses",
        "allocate_revenue_to_procedures",
        "materialize_diagnosis_procedure_pairs",
    ],
)
def test_skew_handling_preserves_results(spark, awkward_dir, job):
    assert_matches_sql(
        JOBS[job](create_large_scale_session(spark), awkward_dir), job, awkward_dir
    )


@pytest.mark.parametrize(
    "job", ["source_monthly_encounters", "source_revenue", "warehouse_revenue"]
)
def test_yearly_reports_push_down_date_filter_and_prune_columns(
    spark, awkward_dir, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(JOBS[job](session, awkward_dir))
    assert (
        "GreaterThanOrEqual(encounter_date" in plan
        and "LessThan(encounter_date" in plan
    )
    for unexpected in (
        "wait_time_minutes",
        "payment_date",
        "Cartesian",
        "NestedLoop",
        "Python",
    ):
        assert unexpected not in plan


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("source_monthly_encounters", ["-month", "specialty_name", "encounter_type"]),
        ("source_top_pairs", ["-encounter_count"]),
        ("source_readmission_rate", ["-readmission_rate_pct"]),
        ("source_revenue", ["-month", "-total_allowed"]),
        ("warehouse_monthly_encounters", ["month", "specialty_name", "encounter_type"]),
        ("warehouse_top_pairs", ["-encounter_count"]),
        ("warehouse_readmission_rate", ["-readmission_rate_pct"]),
        ("warehouse_revenue", ["month", "-total_allowed"]),
    ],
)
def test_report_results_are_sorted(spark, awkward_dir, job, order):
    rows = JOBS[job](spark, awkward_dir).collect()
    expected = list(rows)
    for sort_spec in reversed(order):
        column = sort_spec.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_spec != column,
        )
    assert len(rows) > 1 and rows == expected
