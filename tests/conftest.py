"""Shared fixtures: one SparkContext per test run, used by sessions with different configurations."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_extract import generate_edge_case_tables
from tests.job_runs import JobResultCache
from tests.support import write_extract
from wardmart.session import session_builder
from wardmart.sources.scratch import CHECKPOINT_SETTING
from wardmart.warehouse.store import Warehouse

# Compilation dominates the runtime on small inputs; these settings reduce that overhead.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config(map=_SMALL_DATA_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case extract with two files per table and return its directory."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session", autouse=True)
def job_runs(
    request, spark, awkward_dir, tmp_path_factory
) -> Iterator[dict[str, JobResultCache]]:
    """Yield job result caches keyed by extract. Jobs needed by the selected tests are submitted up front."""
    executor = ThreadPoolExecutor(max_workers=4)
    caches = {
        "awkward": JobResultCache(executor, spark, awkward_dir, "America/New_York"),
        "empty": JobResultCache(
            executor, spark, write_extract(tmp_path_factory.mktemp("empty"), {})
        ),
    }
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if params.get("results") == "sample" and "sample" not in caches:
            caches["sample"] = JobResultCache(
                executor, spark, str(request.getfixturevalue("data_dir") / "sf0.001")
            )
        if "results" in params and "job" in params:
            caches[params["results"]].start(params["job"])
    yield caches
    executor.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Move tests that wait for background jobs to the end of the run."""
    items.sort(key=lambda item: "results" in item.fixturenames)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_plans(monkeypatch: pytest.MonkeyPatch, tmp_path: Path) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table under the test's ``tmp_path``."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        if f"{tmp_path}/" in path:
            table = path.partition(f"{tmp_path}/")[2].rpartition("/")[0]
            plans[table] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
