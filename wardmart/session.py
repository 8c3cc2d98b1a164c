"""SparkSession configuration and session utilities shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# These settings only affect performance. Every job produces the same results without them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the explain output after every stage, and a load's full plan is long.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    _SKEWED_BLOCK_SETTING: "5",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily load compiles several hundred generated classes, which the next day's load reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000

_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_listing_lock = Lock()


def session_builder(app_name: str = "wardmart") -> SparkSession.Builder:
    """Return a session builder configured with ``SESSION_SETTINGS``, leaving the master unset."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def direct_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable parallel partition discovery in local mode, since a listing job only helps on a cluster."""
    if not is_local(spark):
        yield
        return
    with _listing_lock:
        previous_threshold = spark.conf.get(_LISTING_SETTING, None)
        spark.conf.set(_LISTING_SETTING, 2**31 - 1)
        try:
            yield
        finally:
            if previous_threshold is None:
                spark.conf.unset(_LISTING_SETTING)
            else:
                spark.conf.set(_LISTING_SETTING, previous_threshold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count for ``rows`` rows that keeps the cores busy and bounds per-task memory."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(2, parallelism, -(-rows // ROWS_PER_TASK))


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE is configured to detect and split skewed join partitions."""
    aqe_settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    has_accurate_block_sizes = (
        get_shuffle_partitions(spark) <= 2000
        or float(spark.conf.get(_SKEWED_BLOCK_SETTING, "-1")) > 0
    )
    return has_accurate_block_sizes and all(
        spark.conf.get(setting).lower() == "true" for setting in aqe_settings
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling a load cancels all of its jobs.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        return [future.result() for future in [pool.submit(job) for job in jobs]]
