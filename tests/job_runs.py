"""Run catalog jobs in the background. On small inputs they are mostly idle, so they run well concurrently."""

from __future__ import annotations

from concurrent.futures import Executor, Future

import pyarrow as pa
from pyspark.sql import SparkSession

from wardmart.plans.catalog import JOBS


class JobResultCache:
    """Cache of job results for one extract. Each job runs once, in its own SparkSession."""

    def __init__(
        self,
        executor: Executor,
        spark: SparkSession,
        source_dir: str,
        time_zone: str = "UTC",
    ):
        self.spark, self.source_dir = spark, source_dir
        self._pool, self._time_zone = executor, time_zone
        self._started: dict[str, Future] = {}

    def start(self, job: str) -> Future:
        if job not in self._started:
            self._started[job] = self._pool.submit(self._run, job)
        return self._started[job]

    def __getitem__(self, job: str) -> pa.Table:
        return self.start(job).result()

    def _run(self, job: str) -> pa.Table:
        session = self.spark.newSession()
        session.conf.set("spark.sql.session.timeZone", self._time_zone)
        return JOBS[job](session, self.source_dir).toArrow()
