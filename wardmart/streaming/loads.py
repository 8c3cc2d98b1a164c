"""Streaming versions of the daily load and the patient dimension load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardmart.model.as_delivered import DELIVERED_PATIENTS
from wardmart.model.dimensions import normalize_gender
from wardmart.sources.extracts import Source
from wardmart.streaming.sink import stream_into
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.dimension_loads import overwrite_members
from wardmart.warehouse.store import Step, Warehouse


def stream_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    source: Source,
    table: str = "encounter_changes",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run the daily load on each micro-batch of ``changes``, a stream of one of the daily feeds."""

    def build_steps(micro_batch_df: DataFrame) -> dict[str, Step]:
        return Delivery({table: micro_batch_df}, source).steps()

    return stream_into(warehouse, table, changes, build_steps, trigger_interval)


def stream_patients(
    warehouse: Warehouse, versions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each patient's latest version under a stable key (SCD Type 1). Only gender is normalized."""

    def build_step(micro_batch_df: DataFrame) -> Step:
        return partial(
            overwrite_members, dimension=DELIVERED_PATIENTS, delivered=micro_batch_df
        )

    normalized_df = versions.withColumn("gender", normalize_gender("gender"))
    return stream_into(
        warehouse, "patient-versions", normalized_df, build_step, trigger_interval
    )
