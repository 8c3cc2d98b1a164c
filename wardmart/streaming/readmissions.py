"""Streaming readmission detection that handles out-of-order encounters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    collect_set,
    date_add,
    explode,
    lit,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from wardmart.functions.dates import (
    calendar_days_between,
    is_within_days_after,
    month_key,
    time_bucket,
)
from wardmart.model.codes import READMISSION_DAYS
from wardmart.model.declarations import Field, Table
from wardmart.model.history import find_prior_discharges
from wardmart.model.visits import IS_INPATIENT, map_encounters_to_visits
from wardmart.operators.joins import join_lookup
from wardmart.session import run_concurrently
from wardmart.streaming.sink import stream_into
from wardmart.warehouse.store import Batch, Step, Warehouse, filter_by_months

READMISSIONS = Table(
    "readmissions_current",
    fields=(
        Field("encounter_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("encounter_date", "timestamp_ntz"),
        Field("prior_encounter_id", "bigint"),
        Field("prior_discharge", "timestamp_ntz"),
        Field("days_to_readmit", "int"),
    ),
)

PROCESSED_STAYS = Table(
    "etl_seen_stays",
    partition_by="month_key",
    fields=(
        Field("encounter_id", "bigint"),
        Field("source_patient_id", "bigint"),
        Field("encounter_date", "timestamp_ntz"),
        Field("discharge_date", "timestamp_ntz"),
        Field("month_key", "int"),
    ),
)
"""Append-only table of processed inpatient stays, each stored in its admission and discharge month partitions."""

_STAY_COLUMNS = PROCESSED_STAYS.columns[:-1]
_MIN_DAYS_PER_MONTH = 28


def stream_encounters(
    warehouse: Warehouse, encounters: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`READMISSIONS` from a stream of ``encounters``."""
    visits = map_encounters_to_visits(
        encounters.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL")
    )

    def build_step(micro_batch_df: DataFrame) -> Step:
        return partial(_detect_readmissions, stays=micro_batch_df)

    inpatient_stays = visits.where(IS_INPATIENT).select(*_STAY_COLUMNS)
    return stream_into(
        warehouse, "stays", inpatient_stays, build_step, trigger_interval
    )


def _detect_readmissions(
    batch: Batch, stays: DataFrame, days: int = READMISSION_DAYS
) -> None:
    """Record the unprocessed ``stays`` and recompute readmissions for the admissions they affect.

    A new stay affects its own admission and any admission within ``days`` after its discharge. Only
    those time ranges are recomputed for each patient, and only their month partitions are read.
    """
    processed_stays = batch.scratch.stage(
        _read_processed_stays_in_window(batch, stays, 2 * days)
    )
    incoming_stays = stays.dropDuplicates(["encounter_id"])
    new_stays = batch.scratch.stage(
        incoming_stays.join(processed_stays, "encounter_id", "left_anti")
    )

    admit_bucket = time_bucket("encounter_date", days)
    discharge_bucket = time_bucket("discharge_date", days)
    affected_buckets = array(admit_bucket, discharge_bucket, discharge_bucket + 1)
    # A readmission falls in the same time bucket as its prior discharge, or in the next one.
    lookback_buckets = array(
        admit_bucket - 1,
        admit_bucket,
        discharge_bucket - 1,
        discharge_bucket,
        discharge_bucket + 1,
    )

    def get_stays_in_buckets(target_buckets: Column, stay_bucket: Column) -> DataFrame:
        bucket_keys = new_stays.select(
            "source_patient_id", explode(target_buckets).alias("block")
        ).distinct()
        existing_stays = join_lookup(
            processed_stays.withColumn("block", stay_bucket),
            bucket_keys,
            bucket_keys.columns,
            "left_semi",
        )
        return new_stays.unionByName(existing_stays.drop("block"))

    admissions = get_stays_in_buckets(affected_buckets, admit_bucket)
    candidate_stays = admissions.unionByName(
        get_stays_in_buckets(lookback_buckets, discharge_bucket)
    )
    readmissions = (
        admissions.join(
            find_prior_discharges(candidate_stays.dropDuplicates(["encounter_id"])),
            "encounter_id",
        )
        .where(is_within_days_after("prior_discharge", "encounter_date", days))
        .withColumnRenamed("source_patient_id", "patient_id")
        .withColumn(
            "days_to_readmit",
            calendar_days_between("prior_discharge", "encounter_date"),
        )
    )
    # Readmissions are never retracted: a new stay can only supply a more recent prior discharge.
    readmissions = batch.scratch.stage(readmissions)
    new_ids = new_stays.select("encounter_id")
    existing_stay_readmissions = readmissions.join(new_ids, "encounter_id", "left_anti")
    updates = join_lookup(
        existing_stay_readmissions,
        new_ids,
        {"prior_encounter_id": "encounter_id"},
        "left_semi",
    )
    upserts = readmissions.join(new_ids, "encounter_id", "left_semi").unionByName(
        updates
    )
    months = array_distinct(
        array_compact(array(month_key("encounter_date"), month_key("discharge_date")))
    )
    writes = [
        partial(batch.upsert, READMISSIONS, upserts, updates.select("encounter_id")),
        partial(
            batch.append,
            PROCESSED_STAYS,
            new_stays.withColumn("month_key", explode(months)),
        ),
    ]
    run_concurrently(batch.spark, writes)


def _read_processed_stays_in_window(
    batch: Batch, stays: DataFrame, days: int
) -> DataFrame:
    """Read processed stays for the patients in ``stays``, from months within ``days`` of any admission or discharge."""
    day_offsets = lit([*range(-days, days, _MIN_DAYS_PER_MONTH), days])
    stay_dates = stays.selectExpr(
        "explode(array(date(encounter_date), date(discharge_date))) AS day"
    ).distinct()
    window_dates = stay_dates.select(
        explode(transform(day_offsets, lambda offset: date_add("day", offset))).alias(
            "day"
        )
    )
    (months,) = window_dates.agg(collect_set(month_key("day"))).first()
    patient_ids = stays.select("source_patient_id").distinct()
    processed_stays = filter_by_months(batch.read(PROCESSED_STAYS), months).select(
        *_STAY_COLUMNS
    )
    return join_lookup(
        processed_stays, patient_ids, "source_patient_id", "left_semi"
    ).distinct()
