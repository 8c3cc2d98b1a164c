"""Ad hoc ingestion outside the regular extracts: text dumps, code releases and late-arriving bills."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.declarations import Dimension, Table
from wardmart.model.tables import DIM_DIAGNOSIS, DIM_PATIENT, DIM_PROCEDURE
from wardmart.operators.sets import union_all
from wardmart.reports.finance import from_summary
from wardmart.reports.source_questions import (
    DIAGNOSIS_TEXT_COLUMNS,
    PROCEDURE_TEXT_COLUMNS,
)
from wardmart.sources.extracts import Source
from wardmart.sources.text_dump import read_text_dump
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.dimension_loads import merge_code_release
from wardmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_VERSION_COLUMNS = (
    "change_id",
    "patient_id",
    "mrn",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "effective_date",
    "end_date",
    "is_current",
    "is_test_patient",
)
PATIENT_VERSIONS = Table(
    "stg_patient_versions", DIM_PATIENT.only(*_VERSION_COLUMNS).fields
)
CAST_FAILURES = Table("etl_cast_failures")

_CODE_SETS = {
    "diagnosis": (DIM_DIAGNOSIS, *DIAGNOSIS_TEXT_COLUMNS),
    "procedure": (DIM_PROCEDURE, *PROCEDURE_TEXT_COLUMNS),
}


def ingest_patient_dump(warehouse: Warehouse, dump_dir: str) -> DataFrame:
    """Load a CSV dump of patient versions, casting to the declared schema and deduplicating rows.

    Values that fail to cast are written to :data:`CAST_FAILURES` along with their source rows.
    """
    dump = read_text_dump(warehouse.spark, dump_dir, PATIENT_VERSIONS)
    outputs = {
        PATIENT_VERSIONS: dump.conformed().distinct(),
        CAST_FAILURES: dump.cast_failures(),
    }
    snapshot = warehouse.run_batch(
        "patient-dump", lambda batch: batch.replace_all(outputs)
    )
    failure_count = snapshot.read(CAST_FAILURES).count()
    if failure_count:
        log.warning(
            "%d values in %s cannot be cast; see %s",
            failure_count,
            dump_dir,
            CAST_FAILURES.name,
        )
    return snapshot.read(PATIENT_VERSIONS, *_VERSION_COLUMNS)


def ingest_code_release(warehouse: Warehouse, release: Source) -> DataFrame:
    """Insert the new diagnosis and procedure codes in a release, and return the action for every code.

    The action is ``added`` for a new code, ``ignored`` for an existing code (updates are not
    applied), or ``kept`` for an existing code that is missing from the release.
    """
    before = warehouse.snapshot()
    after = warehouse.run_batch(
        "code-release", partial(merge_code_release, delivered=release)
    )

    def classify_codes(
        code_set: str, dimension: Dimension, code_column: str, description_column: str
    ) -> DataFrame:
        business_key = dimension.member_id
        surrogate_key = dimension.key
        old_keys = before.read(dimension).selectExpr(
            business_key, f"{surrogate_key} AS key_before"
        )
        released_ids = (
            release[dimension.source]
            .selectExpr(business_key, "true AS is_released")
            .distinct()
        )
        return (
            after.read(dimension)
            .where(f"{surrogate_key} != {UNKNOWN_KEY}")
            .join(old_keys, business_key, "left")
            .join(released_ids, business_key, "left")
            .selectExpr(
                f"'{code_set}' AS code_set",
                f"{business_key} AS code_id",
                f"{code_column} AS code",
                f"{description_column} AS description",
                "nvl2(key_before, nvl2(is_released, 'ignored', 'kept'), 'added') AS action",
                "key_before",
                f"{surrogate_key} AS key_after",
            )
        )

    return union_all(
        classify_codes(name, *code_set) for name, code_set in _CODE_SETS.items()
    )


def ingest_late_bills(
    warehouse: Warehouse, bills: DataFrame, source: Source
) -> DataFrame:
    """Apply late-arriving ``bills`` to existing facts, and return monthly totals from the refreshed summary.

    ``source`` must contain all bills, including the late ones.
    """
    snapshot = warehouse.run_batch(
        "late-bills", Delivery({"billing": bills}, source).steps()
    )
    monthly_totals = from_summary(snapshot, ["year", "month"])
    return monthly_totals.select(
        "year", "month", "encounter_count", "total_claimed", "total_allowed"
    )
