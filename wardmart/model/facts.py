"""Build the fact table: one row per encounter, with all measures precomputed for reporting."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardmart.functions.dates import timestamp_ntz_literal
from wardmart.model.billing import BILLING_COLUMNS, get_latest_bills, with_billing
from wardmart.model.clinical import (
    DIAGNOSIS_COLUMNS,
    with_diagnosis_measures,
    with_procedure_count,
)
from wardmart.model.history import (
    READMISSION_COLUMNS,
    VISIT_HISTORY_COLUMNS,
    with_readmission_flags,
    with_visit_history,
)
from wardmart.model.star import StarSchema
from wardmart.model.tables import DIM_DEPARTMENT, DIM_PATIENT, DIM_PROVIDER
from wardmart.model.visits import (
    DATE_KEY_COLUMNS,
    STAY_COLUMNS,
    with_date_keys,
    with_stay_measures,
)
from wardmart.sources.extracts import Source

SOURCE_SYSTEM = "OLTP"
AUDIT_COLUMNS = ("etl_batch_id", "etl_loaded_date", "etl_updated_date", "source_system")


def build_facts(
    visits: DataFrame,
    source: Source,
    star: StarSchema,
    columns: Collection[str],
    stays: DataFrame | None = None,
) -> DataFrame:
    """Add the requested fact ``columns`` to ``visits``, which must already have surrogate keys.

    Only the transformations and source tables required for these columns are included in the plan.
    Pass ``stays`` for readmission detection if ``visits`` lacks some of the relevant inpatient stays.

    Steps are ordered so that consecutive ones reuse a shuffle: first all joins on encounter, then
    the two steps keyed by patient.
    """

    def any_requested(*names: str) -> bool:
        return any(name in columns for name in names)

    facts = visits
    if any_requested(*READMISSION_COLUMNS):
        facts = with_readmission_flags(facts, stays).drop("prior_discharge")
    if any_requested(*BILLING_COLUMNS):
        facts = with_billing(
            facts, get_latest_bills(source["billing"]).drop("billing_id")
        )
    if any_requested(*DIAGNOSIS_COLUMNS):
        facts = with_diagnosis_measures(facts, source["encounter_diagnoses"], star)
    if any_requested("procedure_count"):
        facts = with_procedure_count(facts, source["encounter_procedures"])
    if any_requested(*VISIT_HISTORY_COLUMNS):
        facts = with_visit_history(facts)
    if any_requested("patient_key"):
        facts = star.resolve(facts, DIM_PATIENT, by="source_patient_id")
    if any_requested("provider_key", "specialty_key"):
        provider_attributes = (
            ["specialty_key"] if any_requested("specialty_key") else []
        )
        facts = star.resolve(
            facts, DIM_PROVIDER, *provider_attributes, by="source_provider_id"
        )
    if any_requested("department_key"):
        facts = star.resolve(facts, DIM_DEPARTMENT, by="source_department_id")
    if any_requested(*DATE_KEY_COLUMNS):
        facts = with_date_keys(facts)
    if any_requested(*STAY_COLUMNS):
        facts = with_stay_measures(facts)
    return facts


def with_audit_columns(
    facts: DataFrame, batch_id: int, loaded_at: datetime
) -> DataFrame:
    """Add the ETL audit columns, using ``loaded_at`` as both the load and the update timestamp."""
    return facts.withColumns(
        {
            "etl_batch_id": lit(batch_id),
            "etl_loaded_date": timestamp_ntz_literal(loaded_at),
            "etl_updated_date": timestamp_ntz_literal(loaded_at),
            "source_system": lit(SOURCE_SYSTEM),
        }
    )
