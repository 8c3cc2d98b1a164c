"""Patient and provider dimensions with raw values, for consumers that need the data as entered.

These optional tables supplement the star schema with each member's latest state and its SCD Type 2
history, which has one surrogate key per version.
"""

from __future__ import annotations

from wardmart.model.declarations import Dimension, Field
from wardmart.sources.schemas import SOURCE_COLUMNS

# Tracked columns: a change to any of these creates a new version.
DEMOGRAPHIC_COLUMNS = ("mrn", "first_name", "last_name", "date_of_birth", "gender")
PROVIDER_ASSIGNMENT_COLUMNS = ("specialty_id", "department_id")

# Columns stored in the latest-state tables.
PATIENT_STATE_COLUMNS = (*DEMOGRAPHIC_COLUMNS, "is_test_patient")
PROVIDER_STATE_COLUMNS = (
    "first_name",
    "last_name",
    "credential",
    *PROVIDER_ASSIGNMENT_COLUMNS,
    "is_active",
)


def _get_source_fields(table: str, *columns: str) -> list[Field]:
    return [Field(name, SOURCE_COLUMNS[table][name]) for name in columns]


DELIVERED_PATIENTS = Dimension(
    "dim_patient_delivered",
    key="patient_key",
    member_id="patient_id",
    fields=(
        Field("patient_key", "bigint"),
        *_get_source_fields(
            "patients", "patient_id", "change_id", *PATIENT_STATE_COLUMNS
        ),
    ),
)

DELIVERED_PROVIDERS = Dimension(
    "dim_provider_delivered",
    key="provider_key",
    member_id="provider_id",
    fields=(
        Field("provider_key", "bigint"),
        *_get_source_fields(
            "provider_changes", "provider_id", "change_id", *PROVIDER_STATE_COLUMNS
        ),
        Field("specialty_name", "string"),
        Field("department_name", "string"),
    ),
)

PATIENT_HISTORY = Dimension(
    "dim_patient_history", key="patient_key", member_id="patient_id"
)
PROVIDER_HISTORY = Dimension(
    "dim_provider_history", key="provider_key", member_id="provider_id"
)
