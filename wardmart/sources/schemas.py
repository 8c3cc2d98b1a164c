"""Declared schemas of the extracts from the hospital's transactional system."""

from __future__ import annotations

_PROVIDER_COLUMNS = {
    "provider_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "credential": "string",
    "npi": "string",
    "specialty_id": "bigint",
    "department_id": "bigint",
    "provider_type": "string",
    "is_active": "boolean",
    "hire_date": "date",
}

_ENCOUNTER_COLUMNS = {
    "encounter_id": "bigint",
    "patient_id": "bigint",
    "provider_id": "bigint",
    "department_id": "bigint",
    "encounter_type": "string",
    "encounter_date": "timestamp_ntz",
    "discharge_date": "timestamp_ntz",
    "wait_time_minutes": "int",
    "is_planned_readmission": "boolean",
    "had_complication": "boolean",
}

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "specialties": {
        "specialty_id": "bigint",
        "specialty_name": "string",
        "specialty_code": "string",
        "specialty_category": "string",
        "specialty_description": "string",
        "is_surgical": "boolean",
        "is_primary_care": "boolean",
        "requires_referral": "boolean",
    },
    "departments": {
        "department_id": "bigint",
        "department_name": "string",
        "department_code": "string",
        "floor": "int",
        "building": "string",
        "capacity": "int",
        "department_type": "string",
        "service_line": "string",
        "is_inpatient": "boolean",
        "is_outpatient": "boolean",
        "is_emergency": "boolean",
        "is_critical_care": "boolean",
    },
    "diagnosis_codes": {
        "diagnosis_id": "bigint",
        "icd10_code": "string",
        "icd10_description": "string",
        "body_system": "string",
        "severity_level": "string",
        "is_chronic": "boolean",
        "is_acute": "boolean",
        "is_reportable": "boolean",
        "is_preventable": "boolean",
        "added_date": "date",
    },
    "procedure_codes": {
        "procedure_id": "bigint",
        "cpt_code": "string",
        "cpt_description": "string",
        "procedure_type": "string",
        "body_region": "string",
        "relative_value_units": "decimal(10,2)",
        "typical_reimbursement": "decimal(10,2)",
        "typical_duration_minutes": "int",
        "requires_anesthesia": "boolean",
        "is_surgical": "boolean",
        "is_invasive": "boolean",
        "requires_pre_auth": "boolean",
        "added_date": "date",
    },
    "providers": _PROVIDER_COLUMNS,
    "provider_changes": {
        "change_id": "bigint",
        **_PROVIDER_COLUMNS,
        "effective_date": "date",
        "extract_date": "date",
    },
    "patients": {
        "patient_id": "bigint",
        "mrn": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "gender": "string",
        "is_test_patient": "boolean",
        "change_id": "bigint",
        "effective_date": "date",
        "extract_date": "date",
    },
    "encounters": _ENCOUNTER_COLUMNS,
    "encounter_changes": {
        "change_id": "bigint",
        **_ENCOUNTER_COLUMNS,
        "is_deleted": "boolean",
        "extract_date": "date",
    },
    "encounter_diagnoses": {
        "encounter_id": "bigint",
        "diagnosis_id": "bigint",
        "diagnosis_sequence": "int",
        "present_on_admission": "string",
    },
    "encounter_procedures": {
        "line_id": "bigint",
        "encounter_id": "bigint",
        "procedure_id": "bigint",
        "procedure_date": "date",
        "procedure_quantity": "int",
        "procedure_modifier": "string",
        "procedure_charge": "decimal(10,2)",
        "procedure_payment": "decimal(10,2)",
        "performing_provider_id": "bigint",
    },
    "billing": {
        "billing_id": "bigint",
        "encounter_id": "bigint",
        "claim_amount": "decimal(12,2)",
        "allowed_amount": "decimal(12,2)",
        "patient_responsibility": "decimal(12,2)",
        "insurance_payment": "decimal(12,2)",
        "claim_status": "string",
        "claim_date": "date",
        "payment_date": "date",
    },
}

_CHANGE = {"change_id": "bigint"}
_DELIVERY = {"extract_date": "date"}
_ORGANIZATION_COLUMNS = {
    name: data_type
    for table in ("specialties", "departments")
    for name, data_type in SOURCE_COLUMNS[table].items()
    if not name.endswith(("_name", "_code"))
}
SOURCE_COLUMNS |= {
    "organization_changes": {
        **_CHANGE,
        "member_name": "string",
        "member_code": "string",
        **_ORGANIZATION_COLUMNS,
        **_DELIVERY,
    },
    "late_diagnoses": {**SOURCE_COLUMNS["encounter_diagnoses"], **_DELIVERY},
    "late_procedures": {
        **_CHANGE,
        **SOURCE_COLUMNS["encounter_procedures"],
        **_DELIVERY,
    },
    "late_billing": {**_CHANGE, **SOURCE_COLUMNS["billing"], **_DELIVERY},
}

# Maps full-extract tables to the daily change feed that carries their inserts and corrections.
CHANGE_FEED_BY_TABLE = {
    "specialties": "organization_changes",
    "departments": "organization_changes",
    "providers": "provider_changes",
    "encounters": "encounter_changes",
    "encounter_diagnoses": "late_diagnoses",
    "encounter_procedures": "late_procedures",
    "billing": "late_billing",
}

# Deduplication key per table: rows with the same value are duplicates. Encounter diagnoses have no row ID.
ROW_ID_COLUMNS = {
    "specialties": "specialty_id",
    "departments": "department_id",
    "diagnosis_codes": "diagnosis_id",
    "procedure_codes": "procedure_id",
    "providers": "provider_id",
    "provider_changes": "change_id",
    "patients": "change_id",
    "encounters": "encounter_id",
    "encounter_changes": "change_id",
    "encounter_procedures": "line_id",
    "billing": "billing_id",
}

CHANGE_TABLES = tuple(dict.fromkeys(CHANGE_FEED_BY_TABLE.values()))
DAILY_FEEDS = ("patients", *CHANGE_TABLES)
FULL_EXTRACT_TABLES = tuple(
    name for name in SOURCE_COLUMNS if name not in CHANGE_TABLES
)
# These twelve tables are required in every source. The other four feeds are optional.
CORE_TABLES = (*FULL_EXTRACT_TABLES, "provider_changes", "encounter_changes")
ENCOUNTER_DETAIL_TABLES = ("encounter_diagnoses", "encounter_procedures", "billing")
ENCOUNTER_TABLES = ("encounters", *ENCOUNTER_DETAIL_TABLES)
LATE_DETAIL_TABLES = tuple(
    CHANGE_FEED_BY_TABLE[name] for name in ENCOUNTER_DETAIL_TABLES
)


def get_source_schema(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_COLUMNS[table].items()
    )
