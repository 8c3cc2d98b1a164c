"""Schemas of the twelve warehouse tables: columns, types, defaults, keys and unknown members.

Ids, surrogate keys and aggregate counts are 64-bit, and totals have a precision of 22 digits, to
avoid overflow at any data volume.
"""

from __future__ import annotations

from wardmart.functions.dates import MAX_DATE, UNKNOWN_DATE
from wardmart.model import codes
from wardmart.model.declarations import Dimension, Field, Table, boolean_field

_VALIDITY_FIELDS = (
    Field("effective_date", "date", required=True),
    Field("end_date", "date", default=f"DATE '{MAX_DATE}'"),
    boolean_field("is_current", default=True),
)

# The last source change applied to a row, so that an older, late-arriving change cannot overwrite it.
_CHANGE_ID_FIELD = Field("change_id", "bigint")

# The fact, bridge and summary tables are partitioned by admission month.
_MONTH_KEY_FIELD = Field("month_key", "int", required=True)

DIM_DATE = Dimension(
    "dim_date",
    key="date_key",
    unique=(("calendar_date",),),
    fields=(
        Field("date_key", "int", required=True),
        Field("calendar_date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", "varchar(20)", required=True),
        Field("month_abbr", "char(3)", required=True),
        Field("week_of_year", "int", required=True),
        Field("day_of_month", "int", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", "varchar(20)", required=True),
        Field("day_abbr", "char(3)", required=True),
        Field("is_weekend", "boolean", required=True),
        boolean_field("is_holiday"),
        Field("is_weekday", "boolean", required=True),
        Field("fiscal_year", "int", required=True),
        Field("fiscal_quarter", "int", required=True),
        Field("fiscal_month", "int", required=True),
        Field("fiscal_week", "int", required=True),
        Field("day_of_year", "int", required=True),
        Field("week_of_month", "int", required=True),
    ),
    unknown={
        "calendar_date": UNKNOWN_DATE,
        "year": 1900,
        "quarter": 1,
        "month": 1,
        "month_name": "Unknown",
        "month_abbr": "Unk",
        "week_of_year": 1,
        "day_of_month": 1,
        "day_of_week": 1,
        "day_name": "Unknown",
        "day_abbr": "Unk",
        "is_weekend": False,
        "is_weekday": True,
        "fiscal_year": 1900,
        "fiscal_quarter": 1,
        "fiscal_month": 1,
        "fiscal_week": 1,
        "day_of_year": 1,
        "week_of_month": 1,
    },
)

DIM_PATIENT = Dimension(
    "dim_patient",
    key="patient_key",
    source="patients",
    member_id="patient_id",
    unique=(("patient_id",),),
    fields=(
        Field("patient_key", "bigint", required=True),
        Field("patient_id", "bigint", required=True),
        Field("mrn", "varchar(20)", required=True),
        Field("first_name", "varchar(100)", required=True),
        Field("last_name", "varchar(100)", required=True),
        Field("full_name", "varchar(200)", required=True),
        Field("date_of_birth", "date", required=True),
        Field("age", "int", required=True),
        Field("age_group", "varchar(20)", required=True),
        Field("age_decade", "varchar(20)", required=True),
        Field("gender", "char(1)", required=True, codes=tuple(codes.GENDERS)),
        Field("gender_description", "varchar(20)", required=True),
        *_VALIDITY_FIELDS,
        boolean_field("is_test_patient"),
        _CHANGE_ID_FIELD,
    ),
    unknown={
        "mrn": "UNKNOWN",
        "first_name": "Unknown",
        "last_name": "Patient",
        "full_name": "Unknown Patient",
        "date_of_birth": UNKNOWN_DATE,
        "age": 0,
        "age_group": "Unknown",
        "age_decade": "Unknown",
        "gender": "U",
        "gender_description": "Unknown",
        "effective_date": UNKNOWN_DATE,
    },
)

DIM_SPECIALTY = Dimension(
    "dim_specialty",
    key="specialty_key",
    source="specialties",
    member_id="specialty_id",
    unique=(("specialty_id",),),
    fields=(
        Field("specialty_key", "bigint", required=True),
        Field("specialty_id", "bigint", required=True),
        Field("specialty_name", "varchar(100)", required=True),
        Field("specialty_code", "varchar(10)", required=True),
        Field("specialty_category", "varchar(50)"),
        Field("specialty_description", "string"),
        boolean_field("is_surgical"),
        boolean_field("is_primary_care"),
        boolean_field("requires_referral"),
        _CHANGE_ID_FIELD,
    ),
    unknown={
        "specialty_name": "Unknown Specialty",
        "specialty_code": "UNK",
        "specialty_category": "Unknown",
    },
)

DIM_DEPARTMENT = Dimension(
    "dim_department",
    key="department_key",
    source="departments",
    member_id="department_id",
    unique=(("department_id",),),
    fields=(
        Field("department_key", "bigint", required=True),
        Field("department_id", "bigint", required=True),
        Field("department_name", "varchar(100)", required=True),
        Field("department_code", "varchar(20)"),
        Field("floor", "int"),
        Field("building", "varchar(50)"),
        Field("capacity", "int"),
        Field("department_type", "varchar(50)"),
        Field("service_line", "varchar(100)"),
        boolean_field("is_inpatient"),
        boolean_field("is_outpatient"),
        boolean_field("is_emergency"),
        boolean_field("is_critical_care"),
        Field("phone", "varchar(20)"),
        Field("email", "varchar(100)"),
        _CHANGE_ID_FIELD,
    ),
    unknown={
        "department_name": "Unknown Department",
        "department_code": "UNK",
        "department_type": "Unknown",
    },
)

DIM_PROVIDER = Dimension(
    "dim_provider",
    key="provider_key",
    source="providers",
    member_id="provider_id",
    unique=(("provider_id",),),
    fields=(
        Field("provider_key", "bigint", required=True),
        Field("provider_id", "bigint", required=True),
        Field("first_name", "varchar(100)", required=True),
        Field("last_name", "varchar(100)", required=True),
        Field("full_name", "varchar(200)", required=True),
        Field(
            "credential",
            "varchar(20)",
            required=True,
            codes=(*codes.CREDENTIALS, "UNK"),
        ),
        Field("npi", "varchar(10)"),
        Field("license_number", "varchar(50)"),
        Field("specialty_key", "bigint", required=True, parent="dim_specialty"),
        Field("specialty_name", "varchar(100)", required=True),
        Field("specialty_code", "varchar(10)", required=True),
        Field("department_key", "bigint", required=True, parent="dim_department"),
        Field("department_name", "varchar(100)", required=True),
        Field("provider_type", "varchar(50)"),
        boolean_field("is_active", default=True),
        Field("hire_date", "date"),
        Field("email", "varchar(100)"),
        Field("phone", "varchar(20)"),
        *_VALIDITY_FIELDS,
        _CHANGE_ID_FIELD,
        # Raw source ids, used to resolve late-arriving specialties and departments.
        Field("source_specialty_id", "bigint"),
        Field("source_department_id", "bigint"),
    ),
    unknown={
        "first_name": "Unknown",
        "last_name": "Provider",
        "full_name": "Unknown Provider",
        "credential": "UNK",
        "specialty_key": -1,
        "specialty_name": "Unknown Specialty",
        "specialty_code": "UNK",
        "department_key": -1,
        "department_name": "Unknown Department",
        "provider_type": "Unknown",
        "is_active": False,
        "effective_date": UNKNOWN_DATE,
    },
)

DIM_ENCOUNTER_TYPE = Dimension(
    "dim_encounter_type",
    key="encounter_type_key",
    unique=(("encounter_type",),),
    fields=(
        Field("encounter_type_key", "bigint", required=True),
        Field("encounter_type", "varchar(50)", required=True),
        Field("encounter_type_code", "varchar(10)", required=True),
        Field("encounter_type_category", "varchar(50)", required=True),
        Field("encounter_type_description", "string"),
        Field("expected_duration_hours", "int"),
        Field("expected_duration_days", "decimal(5,2)"),
        Field("is_admission", "boolean", required=True),
        Field("is_same_day", "boolean", required=True),
        boolean_field("is_observation"),
        boolean_field("requires_bed"),
        boolean_field("requires_pre_auth"),
        Field("typical_claim_range_min", "decimal(10,2)"),
        Field("typical_claim_range_max", "decimal(10,2)"),
    ),
    unknown={
        "encounter_type": "Unknown",
        "encounter_type_code": "UNK",
        "encounter_type_category": "Unknown",
        "is_admission": False,
        "is_same_day": False,
    },
)

DIM_DIAGNOSIS = Dimension(
    "dim_diagnosis",
    key="diagnosis_key",
    source="diagnosis_codes",
    member_id="diagnosis_id",
    unique=(("diagnosis_id",),),
    fields=(
        Field("diagnosis_key", "bigint", required=True),
        Field("diagnosis_id", "bigint", required=True),
        Field("icd10_code", "varchar(10)", required=True),
        Field("icd10_description", "varchar(200)", required=True),
        Field("icd10_code_short", "varchar(7)"),
        Field("diagnosis_category", "varchar(100)"),
        Field("diagnosis_subcategory", "varchar(100)"),
        Field("body_system", "varchar(100)"),
        boolean_field("is_chronic"),
        boolean_field("is_acute"),
        Field("severity_level", "varchar(20)"),
        boolean_field("is_reportable"),
        boolean_field("is_preventable"),
    ),
    unknown={
        "icd10_code": "UNK",
        "icd10_description": "Unknown Diagnosis",
        "diagnosis_category": "Unknown",
    },
)

DIM_PROCEDURE = Dimension(
    "dim_procedure",
    key="procedure_key",
    source="procedure_codes",
    member_id="procedure_id",
    unique=(("procedure_id",),),
    fields=(
        Field("procedure_key", "bigint", required=True),
        Field("procedure_id", "bigint", required=True),
        Field("cpt_code", "varchar(10)", required=True),
        Field("cpt_description", "varchar(200)", required=True),
        Field("cpt_code_short", "varchar(5)"),
        Field("procedure_category", "varchar(100)"),
        Field("procedure_subcategory", "varchar(100)"),
        Field("procedure_type", "varchar(50)"),
        Field("body_region", "varchar(100)"),
        boolean_field("requires_anesthesia"),
        boolean_field("is_surgical"),
        boolean_field("is_invasive"),
        Field("relative_value_units", "decimal(10,2)"),
        Field("typical_reimbursement", "decimal(10,2)"),
        Field("typical_duration_minutes", "int"),
        boolean_field("requires_pre_auth"),
    ),
    unknown={
        "cpt_code": "UNK",
        "cpt_description": "Unknown Procedure",
        "procedure_category": "Unknown",
        "procedure_type": "Unknown",
    },
)

FACT = Table(
    "fact_encounters",
    key="encounter_key",
    unique=(("encounter_id",),),
    partition_by="month_key",
    sort_by=("date_key", "encounter_id"),
    fields=(
        Field("encounter_key", "bigint", required=True),
        Field("encounter_id", "bigint", required=True),
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("discharge_date_key", "int", parent="dim_date"),
        Field("patient_key", "bigint", required=True, parent="dim_patient"),
        Field("provider_key", "bigint", required=True, parent="dim_provider"),
        Field("specialty_key", "bigint", required=True, parent="dim_specialty"),
        Field("department_key", "bigint", required=True, parent="dim_department"),
        Field(
            "encounter_type_key", "bigint", required=True, parent="dim_encounter_type"
        ),
        Field("encounter_date", "timestamp_ntz", required=True),
        Field("discharge_date", "timestamp_ntz"),
        Field("diagnosis_count", "int", required=True, default="0"),
        Field("procedure_count", "int", required=True, default="0"),
        Field("primary_diagnosis_key", "bigint", parent="dim_diagnosis"),
        Field("claim_amount", "decimal(12,2)", required=True, default="0.00"),
        Field("allowed_amount", "decimal(12,2)", required=True, default="0.00"),
        Field("patient_responsibility", "decimal(12,2)", default="0.00"),
        Field("insurance_payment", "decimal(12,2)", default="0.00"),
        Field("claim_status", "varchar(50)", codes=codes.CLAIM_STATUSES),
        Field("claim_date", "date"),
        Field("payment_date", "date"),
        Field("length_of_stay_hours", "int"),
        Field("length_of_stay_days", "decimal(10,2)"),
        Field("wait_time_minutes", "int"),
        Field("is_readmission_30day", "boolean", required=True, default="false"),
        Field("is_readmission_7day", "boolean", required=True, default="false"),
        Field("is_readmission_90day", "boolean", required=True, default="false"),
        Field("days_since_last_encounter", "int"),
        Field("previous_encounter_key", "bigint", parent="fact_encounters"),
        Field("encounter_sequence_number", "bigint"),
        boolean_field("is_first_visit"),
        boolean_field("is_planned_readmission"),
        boolean_field("had_complication"),
        Field("etl_batch_id", "int"),
        Field("etl_loaded_date", "timestamp_ntz"),
        Field("etl_updated_date", "timestamp_ntz"),
        Field("source_system", "varchar(50)", default="'OLTP'"),
        Field("secondary_diagnosis_key", "bigint", parent="dim_diagnosis"),
        # Raw source values for the cleaned or resolved columns above. Daily loads use them to
        # distinguish real changes from duplicates and to re-key facts for late-arriving dimensions.
        Field("source_patient_id", "bigint"),
        Field("source_provider_id", "bigint"),
        Field("source_department_id", "bigint"),
        Field("source_encounter_type", "string"),
        Field("source_is_planned_readmission", "boolean"),
        Field("source_had_complication", "boolean"),
        _MONTH_KEY_FIELD,
    ),
)

DIAGNOSIS_BRIDGE = Table(
    "bridge_encounter_diagnoses",
    key="bridge_key",
    unique=(("encounter_key", "diagnosis_key", "diagnosis_sequence"),),
    partition_by="month_key",
    sort_by=("encounter_key", "diagnosis_sequence", "diagnosis_key"),
    fields=(
        Field("bridge_key", "bigint", required=True),
        Field("encounter_key", "bigint", required=True, parent="fact_encounters"),
        Field("diagnosis_key", "bigint", required=True, parent="dim_diagnosis"),
        Field("diagnosis_sequence", "int", required=True),
        Field("diagnosis_group_key", "bigint", required=True),
        Field("present_on_admission", "char(1)", codes=codes.ADMISSION_INDICATORS),
        Field("etl_loaded_date", "timestamp_ntz"),
        _MONTH_KEY_FIELD,
    ),
)

PROCEDURE_BRIDGE = Table(
    "bridge_encounter_procedures",
    key="bridge_key",
    unique=(("encounter_key", "procedure_key", "procedure_sequence"),),
    partition_by="month_key",
    sort_by=("encounter_key", "procedure_sequence"),
    fields=(
        Field("bridge_key", "bigint", required=True),
        Field("encounter_key", "bigint", required=True, parent="fact_encounters"),
        Field("procedure_key", "bigint", required=True, parent="dim_procedure"),
        Field("procedure_date", "date", required=True),
        Field("procedure_sequence", "int", required=True),
        Field("procedure_group_key", "bigint", required=True),
        Field("procedure_quantity", "int", default="1"),
        Field("procedure_modifier", "varchar(10)"),
        Field("procedure_charge", "decimal(10,2)"),
        Field("procedure_payment", "decimal(10,2)"),
        Field("performing_provider_key", "bigint", parent="dim_provider"),
        Field("etl_loaded_date", "timestamp_ntz"),
        # Source line id and raw performing provider id, used to resolve late-arriving providers.
        Field("line_id", "bigint"),
        Field("source_provider_id", "bigint"),
        _MONTH_KEY_FIELD,
    ),
)

MONTHLY_SUMMARY = Table(
    "fact_encounters_monthly_summary",
    key="summary_key",
    unique=(("date_key", "specialty_key", "department_key", "encounter_type_key"),),
    partition_by="month_key",
    sort_by=("specialty_key", "department_key", "encounter_type_key"),
    fields=(
        Field("summary_key", "bigint", required=True),
        Field("date_key", "int", required=True, parent="dim_date"),
        Field("specialty_key", "bigint", required=True, parent="dim_specialty"),
        Field("department_key", "bigint", required=True, parent="dim_department"),
        Field(
            "encounter_type_key", "bigint", required=True, parent="dim_encounter_type"
        ),
        Field("encounter_count", "bigint", required=True, default="0"),
        Field("unique_patients", "bigint", required=True, default="0"),
        Field("unique_providers", "bigint", required=True, default="0"),
        Field("total_claim_amount", "decimal(22,2)", default="0.00"),
        Field("total_allowed_amount", "decimal(22,2)", default="0.00"),
        Field("avg_claim_amount", "decimal(12,2)", default="0.00"),
        Field("avg_allowed_amount", "decimal(12,2)", default="0.00"),
        Field("total_diagnoses", "bigint", default="0"),
        Field("total_procedures", "bigint", default="0"),
        Field("avg_diagnoses_per_encounter", "decimal(12,2)", default="0.00"),
        Field("avg_procedures_per_encounter", "decimal(12,2)", default="0.00"),
        Field("readmission_count", "bigint", default="0"),
        Field("readmission_rate", "decimal(5,2)", default="0.00"),
        Field("avg_length_of_stay_days", "decimal(10,2)", default="0.00"),
        Field("total_patient_days", "bigint", default="0"),
        Field("etl_batch_id", "int"),
        Field("etl_loaded_date", "timestamp_ntz"),
        _MONTH_KEY_FIELD,
    ),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PATIENT,
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_PROVIDER,
    DIM_ENCOUNTER_TYPE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
)
BRIDGES = (DIAGNOSIS_BRIDGE, PROCEDURE_BRIDGE)
TABLES = (*DIMENSIONS, FACT, *BRIDGES, MONTHLY_SUMMARY)
