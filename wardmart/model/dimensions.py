"""Build cleaned and classified rows for the eight dimensions. Nothing is truncated or rejected."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    regexp_substr,
    substring,
    translate,
    trim,
    when,
)

from wardmart.functions.dates import (
    UNKNOWN_DATE,
    UNKNOWN_KEY,
    age_in_years,
    date_literal,
)
from wardmart.functions.text import (
    map_values,
    match_code,
    default_if_empty,
    lookup_range_label,
    normalize_text,
)
from wardmart.model import codes
from wardmart.model.calendar import build_calendar_rows
from wardmart.model.declarations import Dimension
from wardmart.model.star import StarSchema
from wardmart.model.tables import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_DIAGNOSIS,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
)
from wardmart.operators.sets import get_latest_by_key
from wardmart.sources.extracts import Source
from wardmart.sources.literals import create_literal_df

CodeRanges = Iterable[tuple[str, str, str]]

_DENORMALIZED_PROVIDER_COLUMNS = {
    DIM_SPECIALTY: ("specialty_name", "specialty_code"),
    DIM_DEPARTMENT: ("department_name",),
}


def members(
    dimension: Dimension, source: Source, star: StarSchema, as_of: date
) -> DataFrame:
    """Build the members of ``dimension``. Rows read from ``source`` have no surrogate key yet.

    ``star`` supplies provider specialties and departments; ages are computed as of ``as_of``.
    """
    if dimension is DIM_DATE:
        return build_calendar_rows(star.spark)
    if dimension is DIM_ENCOUNTER_TYPE:
        return build_encounter_type_rows(star.spark)
    source_df = source[dimension.source]
    if dimension is DIM_PATIENT:
        return patient_members(source_df, as_of)
    if dimension is DIM_PROVIDER:
        return build_provider_rows(source_df, star)
    if dimension is DIM_DIAGNOSIS:
        return build_diagnosis_rows(source_df)
    if dimension is DIM_PROCEDURE:
        return build_procedure_rows(source_df)
    return source_df


def build_unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the unknown member row, which facts reference when their business key is null or unmatched."""
    values = {dimension.key: UNKNOWN_KEY, **dimension.unknown}
    if dimension.member_id:
        values[dimension.member_id] = UNKNOWN_KEY
    return dimension.conform(
        create_literal_df(spark, dimension.schema, [values]), fill_nulls=True
    )


def build_dimension(keyed_members: DataFrame, dimension: Dimension) -> DataFrame:
    """Conform new members to the declared schema, fill nulls with defaults and add the unknown member."""
    unknown_member = build_unknown_member(keyed_members.sparkSession, dimension)
    return dimension.conform(keyed_members, fill_nulls=True).unionByName(unknown_member)


def build_encounter_type_rows(spark: SparkSession) -> DataFrame:
    """Build one row per documented encounter type, with its fixed surrogate key."""
    rows = [
        {
            "encounter_type_key": codes.ENCOUNTER_TYPE_KEYS[name],
            "encounter_type": name,
            "encounter_type_code": code,
            "encounter_type_category": category,
            "is_admission": is_admission,
            "is_same_day": not is_admission,
            "requires_bed": is_admission,
        }
        for name, code, category, is_admission in codes.ENCOUNTER_TYPES
    ]
    return create_literal_df(spark, DIM_ENCOUNTER_TYPE.schema, rows)


def get_latest_patients(patients: DataFrame) -> DataFrame:
    """Return the latest raw record for each patient."""
    return get_latest_by_key(
        patients, ["patient_id"], "change_id", apart=("date_of_birth", "gender")
    )


def normalize_gender(gender: Column | str) -> Column:
    """Normalize ``gender`` to a documented code, defaulting to U."""
    return coalesce(match_code(gender, codes.GENDERS), lit("U"))


def patient_members(patients: DataFrame, as_of: date) -> DataFrame:
    """Return each patient's latest record with full name, gender label and age as of ``as_of``.

    A birth date that is null or after ``as_of`` is invalid and is treated as unknown.
    """
    has_valid_dob = f"date_of_birth <= DATE '{as_of}'"
    cleaned = get_latest_patients(patients).withColumns(
        {
            **_build_name_columns(DIM_PATIENT),
            **_build_age_columns(expr(has_valid_dob), as_of),
            "date_of_birth": expr(
                f"IF({has_valid_dob}, date_of_birth, DATE '{UNKNOWN_DATE}')"
            ),
            "mrn": coalesce("mrn", lit(DIM_PATIENT.unknown["mrn"])),
            "gender": normalize_gender("gender"),
        }
    )
    return cleaned.withColumn("gender_description", map_values("gender", codes.GENDERS))


def with_ages_on(dim_patient: DataFrame, as_of: date) -> DataFrame:
    """Recompute patient ages and age groups as of ``as_of``; unknown ages stay unknown."""
    return dim_patient.withColumns(
        _build_age_columns(expr("age_group != 'Unknown'"), as_of)
    )


def build_provider_rows(providers: DataFrame, star: StarSchema) -> DataFrame:
    """Clean provider snapshot or change records and denormalize their specialty and department."""
    return with_specialty_and_department(clean_providers(providers), star)


def clean_providers(providers: DataFrame) -> DataFrame:
    """Normalize provider names and credentials.

    Rows from the full extract have no effective date and are treated as having always been valid.
    """
    if "effective_date" not in providers.columns:
        providers = providers.withColumn("effective_date", date_literal(UNKNOWN_DATE))
    credential = default_if_empty(
        normalize_text("credential"), DIM_PROVIDER.unknown["credential"]
    )
    source_ids = {
        f"source_{dim.member_id}": col(dim.member_id)
        for dim in _DENORMALIZED_PROVIDER_COLUMNS
    }
    return providers.withColumns(
        {**_build_name_columns(DIM_PROVIDER), **source_ids, "credential": credential}
    )


def with_specialty_and_department(providers: DataFrame, star: StarSchema) -> DataFrame:
    """Look up the surrogate keys and names for ``specialty_id`` and ``department_id``."""
    for dimension, attributes in _DENORMALIZED_PROVIDER_COLUMNS.items():
        providers = star.resolve(providers, dimension, *attributes)
    return providers


def with_current_organization(dim_provider: DataFrame, star: StarSchema) -> DataFrame:
    """Refresh the denormalized specialty and department keys and names in the provider dimension."""
    for dimension, attributes in _DENORMALIZED_PROVIDER_COLUMNS.items():
        join_key = f"source_{dimension.member_id}"
        dim_provider = star.resolve(
            dim_provider.drop(dimension.key, *attributes),
            dimension,
            *attributes,
            by=join_key,
        )
    return dim_provider


def build_diagnosis_rows(
    diagnosis_codes: DataFrame, categories: CodeRanges = codes.DIAGNOSIS_CATEGORIES
) -> DataFrame:
    """Add the ICD-10 code without dots, and a category if it starts with a letter and two digits."""
    code = normalize_text("icd10_code")
    code_prefix = regexp_substr(code, lit("^[A-Z][0-9]{2}"))
    return diagnosis_codes.withColumns(
        {
            "icd10_code_short": translate(code, ".", ""),
            "diagnosis_category": lookup_range_label(code_prefix, categories),
        }
    )


def build_procedure_rows(
    procedure_codes: DataFrame, categories: CodeRanges = codes.PROCEDURE_CATEGORIES
) -> DataFrame:
    """Add the five-character CPT code, and a category if that code is all digits."""
    short_code = substring(trim("cpt_code"), 1, 5)
    numeric_code = regexp_substr(short_code, lit("^[0-9]{5}"))
    return procedure_codes.withColumns(
        {
            "cpt_code_short": short_code,
            "procedure_category": lookup_range_label(numeric_code, categories),
        }
    )


def _build_name_columns(dimension: Dimension) -> dict[str, Column]:
    first_name = default_if_empty(trim("first_name"), dimension.unknown["first_name"])
    last_name = default_if_empty(trim("last_name"), dimension.unknown["last_name"])
    return {
        "first_name": first_name,
        "last_name": last_name,
        "full_name": concat_ws(" ", first_name, last_name),
    }


def _build_age_columns(has_valid_dob: Column, as_of: date) -> dict[str, Column]:
    age = when(has_valid_dob, greatest(age_in_years("date_of_birth", as_of), lit(0)))
    age_group_cases = [
        when(age >= min_age, label) for min_age, label in reversed(codes.AGE_GROUPS)
    ]
    decade = floor(age / 10) * 10
    unknown = lit("Unknown")
    return {
        "age": coalesce(age, lit(0)),
        "age_group": coalesce(*age_group_cases, unknown),
        "age_decade": coalesce(concat(decade, lit("-"), decade + 9), unknown),
    }
