"""Feature engineering for the inpatient stay models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, dayname, expr, greatest, least, lit, when

from wardmart.functions.dates import calendar_days_between, age_in_years
from wardmart.model.star import StarSchema
from wardmart.model.visits import IS_INPATIENT
from wardmart.operators.ordered import PrecedingLastValue, with_running_values
from wardmart.reports.measures import denormalize_facts

ADMISSION_FEATURES = (
    "age",
    "has_age",
    "gender",
    "department",
    "provider",
    "primary_diagnosis",
    "severity_level",
    "body_system",
    "is_chronic",
    "weekday",
    "last_visit",
    "last_stay",
)
DISCHARGE_FEATURES = (
    *ADMISSION_FEATURES,
    "log_days",
    "had_complication",
    "log_diagnoses",
)

HAS_VALID_DISCHARGE = "discharge_date >= encounter_date"


def build_completed_stay_features(star: StarSchema) -> DataFrame:
    """Build features for inpatient stays discharged at or after their admission time."""
    return build_stay_features(star).where(HAS_VALID_DISCHARGE)


def build_stay_features(star: StarSchema) -> DataFrame:
    """Build features for all inpatient stays, including open ones.

    String and boolean features are categorical. Numeric features are roughly unit-scaled.
    """
    stays = denormalize_facts(
        star,
        "encounter_id",
        "source_patient_id",
        "source_provider_id",
        "source_department_id",
        "encounter_date",
        "discharge_date",
        "length_of_stay_hours",
        "had_complication",
        "diagnosis_count",
        "date_of_birth",
        "age_group",
        "gender",
        "diagnosis_id",
        "severity_level",
        "body_system",
        "is_chronic",
        inpatient_only=True,
    )
    has_age = expr("age_group != 'Unknown'")
    age = greatest(
        least(age_in_years("date_of_birth", "encounter_date"), lit(100)), lit(0)
    )
    return stays.join(
        _build_recency_features(star), "encounter_id", "left"
    ).withColumns(
        {
            "age": when(has_age, age / 25 - 2).otherwise(0),
            "has_age": has_age,
            "department": expr("string(source_department_id)"),
            "provider": expr("string(source_provider_id)"),
            "primary_diagnosis": expr("string(diagnosis_id)"),
            "weekday": dayname("encounter_date"),
            "log_days": expr("ln((length_of_stay_hours + 1) / 72)"),
            "log_diagnoses": expr("ln((diagnosis_count + 1) / 3)"),
        }
    )


def _build_recency_features(star: StarSchema) -> DataFrame:
    """Bucket the time since the patient's previous encounter and previous admission for each stay.

    Counts of prior encounters would drift upward as history accumulates, so a model trained
    on early years would overestimate for all later patients.
    """
    encounters = star.facts(
        "encounter_id", "source_patient_id", "encounter_date", "encounter_type_key"
    )
    prior_dates = {
        "last_visit": PrecedingLastValue("encounter_date"),
        "last_stay": PrecedingLastValue(
            expr(f"IF({IS_INPATIENT}, encounter_date, NULL)")
        ),
    }
    identified_df = encounters.where("source_patient_id IS NOT NULL")
    order_by = ["encounter_date", "encounter_id"]
    history_df = with_running_values(
        identified_df, "source_patient_id", order_by, prior_dates, row_id="encounter_id"
    )
    recency_buckets = [_bucket_time_gap(name).alias(name) for name in prior_dates]
    return history_df.where(IS_INPATIENT).select("encounter_id", *recency_buckets)


def _bucket_time_gap(prior_date_column: str) -> Column:
    gap_days = calendar_days_between(prior_date_column, "encounter_date")
    buckets = [
        when(gap_days <= days, f"within {days} days") for days in (7, 30, 90, 365)
    ]
    return coalesce(*buckets, lit("not within a year"))
