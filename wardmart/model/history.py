"""Fact columns derived from a patient's visit history.

Visits are grouped by the source patient id rather than the surrogate key, which would merge all
unknown patients into one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from wardmart.functions.dates import calendar_days_between, is_within_days_after
from wardmart.model.codes import READMISSION_DAYS, READMISSION_WINDOWS
from wardmart.model.visits import IS_INPATIENT
from wardmart.operators.nearest import find_nearest_in_time
from wardmart.operators.ordered import (
    PrecedingLastValue,
    RowNumber,
    with_running_values,
)
from wardmart.operators.placement import get_colocation_keys


def get_readmission_flag_name(days: int) -> str:
    """Return the name of the fact column that flags readmissions within ``days``."""
    return f"is_readmission_{days}day"


VISIT_HISTORY_COLUMNS = (
    "encounter_sequence_number",
    "is_first_visit",
    "previous_encounter_key",
    "days_since_last_encounter",
)
READMISSION_COLUMNS = tuple(
    get_readmission_flag_name(days) for days in READMISSION_WINDOWS
)


def with_visit_history(visits: DataFrame) -> DataFrame:
    """Number each patient's visits by admission time and link each to the previous visit.

    If the patient id is null, ``is_first_visit`` is false and the other history columns are null.
    """
    running_values = {
        "_number": RowNumber(),
        "_previous_key": PrecedingLastValue("encounter_key"),
        "_previous_date": PrecedingLastValue("encounter_date"),
    }
    order_by = ["encounter_date", "encounter_id"]
    sequenced = with_running_values(
        visits, "source_patient_id", order_by, running_values, row_id="encounter_id"
    )
    has_patient = isnotnull("source_patient_id")
    gap_days = calendar_days_between("_previous_date", "encounter_date")
    return sequenced.withColumns(
        {
            "encounter_sequence_number": when(has_patient, col("_number")),
            "is_first_visit": has_patient & expr("_number = 1"),
            "previous_encounter_key": when(has_patient, col("_previous_key")),
            "days_since_last_encounter": when(has_patient, gap_days),
        }
    ).drop(*running_values)


def find_prior_discharges(stays: DataFrame) -> DataFrame:
    """For each stay, find the patient's latest discharge from another stay strictly before admission."""
    nearest = find_nearest_in_time(
        stays, "source_patient_id", "encounter_id", "encounter_date", "discharge_date"
    )
    return nearest.toDF("encounter_id", "prior_encounter_id", "prior_discharge")


def with_readmission_flags(
    visits: DataFrame,
    stays: DataFrame | None = None,
    windows: Iterable[int] = READMISSION_WINDOWS,
) -> DataFrame:
    """Add ``prior_discharge`` and flag inpatient stays admitted within each window of days after it.

    ``stays`` must contain all inpatient stays of these patients. It defaults to those in ``visits``.
    """
    prior_discharges = find_prior_discharges(
        visits.where(IS_INPATIENT) if stays is None else stays
    )
    return flag_readmissions(visits, prior_discharges, windows)


def flag_readmissions(
    visits: DataFrame,
    prior_discharges: DataFrame,
    windows: Iterable[int] = READMISSION_WINDOWS,
) -> DataFrame:
    """Like :func:`with_readmission_flags`, but reuse the result of :func:`find_prior_discharges`."""
    flags = {
        get_readmission_flag_name(days): is_within_days_after(
            "prior_discharge", "encounter_date", days
        )
        for days in windows
    }
    joined = visits.join(
        prior_discharges.drop("prior_encounter_id"),
        get_colocation_keys(prior_discharges, "encounter_id"),
        "left",
    )
    return joined.withColumns(flags)


def with_readmission_outcome(
    discharges: DataFrame, stays: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``was_followed`` to a subset of ``stays``: whether the patient was readmitted within ``days``."""
    next_admissions = find_nearest_in_time(
        stays,
        "source_patient_id",
        "encounter_id",
        "discharge_date",
        "encounter_date",
        forward=True,
    )
    return (
        discharges.join(next_admissions.drop("nearest_id"), "encounter_id", "left")
        .withColumn(
            "was_followed", is_within_days_after("discharge_date", "nearest_time", days)
        )
        .drop("nearest_time")
    )
