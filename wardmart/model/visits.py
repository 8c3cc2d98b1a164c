"""Encounters at the grain of the fact table, with their row-level derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from wardmart.functions.dates import (
    SECONDS_PER_DAY,
    UNKNOWN_KEY,
    DateRange,
    calendar_days_between,
    date_key,
    elapsed_hours,
    elapsed_seconds,
    month_key,
)
from wardmart.functions.decimals import integer_ratio
from wardmart.functions.text import map_codes
from wardmart.model.codes import ENCOUNTER_TYPE_KEYS, INPATIENT_KEY
from wardmart.sources.schemas import SOURCE_COLUMNS

IS_INPATIENT = f"encounter_type_key = {INPATIENT_KEY}"
IS_DISCHARGED = "discharge_date IS NOT NULL"

_PASSTHROUGH_COLUMNS = (
    "encounter_id",
    "encounter_date",
    "discharge_date",
    "wait_time_minutes",
)
_RENAMED_COLUMNS = {
    name: f"source_{name}"
    for name in SOURCE_COLUMNS["encounters"]
    if name not in _PASSTHROUGH_COLUMNS
}

RAW_VISIT_COLUMNS = (*_PASSTHROUGH_COLUMNS, *_RENAMED_COLUMNS.values())
"""The fact columns that preserve the raw source encounter record."""

DATE_KEY_COLUMNS = ("date_key", "month_key", "discharge_date_key")
STAY_COLUMNS = (
    "length_of_stay_hours",
    "length_of_stay_days",
    "is_planned_readmission",
    "had_complication",
)


def map_encounters_to_visits(encounters: DataFrame) -> DataFrame:
    """Map encounters or their change records to fact column names and add ``encounter_type_key``."""
    type_key = coalesce(
        map_codes("encounter_type", ENCOUNTER_TYPE_KEYS), lit(UNKNOWN_KEY)
    )
    with_type_key = encounters.withColumn("encounter_type_key", type_key.cast("bigint"))
    return with_type_key.withColumnsRenamed(_RENAMED_COLUMNS)


def get_admitted_visits(
    encounters: DataFrame, period: DateRange | None = None, inpatient_only: bool = False
) -> DataFrame:
    """Return the encounters that have an admission time, deduplicated by ``encounter_id``.

    Filters are applied first because Spark cannot push them down through the deduplication.
    """
    visits = map_encounters_to_visits(encounters).where("encounter_date IS NOT NULL")
    return within(visits, period, inpatient_only).dropDuplicates(["encounter_id"])


def within(
    visits: DataFrame, period: DateRange | None, inpatient_only: bool
) -> DataFrame:
    """Filter visits by admission ``period``, if given, and optionally to inpatient stays."""
    if period:
        visits = visits.where(period.holds("encounter_date"))
    return visits.where(IS_INPATIENT) if inpatient_only else visits


def with_date_keys(visits: DataFrame) -> DataFrame:
    """Add the date and month keys. ``discharge_date_key`` is null for open and same-day visits."""
    ends_on_different_day = (
        calendar_days_between("encounter_date", "discharge_date") != 0
    )
    return visits.withColumns(
        {
            "date_key": date_key("encounter_date"),
            "month_key": month_key("encounter_date"),
            "discharge_date_key": when(
                ends_on_different_day, date_key("discharge_date")
            ),
        }
    )


def with_stay_measures(visits: DataFrame) -> DataFrame:
    """Add the length of stay (null for open stays) and the quality flags (false by default)."""
    stay_seconds = elapsed_seconds("encounter_date", "discharge_date")
    return visits.withColumns(
        {
            "length_of_stay_hours": elapsed_hours("encounter_date", "discharge_date"),
            "length_of_stay_days": integer_ratio(
                stay_seconds, lit(SECONDS_PER_DAY), 10
            ),
            "is_planned_readmission": expr("source_is_planned_readmission IS TRUE"),
            "had_complication": expr("source_had_complication IS TRUE"),
        }
    )
