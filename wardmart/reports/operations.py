"""Operational reports on patient demographics, visit frequency and department occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year, zeroifnull

from wardmart.functions.dates import CALENDAR_RANGE, UNKNOWN_KEY, DateRange
from wardmart.functions.decimals import percent, total
from wardmart.model.star import StarSchema
from wardmart.model.tables import DIM_DEPARTMENT
from wardmart.reports.measures import aggregate_measures


def demographics(star: StarSchema) -> DataFrame:
    """Aggregate volume, revenue and length of stay by age group, gender and visit type."""
    group_columns = ["age_group", "gender_description", "encounter_type"]
    measures = [
        "encounter_count",
        "unique_patients",
        "total_allowed",
        "avg_length_of_stay_days",
    ]
    return aggregate_measures(star, group_columns, measures)


def departments(star: StarSchema) -> DataFrame:
    """Aggregate volume, wait times, complications and patient days by department and year."""
    group_columns = [
        "department_id",
        "year",
        "department_name",
        "department_type",
        "capacity",
    ]
    measures = [
        "encounter_count",
        "open_count",
        "complication_count",
        "avg_wait_minutes",
        "avg_length_of_stay_days",
        "total_stay_days",
    ]
    return aggregate_measures(star, group_columns, measures)


def daily_census(star: StarSchema, period: DateRange) -> DataFrame:
    """Compute each department's inpatient census and occupancy rate at the start of each day.

    To avoid exploding stays into one row per day, each stay emits +1 at the first midnight at or after
    admission and -1 at the first midnight at or after discharge. The census is the running total.
    """

    def census_date_sql(timestamp_column: str) -> str:
        date_sql = (
            f"date_add(CAST({timestamp_column} - INTERVAL 1 MICROSECOND AS DATE), 1)"
        )
        return (
            f"IF({date_sql} < DATE '{period.first}', DATE '{period.first}', {date_sql})"
        )

    arrival_sql = census_date_sql("encounter_date")
    departure_sql = census_date_sql("discharge_date")
    daily_deltas = (
        star.facts(
            "department_key", "encounter_date", "discharge_date", inpatient_only=True
        )
        .where("discharge_date IS NULL OR discharge_date > encounter_date")
        .selectExpr(
            "department_key",
            f"stack(2, {arrival_sql}, 1, {departure_sql}, -1) AS (census_date, step)",
        )
        .where(f"census_date <= DATE '{period.last}'")
        .groupBy("department_key", "census_date")
        .agg(F.sum("step").alias("net_arrivals"))
    )
    date_spine = star.read(
        DIM_DEPARTMENT, "department_key", "department_id", "capacity"
    ).selectExpr(
        "*",
        f"explode(sequence(DATE '{period.first}', DATE '{period.last}')) AS census_date",
    )
    cumulative_window = Window.partitionBy("department_key").orderBy("census_date")
    return (
        date_spine.join(daily_deltas, ["department_key", "census_date"], "left")
        .withColumn("census", F.sum(zeroifnull("net_arrivals")).over(cumulative_window))
        .select("department_id", "census_date", "census", "capacity")
        .withColumn("occupancy_pct", percent("census", "capacity", 22))
    )


def visit_frequency(star: StarSchema) -> DataFrame:
    """Count known patients and sum their revenue by year and number of visits."""
    patient_totals = (
        star.facts(
            "patient_key", "encounter_date", "allowed_amount", period=CALENDAR_RANGE
        )
        .where(f"patient_key != {UNKNOWN_KEY}")
        .groupBy(year("encounter_date").alias("year"), "patient_key")
        .agg(count("*").alias("visit_count"), F.sum("allowed_amount").alias("allowed"))
    )
    # n visits yield fewer than sqrt(2n) distinct visit counts, so each year's window partition is small.
    yearly_patient_count = F.sum("patient_count").over(Window.partitionBy("year"))
    return (
        patient_totals.groupBy("year", "visit_count")
        .agg(count("*").alias("patient_count"), total("allowed").alias("total_allowed"))
        .withColumn("patients_of_year", yearly_patient_count)
        .withColumn("patient_share_pct", percent("patient_count", "patients_of_year"))
        .drop("patients_of_year")
    )
