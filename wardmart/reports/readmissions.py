"""Readmission reports: encounter detail, a comparison of the two attribution methods, and readmission chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull

from wardmart.functions.decimals import percent, total
from wardmart.model.codes import READMISSION_DAYS
from wardmart.model.history import get_readmission_flag_name, with_readmission_outcome
from wardmart.model.star import StarSchema
from wardmart.model.visits import IS_DISCHARGED
from wardmart.operators.chains import label_chains
from wardmart.reports.measures import denormalize_facts

STAY_INTERVAL_COLUMNS = (
    "encounter_id",
    "source_patient_id",
    "encounter_date",
    "discharge_date",
)


def readmitted_encounters(star: StarSchema, days: int = READMISSION_DAYS) -> DataFrame:
    """Return the stays flagged as readmissions within ``days``, including open and planned stays."""
    flag_column = get_readmission_flag_name(days)
    detail_columns = [
        "specialty_name",
        "department_name",
        "is_planned_readmission",
        "allowed_amount",
    ]
    stays = denormalize_facts(
        star, *STAY_INTERVAL_COLUMNS, *detail_columns, flag_column, inpatient_only=True
    )
    return stays.where(flag_column).drop(flag_column)


def attribution_comparison(star: StarSchema) -> DataFrame:
    """Compare discharges followed by a readmission with discharges that were readmissions, by specialty.

    The counts differ because the first uses the index stay's specialty and the second uses the readmission's.
    """
    stays = star.facts(*STAY_INTERVAL_COLUMNS, inpatient_only=True)
    columns = [
        "encounter_id",
        "discharge_date",
        "specialty_name",
        "is_readmission_30day",
    ]
    discharges = denormalize_facts(star, *columns, inpatient_only=True).where(
        IS_DISCHARGED
    )
    return (
        with_readmission_outcome(discharges, stays)
        .groupBy("specialty_name")
        .agg(
            expr("count(*) AS discharges"),
            expr("count_if(was_followed) AS followed_count"),
            expr("count_if(is_readmission_30day) AS readmitted_count"),
            expr("count_if(was_followed AND is_readmission_30day) AS both_count"),
        )
        .withColumn("followed_rate_pct", percent("followed_count", "discharges"))
        .withColumn("readmitted_rate_pct", percent("readmitted_count", "discharges"))
    )


def chains(star: StarSchema, days: int = READMISSION_DAYS) -> DataFrame:
    """Return one row per chain of two or more stays linked directly or transitively by readmissions."""
    chain_labels = label_chains(
        star.facts(*STAY_INTERVAL_COLUMNS, inpatient_only=True),
        by="source_patient_id",
        row_id="encounter_id",
        start="encounter_date",
        end="discharge_date",
        days=days,
    )
    return (
        star.facts(*STAY_INTERVAL_COLUMNS, "allowed_amount", inpatient_only=True)
        .join(chain_labels, "encounter_id")
        .groupBy("source_patient_id", "chain")
        .agg(
            F.min("encounter_id").alias("chain_id"),
            col("source_patient_id").alias("patient_id"),
            count("*").alias("stay_count"),
            F.min("encounter_date").alias("first_admission"),
            F.max("discharge_date").alias("last_discharge"),
            bool_or(isnull("discharge_date")).alias("has_open_stay"),
            total("allowed_amount").alias("total_allowed"),
        )
        .where("stay_count > 1")
        .drop("source_patient_id", "chain")
    )
