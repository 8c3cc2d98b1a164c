"""Accounts receivable aging for claims that have been submitted but not yet paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from wardmart.functions.dates import DateRange, date_literal
from wardmart.functions.decimals import total
from wardmart.model.star import StarSchema
from wardmart.reports.measures import FactFilter, aggregate_measures

# Inclusive upper bound of each bucket, in days since submission; older claims go in OLDEST_AGING_BUCKET.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGING_BUCKET = "91+"

# Denied claims are not receivable, and paid claims without a payment date cannot be aged.
_RECEIVABLE_FILTER = FactFilter(
    ("claim_date", "claim_status", "payment_date"),
    lambda: expr(
        "claim_date IS NOT NULL AND NOT claim_status <=> 'Denied'"
        " AND NOT (claim_status <=> 'Paid' AND payment_date IS NULL)"
    ),
)


def claims_aging(star: StarSchema, period: DateRange) -> DataFrame:
    """Aggregate the claims outstanding at each month end in ``period`` by specialty and aging bucket.

    Claims with the same claim and payment dates age identically, so they are pre-aggregated before exploding by month.
    """
    group_columns = ["specialty_name", "claim_date", "payment_date"]
    amount_measures = ["total_claimed", "total_allowed"]
    claims = aggregate_measures(
        star.whole(),
        group_columns,
        ["encounter_count", *amount_measures],
        where=_RECEIVABLE_FILTER,
    )
    first_month = trunc(greatest("claim_date", date_literal(period.first)), "month")
    last_month = trunc(
        least(add_months("payment_date", -1), date_literal(period.last)), "month"
    )
    age_days = datediff(last_day("month"), "claim_date")
    bucket = coalesce(
        *(when(age_days <= max_days, name) for name, max_days in AGING_BUCKETS.items()),
        lit(OLDEST_AGING_BUCKET),
    )
    return (
        claims.where(first_month <= last_month)
        .withColumn(
            "month",
            explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))),
        )
        .groupBy(
            last_day("month").alias("month_end"),
            "specialty_name",
            bucket.alias("age_band"),
        )
        .agg(
            F.sum("encounter_count").alias("claim_count"),
            *(total(name).alias(name) for name in amount_measures),
        )
    )
