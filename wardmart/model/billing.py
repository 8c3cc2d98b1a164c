"""Select the latest bill for each encounter and join it to visits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from wardmart.functions.text import match_code, canonicalize_code
from wardmart.model.codes import CLAIM_STATUSES, REVENUE_STATUSES
from wardmart.operators.placement import get_colocation_keys
from wardmart.operators.sets import get_latest_by_key

AMOUNT_COLUMNS = (
    "claim_amount",
    "allowed_amount",
    "patient_responsibility",
    "insurance_payment",
)
BILLING_COLUMNS = (*AMOUNT_COLUMNS, "claim_status", "claim_date", "payment_date")


def is_revenue_status(statuses: Iterable[str] = REVENUE_STATUSES) -> Column:
    """Return whether the normalized ``claim_status`` is one of ``statuses``; never null."""
    return isnotnull(match_code("claim_status", statuses))


def get_latest_bills(billing: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each encounter's latest bill regardless of status, plus ``extra_aggs`` over all its bills."""
    encounter_bills = billing.where("encounter_id IS NOT NULL")
    report_columns = ("claim_amount", "allowed_amount", "claim_status")
    return get_latest_by_key(
        encounter_bills,
        get_colocation_keys(encounter_bills, "encounter_id"),
        "billing_id",
        *extra_aggs,
        apart=report_columns,
    )


def with_billing(visits: DataFrame, bills: DataFrame) -> DataFrame:
    """Left join the output of :func:`get_latest_bills` to ``visits``. Null amounts default to 0."""
    amounts = {name: expr(f"coalesce({name}, 0.00)") for name in AMOUNT_COLUMNS}
    return visits.join(
        bills, get_colocation_keys(bills, "encounter_id"), "left"
    ).withColumns(
        {**amounts, "claim_status": canonicalize_code("claim_status", CLAIM_STATUSES)}
    )
