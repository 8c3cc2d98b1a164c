"""Reconciliation of source and warehouse report totals, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, when, zeroifnull

from wardmart.functions.dates import month_key
from wardmart.functions.decimals import TOTAL_TYPE, total
from wardmart.model.billing import is_revenue_status
from wardmart.model.star import StarSchema
from wardmart.model.visits import get_admitted_visits
from wardmart.operators.joins import join_lookup
from wardmart.reports.source_questions import join_provider_specialty
from wardmart.sources.extracts import Source

IS_UNEXPLAINED = "unexplained != 0 OR unexplained_encounters != 0"


def reconcile(source: Source, star: StarSchema) -> DataFrame:
    """Compare monthly visits and revenue in the source and warehouse, itemizing two expected differences.

    Source reports drop visits without a known provider and specialty, but count every bill.
    The fact table keeps every visit, but only its latest bill. ``unexplained`` is the variance left
    after adjusting for both; a nonzero value means that the load understated or overstated revenue.
    ``unexplained_encounters`` is the equivalent variance for the visits that both sides count.
    """
    combined_df = _build_source_side(source).unionByName(
        _build_warehouse_side(star, source), allowMissingColumns=True
    )
    unexplained_sql = (
        "warehouse_allowed - source_allowed + superseded_allowed - unattributed_allowed"
    )
    amount_cols = (
        "source_allowed",
        "superseded_allowed",
        "unattributed_allowed",
        "warehouse_allowed",
    )
    return (
        combined_df.groupBy("month_key")
        .agg(
            count("in_source").alias("source_encounters"),
            count("in_warehouse").alias("warehouse_encounters"),
            *(total(column).alias(column) for column in amount_cols),
            (count("is_attributed") - count("in_source")).alias(
                "unexplained_encounters"
            ),
        )
        .withColumn("unexplained", expr(unexplained_sql).cast(TOTAL_TYPE))
    )


def _build_source_side(source: Source) -> DataFrame:
    revenue_amount = zeroifnull(when(is_revenue_status(), col("allowed_amount")))
    billing_totals_df = (
        source["billing"]
        .withColumn("counted", revenue_amount)
        .dropDuplicates(["billing_id"])
        .groupBy("encounter_id")
        .agg(
            expr("sum(counted) AS source_allowed"),
            expr("sum(counted) - max_by(counted, billing_id) AS superseded_allowed"),
        )
    )
    visits_df = get_admitted_visits(source["encounters"]).join(
        billing_totals_df, "encounter_id", "left"
    )
    return join_provider_specialty(visits_df, source).select(
        month_key("encounter_date").alias("month_key"),
        lit(True).alias("in_source"),
        "source_allowed",
        "superseded_allowed",
    )


def _build_warehouse_side(star: StarSchema, source: Source) -> DataFrame:
    """Return the fact rows to reconcile, flagging those that the source can attribute to a specialty.

    Facts keep the specialty they were loaded with, so attribution is looked up in the source.
    """
    providers_df = join_provider_specialty(
        source["providers"].selectExpr("provider_id AS source_provider_id"), source
    )
    attributed_providers_df = providers_df.selectExpr(
        "source_provider_id", "true AS is_attributed"
    )
    facts_df = star.facts(
        "month_key", "source_provider_id", "claim_status", "allowed_amount"
    )
    revenue_amount = when(is_revenue_status(), col("allowed_amount"))
    return join_lookup(facts_df, attributed_providers_df, "source_provider_id").select(
        "month_key",
        lit(True).alias("in_warehouse"),
        "is_attributed",
        revenue_amount.alias("warehouse_allowed"),
        when(isnull("is_attributed"), revenue_amount).alias("unattributed_allowed"),
    )
