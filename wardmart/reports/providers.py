"""Reports on provider workload and the effect of provider reassignments on specialty totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.functions.decimals import total
from wardmart.model.providers import get_latest_providers, with_assignment_at_admission
from wardmart.model.star import StarSchema
from wardmart.model.tables import (
    DIM_DEPARTMENT,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    PROCEDURE_BRIDGE,
)
from wardmart.operators.joins import join_lookup
from wardmart.operators.ordered import rank_descending
from wardmart.sources.scratch import stage


def drilldown(star: StarSchema) -> DataFrame:
    """Aggregate visits, revenue, procedures and work units per provider, ranked by revenue within each specialty."""
    encounter_totals = (
        star.facts("provider_key", "allowed_amount")
        .groupBy("provider_key")
        .agg(
            count("*").alias("encounter_count"),
            total("allowed_amount").alias("total_allowed"),
        )
    )
    procedure_lines = star.read(
        PROCEDURE_BRIDGE,
        "performing_provider_key",
        "procedure_key",
        "procedure_quantity",
    )
    procedure_totals = (
        star.describe(procedure_lines, DIM_PROCEDURE, "relative_value_units")
        .groupBy(col("performing_provider_key").alias("provider_key"))
        .agg(
            count("*").alias("performed_lines"),
            total("procedure_quantity * relative_value_units").alias("work_units"),
        )
    )
    provider_ids = (
        star.members(DIM_PROVIDER)
        .where(f"provider_key != {UNKNOWN_KEY}")
        .select("provider_id")
    )
    providers = star.resolve(provider_ids, DIM_PROVIDER, "specialty_key")
    workload = (
        star.describe(providers, DIM_SPECIALTY, "specialty_name")
        .join(encounter_totals, "provider_key", "left")
        .join(procedure_totals, "provider_key", "left")
        .fillna(0)
        .drop("provider_key", "specialty_key")
    )
    ranked = rank_descending(
        stage(workload), "specialty_name", "total_allowed", "revenue_rank"
    )
    return ranked.selectExpr(
        *workload.columns, "CAST(revenue_rank AS INT) AS revenue_rank"
    )


def get_assignments_at_admission(
    star: StarSchema, provider_history: DataFrame
) -> DataFrame:
    """Return each encounter with its provider's specialty and department as of the admission date.

    Each id falls back to the unknown id if the provider had no version yet or the id is not in the dimension.
    """
    visits = star.facts("encounter_id", "source_provider_id", "encounter_date")
    assignments = with_assignment_at_admission(visits, provider_history).selectExpr(
        "encounter_id",
        "source_provider_id AS provider_id",
        "placement IS NOT NULL AS has_version",
        "placement.*",
    )
    for dimension in (DIM_SPECIALTY, DIM_DEPARTMENT):
        id_or_unknown = expr(
            f"IF({dimension.key} = {UNKNOWN_KEY}, {UNKNOWN_KEY}, {dimension.member_id})"
        )
        resolved = star.resolve(assignments, dimension)
        assignments = resolved.withColumn(dimension.member_id, id_or_unknown).drop(
            dimension.key
        )
    return assignments


def specialty_attribution(star: StarSchema, provider_history: DataFrame) -> DataFrame:
    """Aggregate volume and revenue per specialty under three attribution bases.

    ``loaded`` uses the specialty stored on the fact, ``current`` the provider's latest specialty, and
    ``historical`` the provider's specialty as of the admission date. They differ for reassigned providers.
    """
    facts = star.facts(
        "encounter_id",
        "source_provider_id",
        "encounter_date",
        "specialty_key",
        "allowed_amount",
    )
    provider_totals = (
        with_assignment_at_admission(facts, provider_history)
        .groupBy(
            "source_provider_id",
            "specialty_key",
            expr("placement.specialty_id AS historical"),
        )
        .agg(count("*").alias("visits"), F.sum("allowed_amount").alias("allowed"))
    )
    current_specialties = get_latest_providers(provider_history).selectExpr(
        "provider_id", "specialty_id AS current"
    )
    loaded_totals = star.describe(provider_totals, DIM_SPECIALTY, "specialty_id")
    unpivot_sql = (
        "stack(3, 'loaded', specialty_id, 'current', current, 'historical', historical)"
    )
    attributed = join_lookup(
        loaded_totals, current_specialties, {"source_provider_id": "provider_id"}
    ).selectExpr(f"{unpivot_sql} AS (basis, specialty_id)", "visits", "allowed")
    return (
        star.resolve(attributed, DIM_SPECIALTY, "specialty_name")
        .groupBy("basis", "specialty_name")
        .agg(
            F.sum("visits").alias("encounter_count"),
            total("allowed").alias("total_allowed"),
        )
    )
