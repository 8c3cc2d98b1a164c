"""Provider version history and point-in-time lookups of specialty and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardmart.functions.dates import UNKNOWN_DATE, date_literal
from wardmart.model.as_delivered import PROVIDER_ASSIGNMENT_COLUMNS
from wardmart.operators.nearest import join_as_of
from wardmart.operators.sets import get_latest_by_key
from wardmart.operators.slowly_changing import (
    VERSION_ORDER_SQL,
    get_latest_daily_changes,
)


def build_provider_history(
    providers: DataFrame, provider_changes: DataFrame
) -> DataFrame:
    """Union all known provider versions. Rows from the full extract have no change id or dates."""
    return providers.unionByName(provider_changes, allowMissingColumns=True)


def build_initial_versions(providers: DataFrame) -> DataFrame:
    """Convert the full extract's providers to initial versions, which any change supersedes."""
    return providers.withColumns(
        {
            "change_id": expr("CAST(NULL AS BIGINT)"),
            "effective_date": date_literal(UNKNOWN_DATE),
        }
    )


def get_latest_providers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each provider, regardless of its effective date."""
    return get_latest_by_key(versions, ["provider_id"], VERSION_ORDER_SQL)


def with_assignment_at_admission(visits: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``placement``, the provider's specialty and department ids as of the admission date.

    It is null if the visit has no provider or predates a new provider's first change.
    """
    daily_changes = get_latest_daily_changes(
        versions, "provider_id", PROVIDER_ASSIGNMENT_COLUMNS
    )
    return join_as_of(
        visits.withColumn("admission_day", expr("CAST(encounter_date AS DATE)")),
        daily_changes.withColumnRenamed("provider_id", "source_provider_id"),
        by="source_provider_id",
        row_id="encounter_id",
        moment="admission_day",
        valid_from="effective_date",
        columns=PROVIDER_ASSIGNMENT_COLUMNS,
        name="placement",
    ).drop("admission_day")
