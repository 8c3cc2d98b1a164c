"""Monthly control totals, computed independently per table to check that the tables agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.star import StarSchema
from wardmart.model.tables import (
    DIAGNOSIS_BRIDGE,
    FACT,
    MONTHLY_SUMMARY,
    PROCEDURE_BRIDGE,
)

CONTROL_TOTALS = {
    FACT: {
        "fact_rows": "count(*)",
        "distinct_keys": "count(DISTINCT encounter_key)",
        "total_claimed": "sum(claim_amount)",
        "total_allowed": "sum(allowed_amount)",
        "unknown_patient_rows": f"count_if(patient_key = {UNKNOWN_KEY})",
        "unknown_provider_rows": f"count_if(provider_key = {UNKNOWN_KEY})",
        "readmissions": "count_if(is_readmission_30day)",
    },
    DIAGNOSIS_BRIDGE: {"diagnosis_links": "count(*)"},
    PROCEDURE_BRIDGE: {"procedure_links": "count(*)"},
    MONTHLY_SUMMARY: {"summary_encounters": "sum(encounter_count)"},
}


def compute_control_totals(star: StarSchema, *names: str) -> DataFrame:
    """Compute the named :data:`CONTROL_TOTALS` (all by default) for each month in which any table has rows."""
    names = names or tuple(
        name for totals in CONTROL_TOTALS.values() for name in totals
    )
    combined_df = None
    for table, totals in CONTROL_TOTALS.items():
        agg_exprs = [
            expr(f"{sql} AS {name}") for name, sql in totals.items() if name in names
        ]
        if agg_exprs:
            totals_df = star.read(table).groupBy("month_key").agg(*agg_exprs)
            combined_df = (
                totals_df
                if combined_df is None
                else combined_df.unionByName(totals_df, allowMissingColumns=True)
            )
    return combined_df.groupBy("month_key").agg(
        *(expr(f"zeroifnull(max({name})) AS {name}") for name in names)
    )
