"""Registry of the reports available for any star schema, keyed by name."""

from __future__ import annotations

from wardmart.functions.dates import DateRange
from wardmart.quality import integrity
from wardmart.reports import (
    clinical,
    estimates,
    finance,
    operations,
    providers,
    readmissions,
    receivables,
    star_questions,
    views,
)

REPORTS = {
    "top-pairs": star_questions.top_pairs,
    "readmission-rate": star_questions.readmission_rate,
    "encounter-summary": views.encounter_summary,
    "readmission-analysis": views.readmission_analysis,
    "financial-summary": views.financial_summary,
    "fiscal-rollup": finance.fiscal_rollup,
    "quarterly-dashboard": finance.from_summary,
    "revenue-by-diagnosis": finance.revenue_by_diagnosis_link,
    "revenue-by-procedure": finance.revenue_by_procedure,
    "diagnosis-load": clinical.diagnosis_load,
    "diagnosis-trend": clinical.diagnosis_trend,
    "outcomes": clinical.outcomes_by_primary_diagnosis,
    "readmitted-encounters": readmissions.readmitted_encounters,
    "readmission-attribution": readmissions.attribution_comparison,
    "readmission-chains": readmissions.chains,
    "demographics": operations.demographics,
    "departments": operations.departments,
    "visit-frequency": operations.visit_frequency,
    "stay-percentiles": estimates.stay_percentiles,
    "providers": providers.drilldown,
    "shared-record-numbers": integrity.shared_record_numbers,
}
"""Report functions that take a star schema."""

YEARLY_REPORTS = {
    "monthly-encounters": star_questions.monthly_encounters,
    "revenue": star_questions.revenue,
    "daily-census": lambda star, year: operations.daily_census(
        star, DateRange.year(year)
    ),
    "claims-aging": lambda star, year: receivables.claims_aging(
        star, DateRange.year(year)
    ),
}
"""Report functions that take a star schema and a year."""
