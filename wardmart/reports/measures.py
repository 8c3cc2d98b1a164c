"""Business measure definitions and fact table aggregation by any dimension attributes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardmart.functions.dates import UNKNOWN_KEY, DateRange
from wardmart.functions.decimals import ratio_sql, sum_amount_sql
from wardmart.model import tables
from wardmart.model.billing import is_revenue_status
from wardmart.model.codes import READMISSION_WINDOWS, REVENUE_STATUSES
from wardmart.model.history import get_readmission_flag_name
from wardmart.model.star import StarSchema
from wardmart.model.visits import IS_DISCHARGED


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate expression and the fact columns it reads."""

    sql: str
    reads: tuple[str, ...]


@dataclass(frozen=True)
class FactFilter:
    """A fact table predicate and the fact columns it reads."""

    reads: tuple[str, ...]
    column: Callable[[], Column]


def _sql_measure(expression: str, *input_columns: str) -> Measure:
    return Measure(expression, input_columns)


def _sum_measure(column: str) -> Measure:
    return _sql_measure(sum_amount_sql(column), column)


def _mean_measure(column: str, precision: int, scale: int = 2) -> Measure:
    return _sql_measure(
        ratio_sql(f"sum({column})", f"count({column})", precision, scale), column
    )


def _ratio_measure(
    dividend: Measure, divisor: Measure, precision: int, factor: int = 1
) -> Measure:
    return _sql_measure(
        ratio_sql(dividend.sql, divisor.sql, precision, factor=factor),
        *dividend.reads,
        *divisor.reads,
    )


def _readmission_measure(days: int) -> Measure:
    return _sql_measure(
        f"count_if({get_readmission_flag_name(days)})", get_readmission_flag_name(days)
    )


_ENCOUNTER_COUNT = _sql_measure("count(*)")
_UNIQUE_PATIENTS = _sql_measure("count(DISTINCT patient_key)", "patient_key")
_TOTAL_CLAIMED = _sum_measure("claim_amount")
_TOTAL_ALLOWED = _sum_measure("allowed_amount")

# Revenue is the allowed amount. Unknown patients share a key, so they count as one patient.
MEASURES = {
    "encounter_count": _ENCOUNTER_COUNT,
    "unique_patients": _UNIQUE_PATIENTS,
    "open_count": _sql_measure(f"count_if(NOT {IS_DISCHARGED})", "discharge_date"),
    "complication_count": _sql_measure(
        "count_if(had_complication)", "had_complication"
    ),
    "total_claimed": _TOTAL_CLAIMED,
    "total_allowed": _TOTAL_ALLOWED,
    "total_patient_responsibility": _sum_measure("patient_responsibility"),
    "total_insurance_payment": _sum_measure("insurance_payment"),
    "avg_claim_amount": _mean_measure("claim_amount", 16, 6),
    "avg_allowed_amount": _mean_measure("allowed_amount", 16, 6),
    "allowed_rate_pct": _ratio_measure(_TOTAL_ALLOWED, _TOTAL_CLAIMED, 22, factor=100),
    "revenue_per_encounter": _ratio_measure(_TOTAL_ALLOWED, _ENCOUNTER_COUNT, 12),
    "revenue_per_patient": _ratio_measure(_TOTAL_ALLOWED, _UNIQUE_PATIENTS, 22),
    "total_diagnoses": _sql_measure("sum(diagnosis_count)", "diagnosis_count"),
    "avg_diagnosis_count": _mean_measure("diagnosis_count", 14, 4),
    "avg_wait_minutes": _mean_measure("wait_time_minutes", 12),
    "avg_length_of_stay_days": _mean_measure("length_of_stay_days", 10),
    "total_stay_days": _sum_measure("length_of_stay_days"),
    "avg_days_between_encounters": _mean_measure("days_since_last_encounter", 14, 4),
    **{
        f"readmissions_{days}day": _readmission_measure(days)
        for days in READMISSION_WINDOWS
    },
    **{
        f"readmission_rate_{days}day_pct": _ratio_measure(
            _readmission_measure(days), _ENCOUNTER_COUNT, 5, factor=100
        )
        for days in READMISSION_WINDOWS
    },
}

DISCHARGED_FILTER = FactFilter(("discharge_date",), lambda: expr(IS_DISCHARGED))

# If several dimensions share an attribute name, the first one listed takes precedence.
_DIMENSIONS = (
    tables.DIM_DATE,
    tables.DIM_SPECIALTY,
    tables.DIM_DEPARTMENT,
    tables.DIM_ENCOUNTER_TYPE,
    tables.DIM_PATIENT,
    tables.DIM_PROVIDER,
    tables.DIM_DIAGNOSIS,
)


def make_claim_status_filter(statuses: Iterable[str] = REVENUE_STATUSES) -> FactFilter:
    """Build a filter that keeps facts whose claim status is in ``statuses``."""
    return FactFilter(("claim_status",), lambda: is_revenue_status(statuses))


def denormalize_facts(
    star: StarSchema,
    *columns: str,
    period: DateRange | None = None,
    inpatient_only: bool = False,
) -> DataFrame:
    """Return one row per fact with ``columns``, which may be fact columns or dimension attributes.

    Only the required dimensions are joined. Diagnosis attributes come from the primary diagnosis.
    """
    attributes_by_dimension: dict[tables.Dimension, list[str]] = {}
    fact_columns = [name for name in columns if name in tables.FACT.columns]
    for name in dict.fromkeys(columns):
        if name not in fact_columns:
            source_dimension = next(
                (dim for dim in _DIMENSIONS if name in dim.columns), None
            )
            if source_dimension is None:
                raise ValueError(
                    f"neither the fact nor any of its dimensions has a column {name}"
                )
            attributes_by_dimension.setdefault(source_dimension, []).append(name)

    foreign_keys = {
        tables.DIM_DATE: ["date_key", "month_key"],
        tables.DIM_DIAGNOSIS: ["primary_diagnosis_key"],
    }
    fact_columns += [
        key
        for dimension in attributes_by_dimension
        for key in foreign_keys.get(dimension, [dimension.key])
    ]
    df = star.facts(
        *dict.fromkeys(fact_columns), period=period, inpatient_only=inpatient_only
    )
    if tables.DIM_DIAGNOSIS in attributes_by_dimension:
        df = df.selectExpr(
            "*", f"coalesce(primary_diagnosis_key, {UNKNOWN_KEY}) AS diagnosis_key"
        )
    for dimension, attributes in attributes_by_dimension.items():
        df = star.describe(df, dimension, *attributes)
    return df.selectExpr(*dict.fromkeys(columns))


def aggregate_measures(
    star: StarSchema,
    by: Sequence[str],
    measures: Sequence[str],
    *,
    period: DateRange | None = None,
    inpatient_only: bool = False,
    where: FactFilter | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Compute the named :data:`MEASURES`, grouped by the attributes in ``by``.

    With ``subtotals``, add rollup rows for each prefix of ``by``, with nulls in the rolled-up attributes.
    """
    unknown_measures = [name for name in measures if name not in MEASURES]
    if unknown_measures:
        raise ValueError(
            f"no such measures: {unknown_measures}; there are {list(MEASURES)}"
        )
    expressions = [MEASURES[name] for name in measures] + ([where] if where else [])
    input_columns = [
        name for expression in expressions for name in expression.reads
    ] or ["encounter_id"]
    df = denormalize_facts(
        star, *by, *input_columns, period=period, inpatient_only=inpatient_only
    )
    if where:
        df = df.where(where.column())
    grouped = df.rollup(*by) if subtotals else df.groupBy(*by)
    return grouped.agg(*(expr(MEASURES[name].sql).alias(name) for name in measures))
