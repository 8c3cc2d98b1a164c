"""Determine which stored facts are affected by edits and late-arriving dimension members.

A late-arriving visit renumbers the patient's later visits and may turn one of them into a readmission.
A late-arriving patient re-keys facts that are not in the change feed. Only dimension keys and history
columns can change this way, so only those columns and their few inputs are read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardmart.functions.dates import UNKNOWN_KEY
from wardmart.model.facts import build_facts
from wardmart.model.history import READMISSION_COLUMNS, VISIT_HISTORY_COLUMNS
from wardmart.model.tables import (
    DIM_DEPARTMENT,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    FACT,
)
from wardmart.model.visits import IS_INPATIENT, with_date_keys
from wardmart.operators.id_sets import IdSet
from wardmart.operators.keys import assign_keys
from wardmart.warehouse.store import Batch

# Late-arriving dimensions, each mapped to the fact's source ID column used to look it up.
_LATE_MEMBERS = {
    DIM_PATIENT: "source_patient_id",
    DIM_PROVIDER: "source_provider_id",
    DIM_SPECIALTY: "source_provider_id",
    DIM_DEPARTMENT: "source_department_id",
}
_MEMBER_KEYS = tuple(dimension.key for dimension in _LATE_MEMBERS)
_HISTORY = (*VISIT_HISTORY_COLUMNS, *READMISSION_COLUMNS)
_IDENTITY = ("encounter_key", "encounter_id", "action", "before")
_INPUTS = (
    "source_patient_id",
    "source_provider_id",
    "source_department_id",
    "encounter_type_key",
    "encounter_date",
    "discharge_date",
)


def get_repairable_columns(rows: DataFrame) -> list[str]:
    """Return the columns of ``rows`` that depend on dimensions or on other facts."""
    return _get_existing_columns(rows, (*_MEMBER_KEYS, *_HISTORY))


def build_before_image_sql(existing_df: DataFrame) -> str:
    """Build the SQL for the ``before`` struct, which captures the pre-change values of a stored fact."""
    columns = [
        "month_key",
        "source_patient_id",
        "etl_loaded_date",
        *get_repairable_columns(existing_df),
    ]
    return f"struct({', '.join(columns)}) AS before"


def build_change_filter_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that matches all edits, plus the repairs that change any of ``columns``."""
    return " OR ".join(
        ["action != 'repair'", *(f"NOT {name} <=> before.{name}" for name in columns)]
    )


def compute_fact_changes(batch: Batch, edits_df: DataFrame) -> DataFrame:
    """Return one row per fact that is in ``edits_df`` or needs repair, with its repairable columns recomputed.

    New facts are assigned their surrogate keys here. Repairs have ``action = 'repair'``.
    """
    existing_df = batch.read(FACT)
    member_keys = _get_existing_columns(existing_df, _MEMBER_KEYS)
    history = _get_existing_columns(existing_df, _HISTORY)
    upserts_df = with_date_keys(edits_df.where("action != 'delete'"))
    unkeyed_df = upserts_df.selectExpr(
        *_IDENTITY, *_INPUTS, "month_key", "true AS _is_touched"
    )
    rows = assign_keys(
        unkeyed_df,
        "encounter_key",
        ["encounter_id"],
        batch.scratch,
        batch.last_key(FACT),
    )
    if member_keys or history:
        rows = rows.unionByName(
            _find_repair_candidates(batch, edits_df), allowMissingColumns=True
        )
    if history:
        rows = _recompute_visit_history(batch.scratch.stage(rows), batch, history)
    if member_keys:
        # Surrogate keys are stable, so an otherwise unchanged fact with no unknown members needs no new lookup.
        needs_lookup = " OR ".join(
            [
                build_change_filter_sql(history),
                *(f"before.{k} = {UNKNOWN_KEY}" for k in member_keys),
            ]
        )
        rows = _with_current_members(rows.where(needs_lookup), batch, member_keys)

    repairable_columns = [*member_keys, *history]
    changed_df = rows.where(build_change_filter_sql(repairable_columns)).selectExpr(
        *_IDENTITY, "month_key", *repairable_columns
    )
    deleted_df = edits_df.where("action = 'delete'").selectExpr(*_IDENTITY)
    return changed_df.unionByName(deleted_df, allowMissingColumns=True)


def _get_affected_patients(edits_df: DataFrame) -> DataFrame:
    """Return the current and previous patient IDs of every visit in ``edits_df``."""
    patient_ids_sql = "array(source_patient_id, before.source_patient_id)"
    return edits_df.selectExpr(f"explode({patient_ids_sql}) AS source_patient_id")


def _find_repair_candidates(batch: Batch, edits_df: DataFrame) -> DataFrame:
    """Return the stored facts that are not in ``edits_df`` but may need repair.

    These are all visits of the affected patients, flagged ``_is_touched``, and the facts that
    reference the unknown member of a dimension that has gained members.
    """
    existing_df = batch.read(FACT)
    history = _get_existing_columns(existing_df, _HISTORY)
    unresolved_conditions = [
        f"({dimension.key} = {UNKNOWN_KEY} AND {member_id} IS NOT NULL)"
        for dimension, member_id in _LATE_MEMBERS.items()
        if dimension.key in existing_df.columns and batch.has_grown(dimension)
    ]
    rows = existing_df.where(" OR ".join(unresolved_conditions) or "false").withColumn(
        "_is_touched", lit(False)
    )
    if history:
        patient_ids = IdSet(
            _get_affected_patients(edits_df), "source_patient_id", batch.scratch
        )
        affected_df = patient_ids.inside(existing_df).withColumn(
            "_is_touched", lit(True)
        )
        rows = affected_df.unionByName(patient_ids.outside(rows))
    rows = rows.selectExpr(
        "*", "'repair' AS action", build_before_image_sql(existing_df)
    )
    candidates_df = rows.select(*_IDENTITY, *_INPUTS, "month_key", "_is_touched")
    return IdSet(edits_df, "encounter_id", batch.scratch).outside(candidates_df)


def _with_current_members(
    rows: DataFrame, batch: Batch, keys: Collection[str]
) -> DataFrame:
    """Look up the dimension ``keys`` against the current dimensions.

    A fact keeps its specialty as long as its provider is unchanged, unless the specialty was unknown
    and the provider's specialty arrived in this batch.
    """
    resolved_df = build_facts(rows, {}, batch, keys)
    if "specialty_key" not in keys:
        return resolved_df
    is_late_specialty = f"before.specialty_key = {UNKNOWN_KEY} AND specialty_key > {batch.before.last_key(DIM_SPECIALTY)}"
    keep_specialty = f"provider_key = before.provider_key AND NOT ({is_late_specialty})"
    return resolved_df.withColumn(
        "specialty_key",
        expr(f"IF({keep_specialty}, before.specialty_key, specialty_key)"),
    )


def _recompute_visit_history(
    rows: DataFrame, batch: Batch, history: Collection[str]
) -> DataFrame:
    """Recompute the ``history`` columns for the affected patients. Only inpatient stays can be readmissions."""
    affected_df = rows.where("_is_touched")
    readmission_flags = [name for name in history if name in READMISSION_COLUMNS]
    if readmission_flags:
        non_inpatient_df = affected_df.where(f"NOT {IS_INPATIENT}").withColumns(
            dict.fromkeys(readmission_flags, lit(False))
        )
        affected_df = non_inpatient_df.union(
            build_facts(
                affected_df.where(IS_INPATIENT), {}, batch, readmission_flags
            ).select(*non_inpatient_df.columns)
        )
    recomputed_df = build_facts(
        affected_df, {}, batch, set(history) - set(readmission_flags)
    )
    unaffected_df = rows.where("NOT _is_touched").withColumns(
        {name: col(f"before.{name}") for name in history}
    )
    return recomputed_df.selectExpr(*unaffected_df.columns).unionByName(unaffected_df)


def _get_existing_columns(rows: DataFrame, columns: Collection[str]) -> list[str]:
    return [name for name in columns if name in rows.columns]
