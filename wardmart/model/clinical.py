"""Build the diagnosis and procedure bridge tables and their aggregate measures on the fact table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from wardmart.functions.dates import UNKNOWN_DATE, UNKNOWN_KEY
from wardmart.functions.text import map_codes, map_values
from wardmart.model.codes import ADMISSION_INDICATORS
from wardmart.model.declarations import Table
from wardmart.model.star import StarSchema
from wardmart.model.tables import (
    DIAGNOSIS_BRIDGE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIM_PROVIDER,
)
from wardmart.operators.hot_keys import find_hot_keys
from wardmart.operators.joins import join_lookup
from wardmart.operators.keys import derive_child_key
from wardmart.operators.ordered import RowNumber, with_running_values
from wardmart.operators.placement import TASK, GroupPartitioner, get_colocation_keys
from wardmart.session import estimate_task_count
from wardmart.sources.extracts import Source

DIAGNOSIS_COLUMNS = (
    "diagnosis_count",
    "primary_diagnosis_key",
    "secondary_diagnosis_key",
)
IS_PRIMARY = "diagnosis_sequence = 1"
_PARENT_FACT_COLUMNS = ("encounter_id", "encounter_key", "month_key")


def with_diagnosis_measures(
    visits: DataFrame, diagnoses: DataFrame, star: StarSchema
) -> DataFrame:
    """Add the number of diagnosis links and the primary and secondary diagnosis keys."""
    join_keys = get_colocation_keys(diagnoses, "encounter_id")
    measures = (
        _resolve_diagnosis_keys(diagnoses, star)
        .groupBy(join_keys)
        .agg(
            expr(
                "CAST(count(DISTINCT diagnosis_key, diagnosis_sequence) AS INT) AS _links"
            ),
            _diagnosis_key_at_sequence(1).alias("primary_diagnosis_key"),
            _diagnosis_key_at_sequence(2).alias("secondary_diagnosis_key"),
        )
    )
    joined = visits.join(measures, join_keys, "left")
    return joined.withColumn("diagnosis_count", zeroifnull("_links")).drop("_links")


def with_procedure_count(visits: DataFrame, procedures: DataFrame) -> DataFrame:
    """Add the number of distinct procedure lines."""
    join_keys = get_colocation_keys(procedures, "encounter_id")
    counts = procedures.groupBy(join_keys).agg(
        expr("CAST(count(DISTINCT line_id) AS INT) AS _lines")
    )
    joined = visits.join(counts, join_keys, "left")
    return joined.withColumn("procedure_count", zeroifnull("_lines")).drop("_lines")


def build_candidate_links(
    bridge: Table, source: Source, star: StarSchema, columns: Collection[str]
) -> DataFrame:
    """Build the rows of ``bridge`` keyed by ``encounter_id``, without joining them to the fact table."""
    if bridge is DIAGNOSIS_BRIDGE:
        return build_diagnosis_links(source["encounter_diagnoses"], star)
    return procedure_links(source["encounter_procedures"], star, columns)


def build_bridge_rows(
    bridge: Table,
    source: Source,
    facts: DataFrame,
    star: StarSchema,
    columns: Collection[str],
) -> DataFrame:
    """Build the rows of ``bridge`` for ``facts``, with all of ``columns`` except the load timestamp."""
    links = _join_links_to_facts(
        bridge,
        _get_bridge_source(bridge, source),
        facts.select(*_PARENT_FACT_COLUMNS),
        star,
        columns,
    )
    return with_link_keys(links, bridge, columns)


def build_grouped_links(
    bridge: Table,
    source: Source,
    facts: DataFrame,
    star: StarSchema,
    partitioner: GroupPartitioner | None = None,
) -> DataFrame:
    """Build full rows like :func:`build_bridge_rows`, minus the columns added by :func:`with_link_keys`.

    A single shuffle by encounter covers deduplication, row numbering and the join to the fact table.
    With a ``partitioner`` by month, it also produces the output layout. Only skewed encounters that are
    too large for one task run these steps separately.
    """
    details = _get_bridge_source(bridge, source)
    parent_facts = facts.select(*_PARENT_FACT_COLUMNS)
    hot_keys = find_hot_keys(details, "encounter_id", details.columns)
    non_skewed_details = details.where(~hot_keys.match()) if hot_keys else details
    if partitioner:
        join_inputs = partitioner.deal(non_skewed_details), partitioner.deal(
            parent_facts
        )
    else:
        join_inputs = (
            non_skewed_details.repartition(
                estimate_task_count(star.spark, details.count()), "encounter_id"
            ),
            parent_facts,
        )
    links = _join_links_to_facts(
        bridge, *join_inputs, star, bridge.columns, is_gathered=True
    ).drop(TASK)
    if not hot_keys:
        return links
    skewed_links = _join_links_to_facts(
        bridge, details.where(hot_keys.match()), parent_facts, star, bridge.columns
    )
    return links.unionByName(
        skewed_links.hint("rebalance", "month_key")
        if partitioner and partitioner.keeps_groups
        else skewed_links
    )


def with_link_keys(
    links: DataFrame, bridge: Table, columns: Collection[str]
) -> DataFrame:
    """Add the group key, and the bridge's surrogate key if it is in ``columns``.

    An encounter's links are weighted as one group, so the encounter key is also the group key. The
    surrogate key is derived from it and the link's position in the group, so it is stable across loads.
    """
    group_key = "procedure_group_key"
    position_column = "procedure_sequence"
    if bridge is DIAGNOSIS_BRIDGE:
        group_key = "diagnosis_group_key"
        position_column = "_place"
    if bridge.key in columns:
        links = links.withColumn(
            bridge.key, derive_child_key("encounter_key", position_column)
        )
    return links.withColumn(group_key, col("encounter_key"))


def build_diagnosis_links(diagnoses: DataFrame, star: StarSchema) -> DataFrame:
    """Deduplicate to one row per encounter, diagnosis and sequence.

    Conflicting ``present_on_admission`` values are resolved in ``ADMISSION_INDICATORS`` order.
    """
    precedence = {code: rank for rank, code in enumerate(ADMISSION_INDICATORS)}
    min_rank = F.min(map_codes("present_on_admission", precedence))
    return (
        _resolve_diagnosis_keys(diagnoses, star)
        .groupBy(
            *get_colocation_keys(diagnoses, "encounter_id"),
            "diagnosis_key",
            "diagnosis_sequence",
        )
        .agg(
            map_values(min_rank, dict(enumerate(precedence))).alias(
                "present_on_admission"
            )
        )
    )


def procedure_links(
    procedures: DataFrame,
    star: StarSchema,
    columns: Collection[str],
    is_gathered: bool = False,
) -> DataFrame:
    """Build one row per procedure line, skipping lookups that ``columns`` does not need.

    Lines are numbered within their encounter by date, then procedure id, then line id. A null date
    defaults to the unknown date, and a procedure missing from the dimension to the unknown member.
    """
    # Deduplicating by id allows column pruning; when the text column is needed, distinct() is faster.
    needs_full_row = "procedure_modifier" in columns
    deduplicated = (
        procedures.distinct()
        if needs_full_row
        else procedures.dropDuplicates(["line_id"])
    )
    lines = deduplicated.withColumnRenamed(
        "performing_provider_id", "source_provider_id"
    ).withColumns(
        {
            "procedure_date": expr(f"coalesce(procedure_date, DATE '{UNKNOWN_DATE}')"),
            "procedure_quantity": expr("coalesce(procedure_quantity, 1)"),
        }
    )
    if "performing_provider_key" in columns:
        lines = with_performer_key(lines, star)
    if "procedure_key" in columns or "procedure_sequence" in columns:
        lines = star.resolve(lines, DIM_PROCEDURE)
    if "procedure_sequence" in columns:
        resolved_id = f"IF(procedure_key = {UNKNOWN_KEY}, {UNKNOWN_KEY}, procedure_id)"
        lines = with_running_values(
            lines.withColumn("procedure_id", expr(resolved_id)),
            "encounter_id",
            ["procedure_date", "procedure_id", "line_id"],
            {"_number": RowNumber()},
            row_id="line_id",
            is_gathered=is_gathered,
        ).selectExpr("* EXCEPT (_number)", "CAST(_number AS INT) AS procedure_sequence")
    return lines


def with_performer_key(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``performing_provider_key``: null if the provider id is null, the unknown key if unmatched."""
    resolved = star.resolve(lines, DIM_PROVIDER, by="source_provider_id")
    key = expr("IF(source_provider_id IS NULL, NULL, provider_key)")
    return resolved.withColumn("performing_provider_key", key).drop("provider_key")


def _get_bridge_source(bridge: Table, source: Source) -> DataFrame:
    return source[
        "encounter_diagnoses" if bridge is DIAGNOSIS_BRIDGE else "encounter_procedures"
    ]


def _join_links_to_facts(
    bridge: Table,
    details: DataFrame,
    parent_facts: DataFrame,
    star: StarSchema,
    columns: Collection[str],
    is_gathered: bool = False,
) -> DataFrame:
    """Build links from ``details`` with the parent fact's key and month and their position in the encounter."""
    if bridge is DIAGNOSIS_BRIDGE:
        links = build_diagnosis_links(details, star)
        order_by = ["diagnosis_sequence", "diagnosis_key"]
        if bridge.key in columns:
            links = with_running_values(
                links,
                "encounter_id",
                order_by,
                {"_place": RowNumber()},
                is_gathered=is_gathered,
            )
    else:
        links = procedure_links(
            details, star, set(columns) - {"performing_provider_key"}, is_gathered
        )
    join_keys = get_colocation_keys(links, "encounter_id")
    links = (
        links.join(parent_facts, join_keys)
        if is_gathered
        else join_lookup(links, parent_facts, join_keys, "inner")
    )
    # Look up the provider last, since joining a large dimension loses the partitioning by encounter.
    return (
        with_performer_key(links, star)
        if "performing_provider_key" in columns
        else links
    )


def _resolve_diagnosis_keys(diagnoses: DataFrame, star: StarSchema) -> DataFrame:
    return star.resolve(
        diagnoses.where("diagnosis_sequence IS NOT NULL"), DIM_DIAGNOSIS
    )


def _diagnosis_key_at_sequence(sequence: int) -> Column:
    """Return an aggregate for the key of the matched diagnosis with the smallest id at ``sequence``.

    The result is the unknown key if only unmatched diagnoses have that sequence, and null if none do.
    """
    at_sequence = f"diagnosis_sequence = {sequence}"
    matched_at_sequence = f"{at_sequence} AND diagnosis_key != {UNKNOWN_KEY}"
    return expr(
        f"coalesce(min_by(diagnosis_key, diagnosis_id) FILTER (WHERE {matched_at_sequence}),"
        f" min(diagnosis_key) FILTER (WHERE {at_sequence}))"
    )
