"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its word count, every document is included once and the remainder is
sampled. Each document has an inclusion probability ``p`` and a uniform draw ``u``. Documents are ranked
by the odds of ``u`` divided by the odds of ``p`` and selected in that order until the quota is filled.
The quota is measured in words, since a fixed document count would miss the target due to sampling noise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardmart.llm.frames import WORD_PATTERN, materialize, hash_uniform
from wardmart.llm.selection import flag_lowest_ranked
from wardmart.operators.joins import join_lookup
from wardmart.operators.ordered import RowNumber, with_running_values

Weights = Mapping[str | None, float] | Sequence[float]
"""A mapping of source to weight (default 0), or a sequence cycled over the sorted sources, nulls last."""

# Keeps the odds finite when a target is within rounding error of a full copy.
_MAX_PROBABILITY = 1 - 1e-12
# Word count at which the default preference is half that of a very short document.
_HALF_PREFERENCE_WORDS = 1000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per row.

    Sizes are word counts. A budget of ``total_share`` times the corpus size is split across sources by
    ``weights``. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed by weight. The words ``taken`` from a source are within half a document of its target.

    ``preference``, from 0 to 1, biases the inclusion probabilities within a source. The default
    favours short documents, so that a partial pass covers more distinct texts.

    A null source is treated as a separate source. A null or blank text has size 0 and is never
    selected. Rows with a null id are dropped. Rows that share an id are counted separately, and get
    the same number of copies if they are identical. Other columns are ignored.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    clamped_preference = (
        lit(None) if preference is None else least(greatest(preference, lit(0)), lit(1))
    )
    doc_stats = materialize(
        docs.where(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long").alias("doc_id"),
            col("source").cast("string").alias("source"),
            word_count.alias("size"),
            clamped_preference.cast("double").alias("liking"),
        )
    ).withColumn(
        "liking", coalesce("liking", 1 / (1 + col("size") / _HALF_PREFERENCE_WORDS))
    )
    sources = _compute_source_targets(
        _compute_source_weights(doc_stats, weights), total_share, max_copies
    )

    # Wrapping the source in a struct makes the join null-safe.
    join_keys = {"source_hash": xxhash64("source"), "source_key": struct("source")}
    with_targets = join_lookup(
        doc_stats.withColumns(join_keys),
        sources.withColumns(join_keys).drop("source"),
        list(join_keys),
        "inner",
    )
    # The preference bias has a word-weighted mean of zero per source and keeps probabilities between 0 and 1.
    base_rate = try_divide("quota", "source_size")
    inclusion_prob = least(
        base_rate + base_rate * (1 - base_rate) * (col("liking") - col("mean_liking")),
        lit(_MAX_PROBABILITY),
    )
    uniform = hash_uniform("doc_id", seed, "mixing")
    pareto_rank = when(
        (col("size") > 0) & (base_rate > 0),
        _log_odds(uniform) - _log_odds(inclusion_prob),
    )
    columns = ["doc_id", "size", "source_size", "target", "source", "number", "certain"]
    ranked = materialize(with_targets.select(*columns, pareto_rank.alias("rank")))
    return (
        flag_lowest_ranked(ranked, sources, "number", "rank", "size", "is_drawn")
        .withColumn(
            "copies",
            expr("CAST(IF(size > 0, certain, 0) AS int) + CAST(is_drawn AS int)"),
        )
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that :func:`plan_mix` assigns to it."""
    plan = plan_mix(docs, weights, total_share, max_copies, seed=seed)
    copy_counts = plan.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated_ids = copy_counts.select(
        explode(array_repeat("doc_id", col("copies"))).alias("doc_id")
    )
    return (
        docs.alias("docs")
        .join(repeated_ids.alias("mix"), expr("docs.doc_id = mix.doc_id"))
        .select("docs.*")
    )


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def _compute_source_weights(doc_stats: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its ``number`` in sort order, size, mean preference and ``weight``."""
    mean_preference = try_divide(
        F.sum(F.round(col("liking") * col("size")).cast("long")), F.sum("size")
    )
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), mean_preference.alias("mean_liking")
    )
    sources = sources.withColumns(
        {"corpus": lit(0), "is_unnamed": col("source").isNull()}
    )
    numbered_sources = with_running_values(
        sources, "corpus", ["is_unnamed", "source"], {"number": RowNumber()}
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight_idx = ((col("number") - 1) % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_idx)
    return materialize(
        numbered_sources.select(
            "source", "number", "source_size", "mean_liking", weight.alias("weight")
        )
    )


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``, number of full copies (``certain``) and remaining word ``quota``.

    Uses water-filling: the words per unit of weight are raised until no further source hits its cap.
    """
    cap = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * total_share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return (
        sources.withColumn(
            "target", least(cap.cast("double"), weight * words_per_weight)
        )
        .withColumn("certain", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn(
            "quota",
            greatest(col("target") - col("certain") * col("source_size"), lit(0.0)),
        )
    )
