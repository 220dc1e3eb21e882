"""Weighted source mixing by Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document. For the remaining 0.4, documents
are ranked by the ratio of their random odds to their inclusion odds and selected in that order until the target is met.
This fixes the sample size, while each document's inclusion probability still depends on its own odds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import unnest_columns, nest_columns, text_or_empty, word_count
from cohortkit.operators.joins import LookupTable, equi_join, lookup_join
from cohortkit.operators.ranking import row_number, running_totals
from cohortkit.runtime import materialize


def cyclic_source_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked_df = row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source",
        F.get(weights, ((F.col("rank") - 1) % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


def count_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated to sources by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A source's
    sampled size is within half a document of its target. ``size`` defaults to the word count. Inclusion odds are
    proportional to ``preference``, such as a quality score; the default, ``log(1 + size)``, downweights short texts.

    The result depends only on the input values and the seed. Null is treated as a regular source, and sources without a
    positive weight get no copies. A null size counts as 0, and rows without a positive preference are sampled last.
    Rows with the same source, ID (including null) and preference are sampled together as a single document.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    df = nest_columns(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=size,
        preference=F.lit(preference),
    )
    odds = (
        F.log1p("size")
        if preference is None
        else F.nanvl(F.col("preference").cast("double"), F.lit(0.0))
    )
    df = df.withColumn("draw", F.struct(_pareto_key(odds, seed).alias("key"), "doc_id"))

    draws_df = materialize(
        df.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    target_lookup = LookupTable(
        _source_targets(draws_df, weights, budget, max_copies),
        "source",
        nulls_match=True,
    )
    ranked_df = target_lookup.join(
        running_totals(draws_df, ["size"], ["draw"], ["source"])
    )
    # Select a document if more than half of it fits within the target remaining after the guaranteed copies.
    remaining_target = F.col("target") - F.col("certain") * F.col("source_size")
    sampled_df = ranked_df.where(
        F.col("running_size") - F.col("size") / 2 < remaining_target
    )
    cutoffs_df = sampled_df.groupBy("source").agg(F.max("draw").alias("last_draw"))
    plan_df = equi_join(
        target_lookup.table, cutoffs_df, ["source"], "left", nulls_match=True
    )
    return unnest_columns(
        lookup_join(df, plan_df, "source", nulls_match=True),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.col("certain")
        + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, **settings: Column | float
) -> DataFrame:
    """Return the mixed corpus, replicating each row unchanged according to :func:`count_copies` with ``settings``."""
    # Use a name longer than any input column name to avoid a collision.
    struct_col = "_" * max(map(len, docs.columns)) + "row"
    copies_df = count_copies(
        docs.withColumn(struct_col, F.struct("*")), weights, **settings
    )
    return copies_df.select(F.inline(F.array_repeat(struct_col, "copies")))


def _pareto_key(inclusion_odds: Column, seed: int) -> Column:
    """Divide random odds by inclusion odds. The per-source constant is omitted as it doesn't affect the ranking."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("mix"), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return F.when(
        inclusion_odds > 0, uniform / (1 - uniform) / inclusion_odds
    ).otherwise(math.inf)


def _source_targets(
    draws_df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and guaranteed copies (``certain``) per source without collecting sources."""
    sizes_df = draws_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights_df = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    joined_df = equi_join(
        sizes_df, max_weights_df, ["source"], "left", nulls_match=True
    )
    sources_df = materialize(
        joined_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    size_cap = F.col("source_size") * max_copies

    # Redistribute the excess from capped sources by raising the size per unit weight until no more sources hit the cap.
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= size_cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        num_capped, new_scale = sources_df.agg(
            F.count_if(is_capped), F.try_divide(remaining, uncapped_weight)
        ).first()
        if num_capped == prev_num_capped or new_scale is None:
            break
        scale = max(scale, new_scale)
        prev_num_capped = num_capped
    target = F.least(weight * scale, size_cap.cast("double"))
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    ).cast("int")
    return sources_df.select(
        "source",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain"),
    )
