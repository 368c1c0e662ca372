"""Mix the sources of a corpus to target weights using systematic sampling. Runs entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.columns import unique_column_name, sanitise_text, word_count
from modelyard.operators.ordering import (
    running_sum,
    with_positions,
    with_running_aggregates,
    with_sequence,
)
from modelyard.operators.sampling import random_bits, uniform
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage

# Sum expected copies as decimals so that the result does not depend on partitioning.
_DECIMAL_TYPE = "decimal(18,12)"
_MAX_EPOCHS = 100_000


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = with_positions(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return sources.select(
        "source", weights[(F.col("position") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, source, text) document to include in the mix.

    A budget of ``share`` times the corpus word count is allocated to the sources by ``weights`` (source, weight).
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.

    Within each source, documents are sorted by size and their expected copies are accumulated from one random
    offset. A document is sampled once for every integer that its interval crosses, so its number of copies is the
    expected value rounded up or down, and a source misses its target by at most the size of its longest document.
    Texts are never truncated. Ties in size are broken deterministically, so the same ``seed`` always gives the
    same mix.

    The output columns are doc_id, source, identity, size (words), source_size, target, copies and taken (words).
    A null or empty text has size 0. Null sources and ids are treated as regular values. A source without a
    positive weight is not sampled. Rows are deduplicated on id, source and text, and other columns are
    ignored. Empty input yields empty output.
    """
    if share < 0 or not 0 < max_epochs <= _MAX_EPOCHS:
        raise ValueError(
            f"the share must not be negative, and max_epochs must lie above 0 and up to {_MAX_EPOCHS}"
        )
    doc_sizes = stage(
        docs.select(
            _document_key().alias("identity"), word_count().alias("size")
        ).distinct()
    )
    doc_sizes = doc_sizes.select(
        "identity.doc_id", "identity.source", "identity", "size"
    ).withColumn("group", _source_join_key())
    targets = broadcast_if_small(
        _compute_source_targets(doc_sizes, weights, share, max_epochs)
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    with_expected = doc_sizes.join(targets, "group").withColumn(
        "expected", sampling_rate.cast(_DECIMAL_TYPE)
    )
    ordered = with_sequence(
        with_expected, ["source"], ["size", random_bits(seed, ["identity"]), "identity"]
    )
    cumulative = with_running_aggregates(
        ordered, ["source"], reached=running_sum(F.col("expected"))
    )

    offset = F.floor(uniform(seed, ["source"]), 12).cast(_DECIMAL_TYPE)
    interval_end = F.col("reached") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "bigint"
    )
    return cumulative.select(
        "doc_id",
        "source",
        "identity",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per copy planned by ``plan_mix`` and all input columns preserved."""
    key_col = unique_column_name(docs, "identity")
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mix(docs, weights, share=share, max_epochs=max_epochs, seed=seed)
    copy_counts = (
        plan.filter(F.col("copies") > 0)
        .select("identity", "copies")
        .toDF(key_col, copies_col)
    )
    sampled_docs = (
        docs.withColumn(key_col, _document_key())
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return sampled_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64(sanitise_text()).alias("text_hash"))


def _source_join_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.struct("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return (group, source_size, target). Only aggregates reach the driver, so this scales to any source count."""
    source_weights = weights.groupBy(_source_join_key().alias("group")).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = stage(
        source_sizes.join(source_weights.filter(F.col("weight") > 0), "group", "left")
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")

    # Water-filling: raise the level (words per unit of weight) until no more sources reach their cap.
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            break
        level = (
            max(level, (share * total_words - (capped_words or 0)) / uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        prev_num_capped = num_capped
    target = F.when(weight.isNull(), 0.0).otherwise(F.least(cap, weight * level))
    return sources.select("group", "source_size", target.alias("target"))
