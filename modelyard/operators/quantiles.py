"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    SEQUENCE_COLUMN,
    running_sum,
    with_running_aggregates,
    with_sequence,
)


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Summarise a frequency table (keys, value, count) as ``samples``, ``mean`` and the named percentiles.

    Percentile p of n sorted values lies at position p*(n-1), interpolated linearly. Spark's built-in
    ``percentile`` collects all distinct values of a group in one task; this ranks them in parallel.
    """
    sorted_df = with_sequence(counts, keys, ["value"]).select(
        F.struct(*keys).alias("key"), "value", "count", SEQUENCE_COLUMN
    )
    group_sizes = sorted_df.groupBy("key").agg(F.sum("count").alias("samples"))
    ranked_df = join_lookup(
        with_running_aggregates(sorted_df, ["key"], up_to=running_sum(F.col("count"))),
        group_sizes,
        ["key"],
    )

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("samples") - 1) * quantile
        lower = F.min(F.when(F.col("up_to") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("up_to") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * (position - F.floor(position))

    summary_df = ranked_df.groupBy("key", "samples").agg(
        (F.sum(F.col("value") * F.col("count")) / F.col("samples")).alias("mean"),
        *[
            interpolate_percentile(quantile).alias(name)
            for name, quantile in percentiles.items()
        ],
    )
    return summary_df.select("key.*", "samples", "mean", *percentiles)
