"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partition of ``df`` across tasks. Splitting requires both sides to come directly
    from a shuffle, which isn't the case for a lookup already aggregated by the join keys. Joining
    on a struct of the keys forces that shuffle.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = (
        lookup_df.dropna(subset=list(keys))
        .withColumn("_lookup_key", join_key)
        .drop(*keys)
    )
    return (
        df.withColumn("_lookup_key", join_key)
        .join(keyed_lookup_df, "_lookup_key", how)
        .drop("_lookup_key")
    )
