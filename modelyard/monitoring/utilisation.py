"""Utilisation statistics for benchmark reports: mean, median, 75th and 90th percentile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import is_finite
from modelyard.monitoring.hardware import (
    GPU_METRICS,
    MEMORY_USED,
    pool_label,
    with_all_pools,
)
from modelyard.monitoring.series import metric_is, to_series
from modelyard.operators.quantiles import exact_percentiles

PERCENTILES = {"median": 0.5, "p75": 0.75, "p90": 0.9}


def _extract_readings(samples: DataFrame) -> DataFrame:
    series = to_series(samples.filter(metric_is(*GPU_METRICS, MEMORY_USED)))
    values = series.select(
        "metric",
        pool_label().alias("pool"),
        "instance",
        F.col("points.value").alias("values"),
    )
    return values.select(
        "metric", "pool", "instance", F.explode("values").alias("value")
    ).filter(is_finite(F.col("value")))


def compute_percentiles(samples: DataFrame) -> DataFrame:
    """Compute exact statistics per metric and pool, both over all samples and as the average of per-node statistics."""
    node_counts = (
        _extract_readings(samples)
        .groupBy("metric", "pool", "instance", "value")
        .count()
    )
    # A null instance represents the pool-level rollup, so both scopes share a single sort.
    rollup_df = node_counts.withColumn(
        "instance", F.explode(F.array("instance", F.lit(None)))
    )
    counts = rollup_df.groupBy("metric", "pool", "instance", "value").agg(
        F.sum("count").alias("count")
    )
    statistics = exact_percentiles(counts, ["metric", "pool", "instance"], PERCENTILES)
    scope = F.when(F.col("instance").isNull(), "full_cluster").otherwise(
        "single_node_average"
    )
    return statistics.groupBy("metric", "pool", scope.alias("scope")).agg(
        F.sum("samples").alias("samples"),
        *[F.avg(name).alias(name) for name in ("mean", *PERCENTILES)],
    )


def approximate_percentiles(samples: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles with fixed-size mergeable sketches. Relative rank error is at most about ``1/accuracy``."""
    percentiles = F.percentile_approx("value", list(PERCENTILES.values()), accuracy)
    grouped = with_all_pools(_extract_readings(samples)).groupBy("metric", "pool")
    return grouped.agg(
        F.count("*").alias("samples"),
        *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )
