"""Hardware dashboard: GPU, CPU, memory and disk usage per resource pool.

Every chart has one line per pool, plus an ``ALL_POOLS`` rollup of the selected pools. The chart functions
take series rows, as returned by ``get_hardware_series``, and filter them to the metrics they need.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import float_divide, is_finite
from modelyard.monitoring.grid import (
    EVERY_MINUTE,
    TimeGrid,
    instant_values,
    rates,
    get_series_for_grid,
)
from modelyard.monitoring.labels import label, matches_selector
from modelyard.monitoring.series import metric_is
from modelyard.plans.staging import stage

GPU_UTILISATION = "DCGM_FI_DEV_GPU_UTIL"
GPU_MEMORY_UTILISATION = "DCGM_FI_DEV_MEM_COPY_UTIL"
CPU_SECONDS = "container_cpu_usage_seconds_total"
CPU_CORES = "machine_cpu_cores"
MEMORY_USED = "container_memory_usage_bytes"
MEMORY_INSTALLED = "machine_memory_bytes"
DISK_LIMIT = "container_fs_limit_bytes"
DISK_USED = "container_fs_usage_bytes"

GPU_METRICS = (GPU_UTILISATION, GPU_MEMORY_UTILISATION)
CPU_MEMORY_METRICS = (CPU_SECONDS, CPU_CORES, MEMORY_USED, MEMORY_INSTALLED)
DISK_METRICS = (DISK_LIMIT, DISK_USED)
# CPU usage is relative to the whole cluster's cores, so the pool filter doesn't apply to CPU_CORES.
POOL_METRICS = (*GPU_METRICS, CPU_SECONDS, MEMORY_USED, MEMORY_INSTALLED, *DISK_METRICS)

ALL_POOLS = "*"
ALERT_THRESHOLD_PERCENT = 80
# A gauge alerts at 90% of its maximum, which is 98 for allocation and 100 otherwise.
ALLOCATION_ALERT, DEFAULT_ALERT = 88.2, 90.0
_GPU_PANELS = ("allocation", "gpu", "gpu_memory")


def pool_label() -> Column:
    return label("resource_pool")


def with_all_pools(df: DataFrame) -> DataFrame:
    """Emit each row under both its own ``pool`` and the ``ALL_POOLS`` rollup."""
    return df.withColumn(
        "pool", F.explode(F.array_distinct(F.array("pool", F.lit(ALL_POOLS))))
    )


def get_hardware_series(
    samples: DataFrame,
    metrics: Collection[str],
    grid: TimeGrid = EVERY_MINUTE,
    pools: Collection[str] | None = None,
) -> DataFrame:
    """Return the series rows of ``metrics`` needed to evaluate ``grid``. The ``pools`` filter is applied at scan time."""
    is_selected = matches_selector(pool_label(), pools) | ~metric_is(*POOL_METRICS)
    return get_series_for_grid(samples.filter(metric_is(*metrics) & is_selected), grid)


def _select_pool_series(
    series: DataFrame, metrics: Collection[str], *extra_columns: Column | str
) -> DataFrame:
    return series.filter(metric_is(*metrics)).select(
        "metric", pool_label().alias("pool"), *extra_columns, "hour", "points"
    )


def _metric_value(metric: str) -> Column:
    return F.when(metric_is(metric), F.col("value"))


def gpu_usage(series: DataFrame, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
    """Compute the percentage of busy GPUs, and GPU utilisation averaged within each GPU slot and then across slots."""
    values = with_all_pools(
        instant_values(
            _select_pool_series(series, GPU_METRICS, label("gpu").alias("gpu")), grid
        )
    )
    slot_usage = values.groupBy("step", "pool", "gpu").agg(
        F.count_if(_metric_value(GPU_UTILISATION) > 0).alias("busy"),
        F.count(_metric_value(GPU_UTILISATION)).alias("gpus"),
        F.avg(_metric_value(GPU_UTILISATION)).alias("gpu_percent"),
        F.avg(_metric_value(GPU_MEMORY_UTILISATION)).alias("memory_percent"),
    )
    return slot_usage.groupBy("step", "pool").agg(
        F.try_divide(100.0 * F.sum("busy"), F.sum("gpus")).alias("allocation_percent"),
        F.avg("gpu_percent").alias("gpu_percent"),
        F.avg("memory_percent").alias("memory_percent"),
    )


def cpu_memory_usage(series: DataFrame, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
    """Compute CPU usage as a percentage of the cluster's cores, and memory usage as a percentage of the pool's memory.

    ``series`` is read more than once, so callers should materialise it with ``stage``.
    """
    cpu_rates = rates(
        _select_pool_series(series, [CPU_SECONDS]), 60, grid
    ).withColumnRenamed("rate", "value")
    memory_values = instant_values(
        _select_pool_series(series, [MEMORY_USED, MEMORY_INSTALLED]), grid
    )
    cluster_cores = (
        instant_values(_select_pool_series(series, [CPU_CORES]), grid)
        .groupBy("step")
        .agg(F.sum("value").alias("cores"))
    )
    used_bytes = F.sum(_metric_value(MEMORY_USED))
    installed_bytes = F.sum(_metric_value(MEMORY_INSTALLED))
    pool_usage = (
        with_all_pools(cpu_rates.unionByName(memory_values, allowMissingColumns=True))
        .groupBy("step", "pool")
        .agg(
            F.sum(_metric_value(CPU_SECONDS)).alias("busy_cores"),
            float_divide(100 * used_bytes, installed_bytes).alias("memory_percent"),
        )
    )
    cpu_percent = float_divide(100 * F.col("busy_cores"), F.col("cores")).alias(
        "cpu_percent"
    )
    points = pool_usage.join(cluster_cores, "step", "left").select(
        "step", "pool", cpu_percent, "memory_percent"
    )
    return points.filter(
        F.col("cpu_percent").isNotNull() | F.col("memory_percent").isNotNull()
    )


def free_disk(series: DataFrame, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
    """Compute the free space on disks that report both limit and usage, as a percentage of all disks' total limit."""
    # Use a hash as the disk key so that the long labels aren't repeated for every step.
    disk_key = F.unhex(
        F.sha2(F.to_json(F.struct("job", "instance", "labels")), 256)
    ).alias("disk")
    disk_usage = (
        instant_values(_select_pool_series(series, DISK_METRICS, disk_key), grid)
        .groupBy("step", "pool", "disk")
        .agg(
            F.max(_metric_value(DISK_LIMIT)).alias("limit"),
            F.max(_metric_value(DISK_USED)).alias("used"),
        )
    )
    free_percent = float_divide(
        100 * F.sum(F.col("limit") - F.col("used")), F.sum("limit")
    )
    points = (
        with_all_pools(disk_usage)
        .groupBy("step", "pool")
        .agg(free_percent.alias("free_percent"))
    )
    return points.filter(F.col("free_percent").isNotNull())


def compute_pool_points(
    samples: DataFrame,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """Compute all charts in one pass over the samples, as (step, pool, panel, value). Missing points may be null."""
    series = stage(
        get_hardware_series(
            samples, GPU_METRICS + CPU_MEMORY_METRICS + DISK_METRICS, grid, pools
        )
    )
    charts = [
        gpu_usage(series, grid).toDF("step", "pool", *_GPU_PANELS),
        cpu_memory_usage(series, grid).toDF("step", "pool", "cpu", "memory"),
        free_disk(series, grid).toDF("step", "pool", "free_disk"),
    ]
    return reduce(
        DataFrame.unionByName,
        [chart.unpivot(["step", "pool"], None, "panel", "value") for chart in charts],
    )


def compute_gauges(
    samples: DataFrame,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """Aggregate the charts to one value per pool and gauge: the maximum for GPU gauges, the mean for CPU and disk."""
    points = (
        compute_pool_points(samples, pools, grid)
        .filter(F.col("panel") != "memory")
        .toDF("step", "pool", "gauge", "point")
    )
    gauge_value = F.when(F.col("gauge").isin(*_GPU_PANELS), F.max("point")).otherwise(
        F.avg("point")
    )
    alert_threshold = F.when(
        F.col("gauge") == "allocation", ALLOCATION_ALERT
    ).otherwise(DEFAULT_ALERT)
    return (
        points.filter(is_finite(F.col("point")))
        .groupBy("pool", "gauge")
        .agg(
            gauge_value.alias("value"),
            F.count("*").alias("points"),
            F.count_if(F.round("point", 6) >= ALERT_THRESHOLD_PERCENT).alias(
                "points_high"
            ),
            (F.round(gauge_value, 6) >= alert_threshold).alias("alert"),
        )
    )
