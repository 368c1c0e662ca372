"""Build a single table of data points for all time-series charts on the hardware dashboard."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.monitoring.grid import EVERY_MINUTE, TimeGrid
from modelyard.monitoring.hardware import (
    CPU_SECONDS,
    GPU_METRICS,
    GPU_UTILISATION,
    get_hardware_series,
    compute_pool_points,
)
from modelyard.monitoring.owners import (
    ALL_OWNERS,
    LINK_METRICS,
    OwnerSelection,
    attribute_cpu_usage,
    attribute_gpu_usage,
    get_active_links,
)
from modelyard.monitoring.series import metric_is


def compute_hardware_points(
    samples: DataFrame,
    pools: Collection[str] | None = None,
    owners: OwnerSelection = ALL_OWNERS,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """Return (panel, level, name, step, value) rows, where ``name`` identifies a pool or an owner at that level.

    ``pools`` filters the pool charts and the GPU usage attributed to owners, but not the owners' CPU usage.
    Each group of charts runs a separate scan for its metrics, which is cheap on persisted series.
    """
    pool_points = compute_pool_points(samples, pools, grid).select(
        "panel", F.lit("pool"), "pool", "step", "value"
    )
    links = get_active_links(get_hardware_series(samples, LINK_METRICS, grid), grid)
    gpu_usage = attribute_gpu_usage(
        get_hardware_series(samples, GPU_METRICS, grid, pools), links, owners, grid
    )
    cpu_usage = attribute_cpu_usage(
        get_hardware_series(samples, [CPU_SECONDS], grid), links, owners, grid
    )
    panel = (
        F.when(metric_is(CPU_SECONDS), "cpu_cores")
        .when(metric_is(GPU_UTILISATION), "gpu")
        .otherwise("gpu_memory")
    )
    owner_points = gpu_usage.union(cpu_usage).select(
        panel, "level", "owner", "step", "value"
    )
    points = pool_points.union(owner_points).toDF(
        "panel", "level", "name", "step", "value"
    )
    return points.filter(F.col("value").isNotNull())


def selection_key(pools: Collection[str] | None, owners: OwnerSelection) -> str:
    """Return 'all' if no selector is set, otherwise a hash of the selectors.

    Each selection is stored separately because the aggregate series across pools depends on the selection.
    """
    selectors = pools, owners.tasks, owners.experiments, owners.labels
    if all(values is None for values in selectors):
        return "all"
    serialised = json.dumps(
        [None if values is None else sorted(set(values)) for values in selectors]
    )
    return hashlib.sha256(serialised.encode()).hexdigest()[:16]
