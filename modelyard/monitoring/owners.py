"""Attributing hardware use to tasks, experiments and experiment labels.

Info series link one id to another for as long as they last: GPU to container, container to
allocation, allocation to task and experiment, experiment to label. Values travel along this chain
step by step and are combined after every link. Joins are keyed by id and step, so a busy id
spreads over as many tasks as it has steps.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.monitoring.grid import EVERY_MINUTE, TimeGrid, instant_values, rates
from modelyard.monitoring.hardware import CPU_SECONDS, GPU_METRICS, get_hardware_series
from modelyard.monitoring.labels import label, relabel, matches_selector
from modelyard.monitoring.series import SOURCE_COLUMNS, metric_is
from modelyard.operators.ordering import with_positions
from modelyard.plans.staging import stage

SELECTORS = ("label", "resource_pool", "experiment_id", "task_id")


@dataclass(frozen=True)
class InfoMetricLink:
    """An info metric whose series lead from the id in label ``source`` to the id in label ``target``."""

    metric: str
    source: str
    target: str


GPU_TO_CONTAINER = InfoMetricLink("gpu_uuid_container_id", "gpu_uuid", "container_id")
RUNTIME_TO_CONTAINER = InfoMetricLink(
    "container_id_runtime_container_id", "container_runtime_id", "container_id"
)
CONTAINER_TO_ALLOCATION = InfoMetricLink(
    "container_id_allocation_id", "container_id", "allocation_id"
)
ALLOCATION_TO_TASK = InfoMetricLink(
    "allocation_id_task_id_task_actor", "allocation_id", "task_id"
)
ALLOCATION_TO_EXPERIMENT = InfoMetricLink(
    "allocation_id_task_id_task_actor", "allocation_id", "experiment_id"
)
EXPERIMENT_TO_LABEL = InfoMetricLink("experiment_id_label", "experiment_id", "label")
_LINKS = (
    GPU_TO_CONTAINER,
    RUNTIME_TO_CONTAINER,
    CONTAINER_TO_ALLOCATION,
    ALLOCATION_TO_TASK,
    ALLOCATION_TO_EXPERIMENT,
    EXPERIMENT_TO_LABEL,
)
LINK_METRICS = tuple(dict.fromkeys(link.metric for link in _LINKS))
_OWNER_METRICS = (
    CONTAINER_TO_ALLOCATION.metric,
    ALLOCATION_TO_TASK.metric,
    EXPERIMENT_TO_LABEL.metric,
)
_MATCHED_METRICS = (*GPU_METRICS, ALLOCATION_TO_EXPERIMENT.metric)


@dataclass(frozen=True)
class OwnerSelection:
    """Which owners to report at each level; None reports all."""

    tasks: Collection[str] | None = None
    experiments: Collection[str] | None = None
    labels: Collection[str] | None = None


ALL_OWNERS = OwnerSelection()


class AmbiguousMatchError(ValueError):
    """An id that must belong to one series at a time belongs to several."""


def compute_owner_gpu_usage(
    samples: DataFrame,
    pools: Collection[str] | None = None,
    owners: OwnerSelection = ALL_OWNERS,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """GPU and GPU memory utilisation per owner and step: summed per GPU, then averaged at every link."""
    series = stage(
        get_hardware_series(
            samples,
            (*GPU_METRICS, GPU_TO_CONTAINER.metric, *_OWNER_METRICS),
            grid,
            pools,
        )
    )
    return attribute_gpu_usage(
        series, get_active_links(series, grid), owners, grid
    ).withColumnRenamed("value", "percent")


def compute_owner_cpu_usage(
    samples: DataFrame,
    owners: OwnerSelection = ALL_OWNERS,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """Busy cores per owner and step, summed at every link."""
    series = stage(
        get_hardware_series(
            samples, (CPU_SECONDS, RUNTIME_TO_CONTAINER.metric, *_OWNER_METRICS), grid
        )
    )
    attributed = attribute_cpu_usage(
        series, get_active_links(series, grid), owners, grid
    )
    return attributed.select("level", "owner", "step", F.col("value").alias("cores"))


def get_active_links(series: DataFrame, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
    """Each info series at each step that it lasts, with its ids as columns. It is staged once for the whole chain."""
    ids = dict.fromkeys(name for link in _LINKS for name in (link.source, link.target))
    ends = series.filter(metric_is(*LINK_METRICS)).withColumns(
        {name: label(name) for name in ids}
    )
    return stage(
        instant_values(ends.select("metric", *ids, "hour", "points"), grid).select(
            "metric", *ids, "step"
        )
    )


def attribute_gpu_usage(
    series: DataFrame, links: DataFrame, owners: OwnerSelection, grid: TimeGrid
) -> DataFrame:
    """The GPU metrics among series rows, passed along ``live_links``, as (metric, level, owner, step, value)."""
    gpus = _key_series_by_id(
        series.filter(metric_is(*GPU_METRICS)), label(GPU_TO_CONTAINER.source)
    )
    values = (
        instant_values(gpus, grid)
        .groupBy("metric", "id", "step")
        .agg(F.sum("value").alias("value"))
    )
    return _attribute_to_owners(values, links, GPU_TO_CONTAINER, F.avg, owners)


def attribute_cpu_usage(
    series: DataFrame, links: DataFrame, owners: OwnerSelection, grid: TimeGrid
) -> DataFrame:
    """Like ``attribute_gpus``, for the rates of the CPU counters."""
    containers = _key_series_by_id(
        series.filter(metric_is(CPU_SECONDS)), label(RUNTIME_TO_CONTAINER.source)
    )
    values = (
        rates(containers, 60, grid)
        .groupBy("metric", "id", "step")
        .agg(F.sum("rate").alias("value"))
    )
    return _attribute_to_owners(values, links, RUNTIME_TO_CONTAINER, F.sum, owners)


def propagate_over_link(
    values: DataFrame,
    links: DataFrame,
    link: InfoMetricLink,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Pass values (metric, id, step, value) along every link alive at their step, and combine them per target."""
    ends = links.filter(
        metric_is(link.metric) & (F.col(link.source) != "") & (F.col(link.target) != "")
    )
    arrived = values.join(
        ends.select(link.source, link.target, "step").toDF("id", "target", "step"),
        ["id", "step"],
    )
    return arrived.groupBy("metric", F.col("target").alias("id"), "step").agg(
        combine("value").alias("value")
    )


def _key_series_by_id(
    series: DataFrame, identifier: Column, *more: Column
) -> DataFrame:
    return series.select(
        "metric", identifier.alias("id"), *more, "hour", "points"
    ).filter(F.col("id") != "")


def _attribute_to_owners(
    values: DataFrame,
    links: DataFrame,
    first: InfoMetricLink,
    combine: Callable[[str], Column],
    owners: OwnerSelection,
) -> DataFrame:
    def follow(sources: DataFrame, link: InfoMetricLink) -> DataFrame:
        return propagate_over_link(sources, links, link, combine)

    def report(
        level: str, reached: DataFrame, choices: Collection[str] | None
    ) -> DataFrame:
        chosen = reached.filter(matches_selector(F.col("id"), choices))
        return chosen.select(
            "metric",
            F.lit(level).alias("level"),
            F.col("id").alias("owner"),
            "step",
            "value",
        )

    allocations = stage(follow(follow(values, first), CONTAINER_TO_ALLOCATION))
    experiments = follow(allocations, ALLOCATION_TO_EXPERIMENT)
    return (
        report("task", follow(allocations, ALLOCATION_TO_TASK), owners.tasks)
        .unionByName(report("experiment", experiments, owners.experiments))
        .unionByName(
            report("label", follow(experiments, EXPERIMENT_TO_LABEL), owners.labels)
        )
    )


def find_match_conflicts(
    samples: DataFrame,
    grid: TimeGrid = EVERY_MINUTE,
    metrics: Collection[str] = _MATCHED_METRICS,
) -> DataFrame:
    """The steps at which a GPU has several utilisation series, or an experiment several allocations."""
    series = get_hardware_series(samples, metrics, grid)
    identifier = F.when(metric_is(*GPU_METRICS), label("gpu_uuid")).otherwise(
        label("experiment_id")
    )
    values = instant_values(_key_series_by_id(series, identifier), grid)
    counts = values.groupBy("metric", F.col("id").alias("match_value"), "step").agg(
        F.count("*").alias("series")
    )
    return counts.filter(F.col("series") >= 2)


def require_no_conflicts(conflicts: DataFrame) -> None:
    """Raise ``AmbiguousMatchError``, naming the earliest conflict, if there is any."""
    first = (
        conflicts.withColumn("step", F.unix_seconds("step"))
        .orderBy("step", "metric", "match_value")
        .first()
    )
    if first is not None:
        step = datetime.fromtimestamp(first.step, UTC)
        raise AmbiguousMatchError(
            f"{first.series} series of {first.metric} match {first.match_value!r} at {step}"
        )


def list_selector_values(
    samples: DataFrame, variables: Collection[str] = SELECTORS
) -> DataFrame:
    """The distinct values of some labels, each with its number of series and its rank in the sorted list."""
    scraped = samples.select(
        *SOURCE_COLUMNS, F.map_entries("labels").alias("labels")
    ).distinct()
    relabelled = relabel(scraped.withColumn("labels", F.map_from_entries("labels")))
    series = relabelled.withColumn(
        "labels", F.sort_array(F.map_entries("labels"))
    ).distinct()
    pairs = series.select(F.inline("labels")).filter(F.col("key").isin(*variables))
    counts = pairs.groupBy(F.col("key").alias("variable"), "value").agg(
        F.count("*").alias("series")
    )
    return with_positions(counts, ["variable"], ["value"])
