"""Monitoring jobs over the ``metric_samples`` and ``bucket_objects`` tables.

The optional ``series`` parameter is the path of a table written by ``metric_ingest``, read instead of the raw samples.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.monitoring import (
    api,
    benchmarks,
    dashboard,
    hardware,
    owners,
    utilisation,
)
from modelyard.monitoring.grid import (
    EVERY_MINUTE,
    LOOKBACK_SECONDS,
    TimeGrid,
    instant_values,
    is_counter,
    rates,
    get_series_for_grid,
)
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule
from modelyard.monitoring.series import SOURCE_COLUMNS, with_label_text
from modelyard.monitoring.store import PointTable, SeriesTable
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.exports import write_json
from modelyard.sources.tables import read_table


def _read_samples(
    spark: SparkSession,
    data: str,
    series: str | None = None,
    grid: TimeGrid = EVERY_MINUTE,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    if series is None:
        return read_table(spark, data, "metric_samples")
    return SeriesTable(spark, series).read(grid, lookback_seconds)


def metric_ingest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    rules: tuple[RelabelRule, ...] = DEFAULT_RULES,
    compact: bool = False,
) -> DataFrame:
    """Relabel and deduplicate scraped samples, and write them to the ``series`` table.

    With ``compact``, hours written by multiple loads are then compacted, so that charts read one row per series
    and hour. Returns one row per stored sample; a null value marks the end of a series.
    """
    table = SeriesTable(
        spark, f"{resolve_output_folder(spark, output, 'metric_ingest')}/series", rules
    )
    table.load(_read_samples(spark, data))
    if compact:
        table.compact()
    return table.samples()


def metric_instant_values(
    spark: SparkSession,
    data: str,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Resample every series to its latest value at each step, aligning series scraped at different times."""
    values = instant_values(
        with_label_text(
            get_series_for_grid(_read_samples(spark, data, series, grid), grid)
        ),
        grid,
    )
    return values.select(*SOURCE_COLUMNS, "label_text", "step", "sample_ts", "value")


def counter_rates(
    spark: SparkSession,
    data: str,
    ranges: Collection[int] = (60, 300),
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute per-second counter rates over ``ranges`` (one and five minutes by default), adjusting for resets."""
    samples = _read_samples(spark, data, series, grid, max(ranges))
    counters = get_series_for_grid(
        samples.filter(is_counter()), grid, lookback_seconds=max(ranges)
    )
    per_second_rates = rates(with_label_text(counters), F.lit(list(ranges)), grid)
    return per_second_rates.select(
        *SOURCE_COLUMNS, "label_text", "range_seconds", "step", "rate"
    )


def api_request_rates(
    spark: SparkSession,
    data: str,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute requests per second by outcome, status code and endpoint, and the processing time per second."""
    return api.REQUEST_RATES.draw(_read_samples(spark, data, series, grid), job, grid)


def api_p95_latency(
    spark: SparkSession,
    data: str,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute each endpoint's p95 latency over a trailing five-minute window."""
    return api.P95_LATENCY.draw(_read_samples(spark, data, series, grid), job, grid)


def api_slow_request_share(
    spark: SparkSession,
    data: str,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute the percentage of each endpoint's requests that took over five seconds."""
    return api.SLOW_REQUEST_SHARE.draw(
        _read_samples(spark, data, series, grid), job, grid
    )


def api_mean_duration(
    spark: SparkSession,
    data: str,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute each endpoint's mean request duration across all instances."""
    return api.MEAN_DURATION.draw(_read_samples(spark, data, series, grid), job, grid)


def api_errors_by_endpoint(
    spark: SparkSession,
    data: str,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute errors per second, and as a percentage of requests, for the endpoints that report errors."""
    return api.ERRORS_BY_ENDPOINT.draw(
        _read_samples(spark, data, series, grid), job, grid
    )


def api_dashboard_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    job: str = api.API_JOB,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute all ten API panels in one pass and overwrite the grid's time range in the ``points/JOB`` table."""
    table = PointTable(
        spark, f"{resolve_output_folder(spark, output, 'api_dashboard')}/points/{job}"
    )
    table.refresh(
        api.DASHBOARD.draw(_read_samples(spark, data, series, grid), job, grid), grid
    )
    return table.read()


def cluster_gpu_usage(
    spark: SparkSession,
    data: str,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute GPU allocation, GPU utilisation and GPU memory utilisation per resource pool."""
    gpu_series = hardware.get_hardware_series(
        _read_samples(spark, data, series, grid), hardware.GPU_METRICS, grid, pools
    )
    return hardware.gpu_usage(gpu_series, grid)


def cluster_cpu_memory_usage(
    spark: SparkSession,
    data: str,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute each resource pool's CPU usage relative to the cluster's cores and memory usage relative to its own memory."""
    samples = _read_samples(spark, data, series, grid)
    cpu_memory_series = stage(
        hardware.get_hardware_series(samples, hardware.CPU_MEMORY_METRICS, grid, pools)
    )
    return hardware.cpu_memory_usage(cpu_memory_series, grid)


def cluster_free_disk(
    spark: SparkSession,
    data: str,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Compute the percentage of free disk space in each resource pool."""
    disk_series = hardware.get_hardware_series(
        _read_samples(spark, data, series, grid), hardware.DISK_METRICS, grid, pools
    )
    return hardware.free_disk(disk_series, grid)


def hardware_gauges(
    spark: SparkSession,
    data: str,
    pools: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """Aggregate the hardware charts over a time range into five gauges per pool, and flag those that are alerting."""
    return hardware.compute_gauges(
        _read_samples(spark, data, series, grid), pools, grid
    )


def hardware_dashboard_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    series: str | None = None,
    pools: Collection[str] | None = None,
    labels: Collection[str] | None = None,
    experiments: Collection[str] | None = None,
    tasks: Collection[str] | None = None,
    grid: TimeGrid = EVERY_MINUTE,
) -> DataFrame:
    """Compute every hardware chart, per pool and per owner, from stored series, and return the grid's points.

    Without ``series``, the raw samples are first loaded into a ``series`` table under ``output``. The points
    overwrite the grid's time range in the ``points/all`` table; each filtered selection has its own table.
    """
    output_folder = resolve_output_folder(spark, output, "hardware_dashboard")
    selection = owners.OwnerSelection(tasks, experiments, labels)
    series_table = SeriesTable(spark, series or f"{output_folder}/series")
    if series is None:
        series_table.load(_read_samples(spark, data))
    point_table = PointTable(
        spark, f"{output_folder}/points/{dashboard.selection_key(pools, selection)}"
    )
    point_table.refresh(
        dashboard.compute_hardware_points(
            series_table.read(grid), pools, selection, grid
        ),
        grid,
    )
    return point_table.read(grid)


def gpu_usage_by_owner(
    spark: SparkSession,
    data: str,
    pools: Collection[str] | None = None,
    selection: owners.OwnerSelection = owners.ALL_OWNERS,
    grid: TimeGrid = EVERY_MINUTE,
    strict: bool = False,
    series: str | None = None,
) -> DataFrame:
    """Compute GPU and GPU memory utilisation per task, experiment and experiment label.

    Duplicate series for the same GPU are summed or, with ``strict``, fail the job.
    """
    samples = _read_samples(spark, data, series, grid)
    if strict:
        owners.require_no_conflicts(
            owners.find_match_conflicts(samples, grid, hardware.GPU_METRICS)
        )
    return owners.compute_owner_gpu_usage(samples, pools, selection, grid)


def cpu_usage_by_owner(
    spark: SparkSession,
    data: str,
    selection: owners.OwnerSelection = owners.ALL_OWNERS,
    grid: TimeGrid = EVERY_MINUTE,
    strict: bool = False,
    series: str | None = None,
) -> DataFrame:
    """Compute CPU usage in cores per task, experiment and experiment label.

    Multiple allocations for the same experiment are summed or, with ``strict``, fail the job.
    """
    if strict:
        link_metrics = [owners.ALLOCATION_TO_EXPERIMENT.metric]
        owners.require_no_conflicts(
            owners.find_match_conflicts(
                _read_samples(spark, data, series, grid), grid, link_metrics
            )
        )
    return owners.compute_owner_cpu_usage(
        _read_samples(spark, data, series, grid), selection, grid
    )


def metric_match_conflicts(
    spark: SparkSession,
    data: str,
    strict: bool = False,
    grid: TimeGrid = EVERY_MINUTE,
    series: str | None = None,
) -> DataFrame:
    """List the ids that match multiple series at the same step, which makes one-to-many joins ambiguous.

    With ``strict`` the job fails instead, reporting the earliest conflict.
    """
    conflicts = owners.find_match_conflicts(
        _read_samples(spark, data, series, grid), grid
    )
    if strict:
        owners.require_no_conflicts(conflicts)
    return conflicts


def dashboard_variables(
    spark: SparkSession, data: str, series: str | None = None
) -> DataFrame:
    """List the sorted options for the dashboards' label, pool, experiment and task selectors."""
    return owners.list_selector_values(_read_samples(spark, data, series))


def utilisation_percentiles(
    spark: SparkSession, data: str, series: str | None = None
) -> DataFrame:
    """Compute exact percentiles of GPU and memory readings per pool, both pool-wide and for the average node."""
    return utilisation.compute_percentiles(_read_samples(spark, data, series))


def utilisation_percentiles_approx(
    spark: SparkSession, data: str, series: str | None = None
) -> DataFrame:
    """Estimate percentiles of GPU and memory readings per pool with sketches, without sorting the history."""
    return utilisation.approximate_percentiles(_read_samples(spark, data, series))


def bench_results_flatten(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Flatten nested benchmark documents to one row per statistic, listing malformed files in ``unreadable``."""
    objects = read_table(spark, data, "bucket_objects")
    write_json(
        benchmarks.find_unreadable_files(objects),
        f"{resolve_output_folder(spark, output, 'bench_results')}/unreadable",
    )
    return benchmarks.flatten(objects)


def bench_validation(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    deviation: float = benchmarks.DEFAULT_DEVIATION,
    files: tuple[str, str] | None = None,
) -> DataFrame:
    """Validate each benchmark run against its site's reference values, and write one report per run to ``reports``.

    ``files`` gives a reference file and a result file, folder or glob to compare instead of the table's objects.
    """
    if files is None:
        comparison = stage(
            benchmarks.validate(read_table(spark, data, "bucket_objects"), deviation)
        )
    else:
        comparison = stage(benchmarks.validate_files(spark, *files, deviation))
    write_json(
        benchmarks.build_run_reports(comparison),
        f"{resolve_output_folder(spark, output, 'bench_validation')}/reports",
    )
    return comparison
