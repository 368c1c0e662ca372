"""Evaluate series on a regular time grid: instant values and counter rates.

Both are computed within a single series row, so they add no shuffle. They preserve the row's other
columns and require series rows whose lookback covers their window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import ceil_divide
from modelyard.functions.arrays import index_range, let
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule
from modelyard.monitoring.series import HOUR, SECOND, has_series_schema, to_series

LOOKBACK_SECONDS = 300
COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_bucket")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class TimeGrid:
    """Timestamps at multiples of ``step_seconds`` in ``[start, end)``. A bound of None is unbounded."""

    step_seconds: int = 60
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.step_seconds <= 0:
            raise ValueError("the step must be positive")
        if any(
            bound is not None and bound.tzinfo is None
            for bound in (self.start, self.end)
        ):
            raise ValueError("start and end need a time zone")

    def covers(self, timestamp: Column, lookback_seconds: int = 0) -> Column:
        """Return whether ``timestamp`` falls in ``[start - lookback, end)``."""
        after_start = (
            F.lit(True)
            if self.start is None
            else timestamp >= self.start - timedelta(seconds=lookback_seconds)
        )
        return after_start if self.end is None else after_start & (timestamp < self.end)

    def hours(self, lookback_seconds: int = 0) -> range:
        """Return the epoch hours that overlap ``[start - lookback, end)``."""
        min_micros = (
            -(2**63)
            if self.start is None
            else (self.start - EPOCH) // MICROSECOND - lookback_seconds * SECOND
        )
        max_micros = (
            2**63 if self.end is None else (self.end - EPOCH) // MICROSECOND - 1
        )
        return range(min_micros // HOUR, max_micros // HOUR + 1)


EVERY_MINUTE = TimeGrid()


def get_series_for_grid(
    samples: DataFrame,
    grid: TimeGrid = EVERY_MINUTE,
    rules: tuple[RelabelRule, ...] = DEFAULT_RULES,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Return the series rows needed to evaluate ``grid``. Filter the samples by job and metric beforehand."""
    if has_series_schema(samples):
        hours = grid.hours(lookback_seconds)
        time_filter = F.col("hour").between(hours.start, hours.stop - 1)
    else:
        time_filter = grid.covers(F.col("ts"), lookback_seconds)
    return to_series(samples.filter(time_filter), rules, lookback_seconds)


def is_counter() -> Column:
    """Return whether the metric name ends with a counter suffix."""
    has_suffix = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        has_suffix |= F.col("metric").endswith(suffix)
    return has_suffix


def instant_values(series: DataFrame, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
    """Return each step's latest sample from the past five minutes as ``sample_ts`` and ``value``, unless it is stale."""
    latest = _aggregate_per_step(
        series,
        grid,
        F.lit(LOOKBACK_SECONDS * SECOND),
        lambda _, end: F.get("points", end - 1),
    )
    return (
        latest.filter(F.col("value").isNotNull())
        .withColumns(
            {
                "step": F.timestamp_micros("step"),
                "sample_ts": F.timestamp_micros("micros"),
            }
        )
        .drop("micros")
    )


def rates(
    series: DataFrame, range_seconds: int | Column, grid: TimeGrid = EVERY_MINUTE
) -> DataFrame:
    """Compute each counter's per-second ``rate`` at every step whose trailing window has at least two samples.

    A decrease is treated as a counter reset. The observed increase is extrapolated to the window
    boundaries, except where the series appears to start or end inside the window, and the counter is
    never extrapolated below zero. ``range_seconds`` may be an array column, to set ranges per series.
    """
    ranges = (
        F.array(F.lit(range_seconds))
        if isinstance(range_seconds, int)
        else range_seconds
    )
    points = F.col("points")
    non_stale_points = F.filter(points, lambda point: point.value.isNotNull())
    counters = series.withColumn(
        "points", let(non_stale_points, _with_increases)
    ).withColumn("range_seconds", F.explode(ranges))

    def aggregate_window(start: Column, end: Column) -> Column:
        first, last = points[start], points[end - 1]
        increase = F.aggregate(
            index_range(start + 1, end),
            F.lit(0.0),
            lambda acc, index: acc + points[index].gain,
        )
        return F.struct(
            (end - start - 1).alias("gaps"),
            first.micros.alias("first_micros"),
            last.micros.alias("last_micros"),
            first.value.alias("first_value"),
            increase.alias("increase"),
        )

    window_micros = F.col("range_seconds").cast("bigint") * SECOND
    window_stats = _aggregate_per_step(
        counters, grid, window_micros, aggregate_window
    ).filter(F.col("gaps") > 0)
    return window_stats.withColumns(
        {"rate": _extrapolated_rate(window_micros), "step": F.timestamp_micros("step")}
    ).drop("gaps", "first_micros", "last_micros", "first_value", "increase")


def _with_increases(points: Column) -> Column:
    """Add a ``gain`` field to each point: the increase since the previous point, adjusted for counter resets."""

    def with_increase(point: Column, index: Column) -> Column:
        previous_value = F.get(points, index - 1).value
        increase = F.when(point.value < previous_value, point.value).otherwise(
            point.value - previous_value
        )
        return F.struct(
            point.micros.alias("micros"),
            point.value.alias("value"),
            increase.alias("gain"),
        )

    return F.transform(points, with_increase)


def _extrapolated_rate(window_micros: Column) -> Column:
    num_intervals = F.col("gaps")
    increase = F.col("increase")
    first_value = F.col("first_value")
    sampled_micros = F.col("last_micros") - F.col("first_micros")

    def limit_extrapolation(distance: Column) -> Column:
        # If the boundary is 1.1 or more mean sample intervals away, extrapolate by only half an interval.
        # Integer microseconds keep the comparison exact.
        return F.when(
            distance * num_intervals * 10 >= sampled_micros * 11,
            sampled_micros / num_intervals / 2,
        ).otherwise(distance)

    micros_to_zero = F.when(
        (increase > 0) & (first_value >= 0), sampled_micros * first_value / increase
    )
    micros_to_start = F.least(
        limit_extrapolation(F.col("first_micros") - F.col("step") + window_micros),
        micros_to_zero,
    )
    micros_to_end = limit_extrapolation(F.col("step") - F.col("last_micros"))
    return (
        increase
        * (sampled_micros + micros_to_start + micros_to_end)
        / sampled_micros
        / F.col("range_seconds")
    )


def _aggregate_per_step(
    series: DataFrame,
    grid: TimeGrid,
    window_micros: Column,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row for each step in the series row's hour that has points in the trailing ``window_micros``.

    ``agg_func(start, end)`` aggregates that slice of the points into a struct, whose fields become
    columns. The ``step`` column is in epoch microseconds.
    """
    step_micros = grid.step_seconds * SECOND
    first_step = ceil_divide(F.col("hour") * HOUR, step_micros)
    num_steps = ceil_divide((F.col("hour") + 1) * HOUR, step_micros) - first_step
    series_with_steps = series.withColumns(
        {"origin": first_step * step_micros, "steps": num_steps.cast("int")}
    )

    aggregates = F.zip_with(
        _count_points_before_steps(step_micros, window_micros),
        _count_points_before_steps(step_micros, F.lit(0)),
        lambda start, end: F.when(start < end, agg_func(start, end)),
    )
    passthrough_columns = [
        name for name in series.columns if name not in ("hour", "points")
    ]
    return (
        series_with_steps.select(
            *passthrough_columns,
            "origin",
            F.posexplode(aggregates).alias("step_no", "summary"),
        )
        .filter(F.col("summary").isNotNull())
        .select(
            *passthrough_columns,
            (F.col("origin") + F.col("step_no").cast("bigint") * step_micros).alias(
                "step"
            ),
            "summary.*",
        )
        .filter(grid.covers(F.timestamp_micros("step")))
    )


def _count_points_before_steps(step_micros: int, offset_micros: Column) -> Column:
    """For each of the row's ``steps`` from its ``origin``, count the points at least ``offset_micros`` before it.

    The count is n from the first step that includes the nth point until the first step that includes
    the next one. Run-length decoding those counts builds the array in one pass, with no search per step.
    """

    def get_first_step_index(point: Column) -> Column:
        step_index = F.ceil(
            (point.micros + offset_micros - F.col("origin")) / step_micros
        )
        return F.least(F.greatest(step_index, F.lit(0)), F.col("steps")).cast("int")

    def build_cumulative_counts(run_ends: Column) -> Column:
        def expand_run(run_end: Column, count: Column) -> Column:
            return F.array_repeat(
                count, run_end - F.coalesce(F.get(run_ends, count - 1), F.lit(0))
            )

        return F.flatten(F.transform(run_ends, expand_run))

    return let(
        F.concat(F.transform("points", get_first_step_index), F.array("steps")),
        build_cumulative_counts,
    )
