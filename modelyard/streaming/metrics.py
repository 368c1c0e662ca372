"""Streaming jobs for scraped metric samples.

Lateness is evaluated per row, against its own arrival time. A watermark on the sample timestamps would make the
result depend on batch boundaries, and one sample from a skewed clock could cause all others to be dropped.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from modelyard.functions.arithmetic import ceil_divide, floor_divide
from modelyard.monitoring.api import API_JOB, HANDLED, is_error, request_totals
from modelyard.monitoring.grid import EPOCH, MICROSECOND, TimeGrid
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule, label_text
from modelyard.monitoring.series import (
    HOUR,
    SECOND,
    SERIES_SCHEMA,
    to_partial_series,
    merge_series,
    metric_is,
)
from modelyard.monitoring.store import SeriesTable
from modelyard.plans.sizing import collect_bounded
from modelyard.plans.staging import stage_with_total
from modelyard.sources.hourly import HourlyTable
from modelyard.sources.tables import BATCH_BYTES
from modelyard.streaming.microbatch import MicroBatchJob
from modelyard.streaming.ordered import OrderedJob, Slice
from modelyard.streaming.state import EVENT_TIME, reduce_by_key

ALLOWED_LATENESS = timedelta(minutes=2)
MAX_OUT_OF_ORDER_DELAY = timedelta(minutes=5)
RATE_RANGES_SECONDS = (60, 300)
NUM_SERIES_BUCKETS = 128
# More than a century. Bounded because the hours that a slice reopens become literals in its query plan.
MAX_REOPENED_HOURS = 1_000_000
_WINDOW_DURATION = max(RATE_RANGES_SECONDS) * SECOND


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    return (
        F.unix_micros("received_at") - F.unix_micros("ts")
        > allowed_lateness // MICROSECOND
    )


class SampleIngestJob(MicroBatchJob):
    """Merges on-time samples into the ``series`` table and writes late rows, unchanged, to ``late``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: tuple[RelabelRule, ...] = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.series = SeriesTable(spark, f"{folder}/series", rules)
        self.late = self.table("late")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.write(batch_df.filter(is_late()), batch_id)
        self.series.load(batch_df.filter(~is_late()), batch_id)


class RequestRatesJob(OrderedJob):
    """Maintains each endpoint's sliding-window request and error rates in the ``rates`` table.

    The state holds the counters in five-minute windows of sample time, hashed by series into ``parts`` buckets.
    Each slice computes the open steps from the state and its own samples, so the latest points appear immediately
    and are corrected as delayed samples arrive. The watermark trails the latest ``received_at`` by
    ``watermark_delay`` and evicts a window once no on-time sample can share a step with it.

    Files that arrive behind the watermark are still included. Every slice stores its counters by hour under
    ``counters``, and only the closed steps that such a file affects are recomputed from there. Its rows are logged
    in the ``overdue`` table; if that table grows large, increase ``watermark_delay`` to avoid the recomputation.
    """

    order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str = API_JOB,
        slice_bytes: int = BATCH_BYTES,
        watermark_delay: timedelta = MAX_OUT_OF_ORDER_DELAY,
        parts: int = NUM_SERIES_BUCKETS,
    ):
        super().__init__(spark, folder, slice_bytes)
        self.rates, self.overdue = self.table("rates"), self.table("overdue")
        self._counters = HourlyTable(spark, f"{folder}/counters", SERIES_SCHEMA)
        self._windows = self.state(
            "windows", reduce_by_key(["part"], _merge_open_windows, watermark_delay)
        )
        self._job = job
        self._disorder = watermark_delay
        self._parts = parts

    def process(self, data_slice: Slice) -> None:
        watermark = EPOCH + data_slice.reached * MICROSECOND - self._disorder
        on_time_df = data_slice.rows.filter(
            (F.col("job") == self._job) & metric_is(HANDLED) & ~is_late()
        )
        self.overdue.write(
            on_time_df.filter(F.col("received_at") < watermark), data_slice.number
        )

        open_steps = TimeGrid(start=watermark - ALLOWED_LATENESS)
        closed_steps = TimeGrid(end=watermark - ALLOWED_LATENESS)
        affects_closed_steps = closed_steps.covers(
            F.timestamp_micros(F.get("points", 0).micros)
        )
        new_series_df, backfill_count = stage_with_total(
            to_partial_series(on_time_df), F.count_if(affects_closed_steps)
        )
        self._counters.add(new_series_df, data_slice.number)

        windows_df = self._windows.ask(
            self._updates(new_series_df, data_slice.reach), data_slice.number
        ).select(F.explode("series"))
        state_series_df = windows_df.select(
            F.inline(F.from_json("col", ArrayType(new_series_df.schema)))
        )
        rates_df = _compute_endpoint_rates(
            merge_series(
                new_series_df.union(state_series_df), max(RATE_RANGES_SECONDS)
            ),
            open_steps,
        )
        if backfill_count:
            rates_df = rates_df.unionByName(
                self._redrawn(new_series_df.filter(affects_closed_steps), closed_steps)
            )
        self.rates.write(rates_df, data_slice.number)

    def current(self) -> DataFrame:
        return self.rates.current(["step"])

    def _redrawn(self, partial_series_df: DataFrame, grid: TimeGrid) -> DataFrame:
        """Recompute rates for the grid steps that ``partial_series_df`` affects, from those hours' stored counters."""
        step_micros = grid.step_seconds * SECOND
        first_micros = F.get("points", 0).micros
        last_micros = F.element_at("points", -1).micros
        step_times = F.sequence(
            ceil_divide(first_micros, step_micros) * step_micros,
            last_micros + _WINDOW_DURATION,
            F.lit(step_micros),
        )
        steps_df = (
            partial_series_df.select(F.explode(step_times))
            .distinct()
            .select(F.timestamp_micros("col").alias("step"))
        )
        affected_hours_df = steps_df.select(
            floor_divide(F.unix_micros("step"), HOUR).alias("hour")
        ).distinct()
        hours = collect_bounded(
            affected_hours_df, MAX_REOPENED_HOURS, "the list of reopened hours"
        )["hour"].to_pylist()

        parts = self._counters.parts({*hours, *(hour - 1 for hour in hours)}).values()
        series_df = merge_series(
            self._counters.scan([*chain(*parts)]), max(RATE_RANGES_SECONDS)
        ).filter(F.col("hour").isin(hours))
        return _compute_endpoint_rates(series_df, grid).join(
            steps_df, "step", "left_semi"
        )

    def _updates(self, new_series_df: DataFrame, max_position: int) -> DataFrame:
        """Build one state update per bucket, listing the windows that remain open after this slice.

        Each window has its closing time in ``closes`` and its ``series`` as JSON.
        """

        def closing_time(point: Column) -> Column:
            return (
                point.micros
                - F.pmod(point.micros, F.lit(_WINDOW_DURATION))
                + (2 * _WINDOW_DURATION + ALLOWED_LATENESS // MICROSECOND)
            )

        windows_df = (
            new_series_df.withColumn(
                "closes",
                F.explode(F.array_distinct(F.transform("points", closing_time))),
            )
            .filter(F.col("closes") > max_position - self._disorder // MICROSECOND)
            .withColumn(
                "points",
                F.filter(
                    "points", lambda point: closing_time(point) == F.col("closes")
                ),
            )
            .groupBy(
                F.pmod(F.xxhash64("instance", label_text()), F.lit(self._parts)).alias(
                    "part"
                ),
                "closes",
            )
            .agg(
                F.to_json(F.collect_list(F.struct(*new_series_df.columns))).alias(
                    "series"
                )
            )
            .select("part", F.struct("closes", "series").alias("window"))
        )
        all_buckets_df = self.spark.range(self._parts, numPartitions=1).toDF("part")
        by_bucket = windows_df.unionByName(
            all_buckets_df, allowMissingColumns=True
        ).groupBy("part")
        event_time = F.timestamp_micros(F.lit(max(max_position, 0))).alias(EVENT_TIME)
        return by_bucket.agg(F.collect_list("window").alias("open")).select(
            "part", "open.closes", "open.series", event_time
        )


def _compute_endpoint_rates(series_df: DataFrame, grid: TimeGrid) -> DataFrame:
    return (
        request_totals(
            series_df, [(HANDLED, seconds) for seconds in RATE_RANGES_SECONDS], grid
        )
        .groupBy("range_seconds", "step", "grpc_method")
        .agg(
            F.sum("rate").alias("requests_per_second"),
            F.sum(F.when(is_error(), F.col("rate")).otherwise(0.0)).alias(
                "errors_per_second"
            ),
        )
    )


def _merge_open_windows(state: dict, update: dict) -> dict:
    open_indices = [
        index
        for index, closing_time in enumerate(state["closes"])
        if closing_time > update["watermark"]
    ]
    return {
        name: [state[name][index] for index in open_indices] + update[name]
        for name in ("closes", "series")
    }
