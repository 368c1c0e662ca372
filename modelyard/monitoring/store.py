"""Tables for time series and chart points, both partitioned by hours since the Unix epoch."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.arithmetic import floor_divide
from modelyard.monitoring.grid import EVERY_MINUTE, LOOKBACK_SECONDS, TimeGrid
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule
from modelyard.monitoring.series import (
    HOUR,
    SERIES_SCHEMA,
    merge_series,
    to_samples,
    to_series,
)
from modelyard.sources.hourly import HourlyTable
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_empty_df

_MANIFEST = "_hours.json"


class SeriesTable:
    """Time series stored in an ``HourlyTable`` and sorted by metric, so queries can prune by hour and metric.

    Loads are append-only, so their cost is independent of table size. A series may therefore have several
    rows per hour, which are merged on read until ``compact`` rewrites them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: tuple[RelabelRule, ...] = DEFAULT_RULES,
    ):
        self._table = HourlyTable(spark, path, SERIES_SCHEMA)
        self._rules = rules

    def load(self, samples: DataFrame, batch_id: int | None = None) -> None:
        """Append raw samples under ``batch_id`` (default: the next ID). Duplicate samples don't affect results."""
        batch_id = self._table.last_batch() + 1 if batch_id is None else batch_id
        self._table.add(_partition_and_sort(to_series(samples, self._rules)), batch_id)

    def compact(self, grid: TimeGrid = EVERY_MINUTE) -> list[int]:
        """Compact the grid's hourly partitions to one row per series and return the hours that were rewritten.

        Streaming writes one row per series and batch, repeating all labels each time. Compaction doesn't change
        query results, and late samples can still be appended afterwards.
        """
        return self._table.compact(
            grid.hours(), lambda parts_df: _partition_and_sort(merge_series(parts_df))
        )

    def read(
        self, grid: TimeGrid = EVERY_MINUTE, lookback_seconds: int = LOOKBACK_SECONDS
    ) -> DataFrame:
        """Read the series rows needed to evaluate ``grid``. All chart queries accept these instead of raw samples."""
        return self._table.scan(
            [*chain(*self._table.parts(grid.hours(lookback_seconds)).values())]
        )

    def samples(self) -> DataFrame:
        """Return one row per stored sample: job, instance, metric, label_text, ts and value."""
        hourly_parts = self._table.parts(EVERY_MINUTE.hours()).values()
        compacted_df = self._table.scan(
            [parts[0] for parts in hourly_parts if len(parts) == 1]
        )
        uncompacted_df = self._table.scan(
            [part for parts in hourly_parts if len(parts) > 1 for part in parts]
        )
        return to_samples(compacted_df.unionByName(merge_series(uncompacted_df))).drop(
            "labels"
        )


def _partition_and_sort(series: DataFrame) -> DataFrame:
    # Range partitioning limits the hours each task writes, while still splitting a large hour or metric across tasks.
    sort_keys = "hour", "metric", "job", F.xxhash64("instance", F.map_entries("labels"))
    return series.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


class PointTable:
    """Chart points stored under ``refresh=N/hour=H``, partitioned by the hour of their ``step``.

    A refresh writes only the partitions in its time range, plus a manifest mapping each hour to its current refresh.
    Data and manifest are committed atomically, and nothing is deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)

    def read(self, grid: TimeGrid = EVERY_MINUTE) -> DataFrame:
        """Read the current points in the grid's time range, scanning only the matching hourly partitions."""
        if not (manifest := self._manifest()):
            raise LookupError(f"{self._folder.path} holds no points")
        refresh_by_hour = {
            hour: refresh
            for hour, refresh in manifest["hours"].items()
            if int(hour) in grid.hours()
        }
        return self._scan(refresh_by_hour, manifest["schema"]).filter(
            grid.covers(F.col("step"))
        )

    def refresh(self, points: DataFrame, grid: TimeGrid) -> None:
        """Overwrite the grid's time range with ``points``, preserving stored points outside it."""
        previous_manifest = self._manifest()
        schema = points.schema.jsonValue()
        hours = grid.hours()
        refresh_id = previous_manifest.get("number", -1) + 1
        stored_hours = previous_manifest.get("hours", {})
        unchanged_hours = {
            hour: refresh
            for hour, refresh in stored_hours.items()
            if int(hour) not in hours
        }
        boundary_hours = {
            hour: refresh
            for hour, refresh in stored_hours.items()
            if int(hour) in (*hours[:1], *hours[-1:])
        }
        in_range = grid.covers(F.col("step"))
        output_df = points.filter(in_range).unionByName(
            self._scan(boundary_hours, schema).filter(~in_range)
        )

        def write_refresh(path: str) -> None:
            hourly_df = output_df.withColumn(
                "hour", floor_divide(F.unix_micros("step"), HOUR)
            ).hint("rebalance", "hour")
            hourly_df.write.partitionBy("hour").parquet(path)
            staging_dir = HadoopDirectory(self._spark, path)
            written_hours = {
                name.removeprefix("hour="): refresh_id
                for name in staging_dir.names()
                if name.startswith("hour=")
            }
            manifest = {
                "number": refresh_id,
                "schema": schema,
                "hours": unchanged_hours | written_hours,
            }
            staging_dir.publish_text(_MANIFEST, json.dumps(manifest))

        self._folder.publish(f"refresh={refresh_id}", write_refresh)

    def _manifest(self) -> dict:
        refresh_ids = [
            int(name.removeprefix("refresh="))
            for name in self._folder.names()
            if name.startswith("refresh=")
        ]
        return (
            json.loads(
                self._folder.read_text(f"refresh={max(refresh_ids)}/{_MANIFEST}")
            )
            if refresh_ids
            else {}
        )

    def _scan(self, refresh_by_hour: Mapping[str, int], schema_json: dict) -> DataFrame:
        paths = [
            f"{self._folder.path}/refresh={refresh}/hour={hour}"
            for hour, refresh in refresh_by_hour.items()
        ]
        schema = StructType.fromJson(schema_json)
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
