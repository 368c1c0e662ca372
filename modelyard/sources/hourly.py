"""An append-only table written in numbered batches and read by hour, without listing the files of other hours.

    batch=N/hour=H/             rows that batch N added to hour H, as plain Parquet that any tool can read
    _merged/run=N-ID/hour=H/    hour H of all batches up to N, compacted
    _index/hour=H/NAME          an empty marker file for each such directory NAME that has rows for hour H

A directory is indexed before it is published, and readers skip index entries whose directory is missing, so failed
writes are never visible. Nothing is deleted, and compaction can run concurrently with the single batch writer.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Container, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.sources.batched import BatchTable
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_empty_df

_INDEX, _MERGED = "_index", "_merged"


class HourPartition(NamedTuple):
    """One hour of a batch or compaction run. A compacted partition sorts after all partitions it supersedes."""

    last_batch: int
    is_merged: bool
    path: str

    @classmethod
    def of(cls, dir_name: str, hour: int) -> HourPartition:
        kind, _, value = dir_name.partition("=")
        return cls(
            int(value.partition("-")[0]),
            kind == "run",
            f"{_partition_path(dir_name)}/hour={hour}",
        )


def _partition_path(dir_name: str) -> str:
    return f"{_MERGED}/{dir_name}" if dir_name.startswith("run=") else dir_name


def _list_hours(directory: HadoopDirectory) -> list[int]:
    return [
        int(name.removeprefix("hour="))
        for name in directory.names()
        if name.startswith("hour=")
    ]


class HourlyTable:
    """A table partitioned by the integer ``hour`` column of ``schema``. Batch IDs must increase with each write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = StructType.fromDDL(schema)

    def last_batch(self) -> int:
        """Return the highest batch ID, or -1 for a new table."""
        return max(BatchTable(self._spark, self._folder.path).batch_ids(), default=-1)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. If the table has no index, backfill it from the existing batches first."""
        if not self._folder.exists(_INDEX):
            self._folder.publish(_INDEX, self._index_batches)
        if not self._folder.exists(dir_name := f"batch={batch_id}"):
            self._publish(df, self._folder, dir_name)

    def parts(
        self, hours: Container[int], last_batch: float = math.inf
    ) -> dict[int, list[HourPartition]]:
        """Map each non-empty hour in ``hours`` to the fewest partitions that cover it up to ``last_batch``."""
        if not self._folder.exists(_INDEX):
            raise LookupError(
                f"{self._folder.path} has no index of hours; add a batch first"
            )
        indexed_hours = (
            hour for hour in _list_hours(self._below(_INDEX)) if hour in hours
        )
        return {
            hour: partitions
            for hour in indexed_hours
            if (partitions := self._parts_of(hour, last_batch))
        }

    def scan(self, partitions: Sequence[HourPartition]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        scans = [
            self._spark.read.load(
                paths, "parquet", self._schema, basePath=base.path
            ).select(self._schema.names)
            for base, is_merged in ((self._folder, False), (self._below(_MERGED), True))
            if (
                paths := [
                    f"{self._folder.path}/{part.path}"
                    for part in partitions
                    if part.is_merged == is_merged
                ]
            )
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self._spark, self._schema)
        )

    def compact(
        self, hours: range, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Compact the ``hours`` that span multiple partitions using ``merge_fn`` and return the compacted hours."""
        last_batch = self.last_batch()
        fragmented = {
            hour: parts
            for hour, parts in self.parts(hours, last_batch).items()
            if len(parts) > 1
        }
        if fragmented:
            merged_df = merge_fn(
                self.scan([part for parts in fragmented.values() for part in parts])
            )
            self._publish(
                merged_df, self._below(_MERGED), f"run={last_batch}-{uuid.uuid4().hex}"
            )
        return sorted(fragmented)

    def _parts_of(self, hour: int, last_batch: float) -> list[HourPartition]:
        indexed = [
            HourPartition.of(name, hour)
            for name in self._below(f"{_INDEX}/hour={hour}").names()
        ]
        partitions = []
        for part in sorted(indexed, reverse=True):
            if part.last_batch <= last_batch and self._folder.exists(part.path):
                partitions.append(part)
                if part.is_merged:
                    break
        return partitions

    def _publish(self, df: DataFrame, parent: HadoopDirectory, dir_name: str) -> None:
        def write_and_index(path: str) -> None:
            df.write.partitionBy("hour").parquet(path)
            self._enter(dir_name, path, f"{self._folder.path}/{_INDEX}")

        parent.publish(dir_name, write_and_index)

    def _index_batches(self, index_path: str) -> None:
        # This marker file ensures the index directory exists even when it has no entries.
        HadoopDirectory(self._spark, index_path).publish_text("_started", "")
        for name in self._folder.names():
            if name.startswith("batch="):
                self._enter(name, f"{self._folder.path}/{name}", index_path)

    def _enter(self, dir_name: str, data_path: str, index_path: str) -> None:
        for hour in _list_hours(HadoopDirectory(self._spark, data_path)):
            if not (
                hour_index := HadoopDirectory(self._spark, f"{index_path}/hour={hour}")
            ).exists(dir_name):
                hour_index.publish_text(dir_name, "")

    def _below(self, subdir: str) -> HadoopDirectory:
        return HadoopDirectory(self._spark, f"{self._folder.path}/{subdir}")
