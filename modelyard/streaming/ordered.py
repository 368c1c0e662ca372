"""Streaming jobs that must process rows in order, regardless of the order in which files arrive.

A file source orders files by modification time, which says little about row order in a large backlog. The stream
therefore reads only the order column of new files, and the job processes their rows in bounded-size slices of that
column. A file that spans only a few slices is read in place. Rows from the other files are sorted and rewritten
once, so the work stays linear however much the files overlap.
"""

from __future__ import annotations

import json
import math
from abc import abstractmethod
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, suppress
from dataclasses import asdict, dataclass
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from modelyard.plans.sizing import collect_bounded
from modelyard.sources.batched import BatchTable
from modelyard.sources.files import MAX_SCANNED_FILES, scan_files
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import BATCH_BYTES
from modelyard.streaming.microbatch import StreamJob
from modelyard.streaming.state import StateOperator, StatefulQuery

# Sentinel that sorts before all other positions but is still a valid timestamp.
MIN_POSITION = -(2**55)
# Even a perfectly ordered file may fill one slice and overlap both adjacent slices.
_MAX_READS = 3


@dataclass(frozen=True)
class Slice:
    """A contiguous range of rows, with the job's maximum position before (``reached``) and after (``reach``) it.

    A position is a value of the order column as an integer, in microseconds for timestamps.
    """

    number: int
    rows: DataFrame
    reached: int = MIN_POSITION
    reach: int = MIN_POSITION


@dataclass(frozen=True)
class _SliceBoundaries:
    """The slice boundaries of one micro-batch: its first slice number and each slice's inclusive upper bound."""

    first: int
    reached: int
    ends: list[int]

    def span(self, file: dict) -> range:
        """Return the indices of the slices that overlap the file's position range."""
        return range(
            bisect_left(self.ends, file["least"]),
            bisect_left(self.ends, file["greatest"]) + 1,
        )


class Slicer:
    """Splits each micro-batch of files into slices of about ``slice_bytes``. Rows with a null position are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        order_col: str,
        slice_bytes: int,
    ):
        self._spark = spark
        self._schema = schema
        self._order = order_col
        self._slice_bytes = slice_bytes
        self._is_time = isinstance(schema[order_col].dataType, TimestampType)
        self._cuts = HadoopDirectory(spark, f"{folder}/cuts")
        self._waiting = BatchTable(spark, f"{folder}/waiting")

    def positions(self, source_df: DataFrame) -> DataFrame:
        """Project each row of a file scan or file stream to (file, size, position)."""
        position = (
            F.unix_micros(self._order)
            if self._is_time
            else F.col(self._order).cast("bigint")
        )
        positions_df = source_df.select(
            "_metadata.file_path", "_metadata.file_size", position
        )
        return positions_df.toDF("file", "size", "position").dropna()

    def cut(self, positions_df: DataFrame, batch_id: int) -> Iterator[Slice]:
        """Yield one or more slices for a micro-batch of ``positions``. A replayed batch yields the same slices."""
        files = _collect_file_ranges(positions_df)
        boundaries = self._recorded_cuts(positions_df, files, batch_id)
        if files_to_sort := [
            file for file in files if len(boundaries.span(file)) > _MAX_READS
        ]:
            repartitioned_df = self._scan(files_to_sort).repartitionByRange(
                len(files_to_sort) + 2 * len(boundaries.ends), *self._sort_key()
            )
            self._waiting.write(
                repartitioned_df.sortWithinPartitions(self._order), batch_id
            )
            in_place_files = [
                file for file in files if len(boundaries.span(file)) <= _MAX_READS
            ]
            files = in_place_files + _collect_file_ranges(
                self.positions(self._waiting.read_batch(batch_id))
            )

        files_by_slice = [[] for _ in boundaries.ends]
        for file in files:
            for index in boundaries.span(file):
                files_by_slice[index].append(file)
        for index, (start, end) in enumerate(
            zip([MIN_POSITION, *boundaries.ends], boundaries.ends)
        ):
            slice_df = self._scan(files_by_slice[index]).filter(
                F.col(self._order) <= self._literal(end)
            )
            slice_df = (
                slice_df.filter(F.col(self._order) > self._literal(start))
                if index
                else slice_df
            )
            yield Slice(
                boundaries.first + index,
                slice_df,
                max(boundaries.reached, start),
                max(boundaries.reached, end),
            )

    def _recorded_cuts(
        self, positions_df: DataFrame, files: list[dict], batch_id: int
    ) -> _SliceBoundaries:
        """Load the batch's slice boundaries, computing them on first use.

        They come from approximate quantiles, so they are persisted before any slice is processed.
        """
        if not self._cuts.exists(f"{batch_id}.json"):
            num_slices = min(
                math.ceil(sum(file["size"] for file in files) / self._slice_bytes),
                len(files),
            )
            upper_bounds = {
                max((file["greatest"] for file in files), default=MIN_POSITION)
            }
            if num_slices > 1:
                quantiles = [index / num_slices for index in range(1, num_slices)]
                upper_bounds.update(
                    positions_df.agg(
                        F.percentile_approx("position", quantiles, 20 * num_slices)
                    ).first()[0]
                )
            previous = (
                self._load(batch_id - 1)
                if batch_id
                else _SliceBoundaries(0, MIN_POSITION, [])
            )
            boundaries = _SliceBoundaries(
                previous.first + len(previous.ends),
                max([previous.reached, *previous.ends]),
                sorted(upper_bounds),
            )
            self._cuts.publish_text(f"{batch_id}.json", json.dumps(asdict(boundaries)))
        return self._load(batch_id)

    def _load(self, batch_id: int) -> _SliceBoundaries:
        return _SliceBoundaries(**json.loads(self._cuts.read_text(f"{batch_id}.json")))

    def _scan(self, files: list[dict]) -> DataFrame:
        return scan_files(self._spark, [file["file"] for file in files], self._schema)

    def _sort_key(self) -> tuple[str, Column]:
        """Return the range partitioning key, salted with the partition ID so that a skewed position can be split."""
        return self._order, F.spark_partition_id()

    def _literal(self, position: int) -> Column:
        return F.timestamp_micros(F.lit(position)) if self._is_time else F.lit(position)


def _collect_file_ranges(positions_df: DataFrame) -> list[dict]:
    bounds = F.min("position").alias("least"), F.max("position").alias("greatest")
    return collect_bounded(
        positions_df.groupBy("file", "size").agg(*bounds),
        MAX_SCANNED_FILES,
        "the backlog",
    ).to_pylist()


class OrderedJob(StreamJob):
    """Processes a stream of Parquet files slice by slice, in ascending ``order``, keeping equal values together.

    Anything carried between slices is stored in ``state``, so the job only writes to its tables.
    """

    order: str

    def __init__(
        self, spark: SparkSession, folder: str, slice_bytes: int = BATCH_BYTES
    ):
        super().__init__(spark, folder)
        self._slice_bytes = slice_bytes
        self._states: list[StatefulQuery] = []

    @abstractmethod
    def process(self, data_slice: Slice) -> None:
        """Update the tables with one slice. After a failure, it is called again with the same slice."""

    def state(self, name: str, operator: StateOperator) -> StatefulQuery:
        self._states.append(
            StatefulQuery(self.spark, f"{self.folder}/state/{name}", operator)
        )
        return self._states[-1]

    def close(self) -> None:
        """Stop the stateful queries."""
        for stateful_query in self._states:
            stateful_query.stop()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        query = super().start(stream_df, trigger_interval)

        def close_on_termination() -> None:
            with closing(self), suppress(StreamingQueryException):
                query.awaitTermination()

        Thread(target=close_on_termination, daemon=True).start()
        return query

    def catch_up(self, stream_df: DataFrame) -> None:
        with closing(self):
            super().start(stream_df).awaitTermination()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        slicer = Slicer(
            self.spark, self.folder, stream_df.schema, self.order, self._slice_bytes
        )
        completion_markers = HadoopDirectory(self.spark, f"{self.folder}/finished")

        def process_slices(positions_df: DataFrame, batch_id: int) -> None:
            for data_slice in slicer.cut(positions_df, batch_id):
                if not completion_markers.exists(str(data_slice.number)):
                    self.process(data_slice)
                    completion_markers.publish_text(str(data_slice.number), "")

        return slicer.positions(stream_df).writeStream.foreachBatch(process_slices)
