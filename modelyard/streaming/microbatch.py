"""Base classes and helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.sources.batched import BatchTable


def start_query(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_location``.

    It triggers every ``trigger_interval``, such as ``"30 seconds"``. If that is None, it processes all available
    data and stops.
    """
    triggered_writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_location).start()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder.

    It uses batch operators, which spread a skewed key over many tasks. Every table write carries a batch ID, so
    replays after a failure are idempotent: they compute the same rows and write only what is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_query(
            self._writer(stream_df), f"{self.folder}/progress", trigger_interval
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the data that has arrived since the last call, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as it arrives, because its result doesn't depend on row order."""

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
