"""Streaming output table, stored as plain Parquet with one ``batch=N`` partition per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.sources.storage import HadoopDirectory

_BATCH_COLUMN = "batch"


class BatchTable:
    """A table in which each batch stores only its inserted or updated rows. Writes are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)

    def batch_ids(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in self._folder.names()
            if name.startswith(f"{_BATCH_COLUMN}=")
        )

    def holds(self, batch_id: int) -> bool:
        return self._folder.exists(f"{_BATCH_COLUMN}={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.holds(batch_id):
            self._folder.publish(f"{_BATCH_COLUMN}={batch_id}", df.write.parquet)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.spark.read.parquet(self._folder.path).drop(_BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(
            f"{self._folder.path}/{_BATCH_COLUMN}={batch_id}"
        )

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest batch that contains it. The ``keys`` columns must be non-null."""
        df = self.spark.read.parquet(self._folder.path)
        if len(self.batch_ids()) > 1:
            latest_batches = df.groupBy(*keys).agg(
                F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN)
            )
            df = join_lookup(df, latest_batches, [*keys, _BATCH_COLUMN], "left_semi")
        return df.drop(_BATCH_COLUMN)
