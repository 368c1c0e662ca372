"""Input tables, each stored under the data directory as ``NAME.parquet`` (a single file or a directory)."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.plans.sizing import repartition_if_small
from modelyard.sources.schemas import TABLE_SCHEMAS

BATCH_BYTES = 16 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, wide: bool = False
) -> DataFrame:
    """Read an input table. ``wide`` repartitions a small table across all cores, for expensive per-row work."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df) if wide else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = BATCH_BYTES,
    *,
    wide: bool = False,
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive.

    Each micro-batch reads the oldest unprocessed files up to ``batch_bytes``, and at least one. None means no limit.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts a single file if the path is a glob pattern, hence the braces.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        repartition_if_small(stream, like=read_table(spark, data_dir, name))
        if wide
        else stream
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
