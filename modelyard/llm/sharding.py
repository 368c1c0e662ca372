"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Appending a shard moves
an equal fraction of each existing shard's rows into it; rows never move between existing shards.

The hash also determines which future shard a row moves to next, and each shard is sorted so that the rows that move
first come last. Appending shards therefore reads and writes only those tails; all other rows keep their file and slot.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from modelyard.functions.arrow_udfs import batch_udf
from modelyard.llm.columns import unique_column_name
from modelyard.plans.sizing import broadcast_if_small
from modelyard.sources.exports import write_versioned_export
from modelyard.sources.storage import HadoopDirectory

# Multiplier of the linear congruential generator used in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class _ShardLayout:
    """Export metadata. ``taker`` names the next-shard column; ``earlier`` lists the exports that hold older shards."""

    shards: int
    key: str
    taker: str
    schema: dict
    earlier: list[str]

    @classmethod
    def of(cls, spark: SparkSession, export_dir: str) -> _ShardLayout:
        return cls(
            **json.loads(HadoopDirectory(spark, export_dir).read_text(_LAYOUT_FILE))
        )

    def scan(self, spark: SparkSession, export_dir: str) -> DataFrame:
        """Read a single export's own files, excluding rows that have moved to an appended shard."""
        df = spark.read.schema(StructType.fromJson(self.schema)).parquet(
            f"{export_dir}/rows"
        )
        return df.filter(F.col(self.taker) >= self.shards)

    def scans(self, spark: SparkSession, export_dir: str) -> list[DataFrame]:
        parent = export_dir.rstrip("/").rpartition("/")[0]
        return [
            self.scan(spark, path)
            for path in (*(f"{parent}/{name}" for name in self.earlier), export_dir)
        ]


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. The key seeds the sequence of shard counts at which it is reassigned."""
    return _current_and_next_shards(keys, num_shards)[0]


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace the column ``name`` with each row's zero-based shard, without a shuffle.

    Integer keys are used directly, so the result matches other implementations of the algorithm. Other keys are
    hashed with ``xxhash64`` first, and null keys are treated as 0. No rows are dropped, and duplicates share a shard.
    """
    return df.withColumn(name, _shard_assignment(df, num_shards, key).shard)


def get_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when ``num_shards`` grows to ``new_num_shards``, with their new ``shard``."""
    return assign_shards(df, new_num_shards, key=key).filter(
        F.col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, key: str = "doc_id"
) -> str:
    """Atomically write ``df`` as a new export under ``path`` and return the export directory.

    The export contains Parquet files in ``rows/shard=N``, sorted by next shard descending and then by key, and an
    ``index`` of (shard, export, file, first_slot, rows). A shard consists of the first ``rows`` rows of each of its
    files. ``export`` names the sibling export that stores the file, or is null for this one. The data is shuffled
    once, range-partitioned on the sort order, so a shard or a hot key is spread across many tasks.

    All rows are written unchanged, including null, empty, long or duplicate values. Null keys go to shard 0, and
    rows with equal keys are adjacent in unspecified order. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input produces an export with no data files, which reads back as an empty table.
    """
    next_shard_col = unique_column_name(df, "next_shard")
    sharded_df = _with_shard_assignment(
        df.drop("slot"), num_shards, key, next_shard_col
    )
    return _write_export(
        sharded_df,
        path,
        _ShardLayout(
            num_shards, key, next_shard_col, sharded_df.schema.jsonValue(), []
        ),
    )


def append_shards(spark: SparkSession, export_dir: str, num_shards: int) -> str:
    """Grow the export in ``export_dir`` to ``num_shards`` as a new sibling export, and return the new directory.

    Only the rows that move are shuffled and written, and the scan skips row groups that contain none. The new export
    references the older files, which must be retained and remain readable as before. Rows, shards and slots match
    ``write_shards`` with the same shard count, including for edge-case rows and empty input. An export that already
    has ``num_shards`` shards is returned unchanged; one with more raises ``ValueError``.
    """
    layout, (path, _, export_name) = _ShardLayout.of(
        spark, export_dir
    ), export_dir.rstrip("/").rpartition("/")
    if num_shards < layout.shards:
        raise ValueError(
            f"{export_dir} has {layout.shards} shards, and shards can only be appended"
        )
    if num_shards == layout.shards:
        return export_dir
    tail_dfs = [
        df.filter(F.col(layout.taker) < num_shards)
        for df in layout.scans(spark, export_dir)
    ]
    moved_counts = reduce(
        DataFrame.union,
        (
            df.groupBy("shard", _source_file_name(df).alias("file")).count()
            for df in tail_dfs
        ),
    )
    retained_index = (
        spark.read.parquet(f"{export_dir}/index")
        .join(moved_counts, ["shard", "file"], "left")
        .fillna({"export": export_name, "count": 0})
        .withColumn("rows", F.col("rows") - F.col("count"))
        .filter(F.col("rows") > 0)
        .drop("count")
    )
    moved_df = _with_shard_assignment(
        reduce(DataFrame.union, tail_dfs), num_shards, layout.key, layout.taker
    )
    return _write_export(
        moved_df,
        path,
        replace(layout, shards=num_shards, earlier=[*layout.earlier, export_name]),
        retained_index,
    )


def read_shards(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an original or appended export, with each row's ``shard`` and contiguous, zero-based ``slot`` in it."""
    layout = _ShardLayout.of(spark, export_dir)
    index = spark.read.parquet(f"{export_dir}/index")
    scans = layout.scans(spark, export_dir)
    file_col = unique_column_name(scans[0], "file")
    offset_col = unique_column_name(scans[0], "first_slot")
    indexed_dfs = (
        df.withColumns(
            {
                file_col: _source_file_name(df),
                "slot": df.metadataColumn("_metadata").row_index,
            }
        )
        for df in scans
    )
    offsets_df = index.select(
        "shard", F.col("file").alias(file_col), F.col("first_slot").alias(offset_col)
    )
    joined_df = reduce(DataFrame.union, indexed_dfs).join(
        broadcast_if_small(offsets_df), ["shard", file_col]
    )
    return joined_df.withColumn("slot", F.col(offset_col) + F.col("slot")).drop(
        file_col, offset_col, layout.taker
    )


def _current_and_next_shards(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's current shard (its last jump below ``num_shards``) and next shard (the following jump)."""
    current_shards = np.zeros(len(keys), np.int32)
    next_shards = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        target = (
            (current_shards[active] + 1.0)
            * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        next_shards[active], in_range = target, target < num_shards
        active, state = active[in_range], state[in_range]
        current_shards[active] = target[in_range]
    return current_shards, next_shards


def _shard_assignment(df: DataFrame, num_shards: int, key: str) -> Column:
    """Return a struct of each row's current ``shard`` and the shard it moves to once that exists (``taker``)."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def compute_shards(keys: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _current_and_next_shards(keys.to_numpy(), num_shards), ["shard", "taker"]
        )

    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    int_key = F.when(F.col(key).isNull(), 0).otherwise(
        F.col(key).cast("bigint") if is_integer else F.xxhash64(key)
    )
    return batch_udf(compute_shards, "shard int, taker bigint")(int_key)


def _with_shard_assignment(
    df: DataFrame, num_shards: int, key: str, next_shard_col: str
) -> DataFrame:
    assigned_df = df.withColumn(next_shard_col, _shard_assignment(df, num_shards, key))
    return assigned_df.withColumns(
        {
            "shard": F.col(next_shard_col).shard,
            next_shard_col: F.col(next_shard_col).taker,
        }
    )


def _write_export(
    sharded_df: DataFrame,
    path: str,
    layout: _ShardLayout,
    retained_index: DataFrame | None = None,
) -> str:
    spark = sharded_df.sparkSession
    sort_cols = ("shard", F.desc(layout.taker), layout.key)
    sorted_df = sharded_df.repartitionByRange(
        *sort_cols, F.spark_partition_id()
    ).sortWithinPartitions(*sort_cols)

    def write(export_dir: str) -> None:
        sorted_df.write.partitionBy("shard").parquet(f"{export_dir}/rows")
        HadoopDirectory(spark, export_dir).publish_text(
            _LAYOUT_FILE, json.dumps(asdict(layout))
        )
        index = _build_file_index(layout.scan(spark, export_dir), layout)
        (
            index if retained_index is None else index.unionByName(retained_index)
        ).write.parquet(f"{export_dir}/index")

    return write_versioned_export(spark, path, write)


def _source_file_name(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata").file_name


def _build_file_index(df: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Compute each file's starting slot within its shard, reading only the sort columns of the written files."""
    sort_key = F.struct(-F.col(layout.taker), layout.key)
    file_stats = df.groupBy("shard", _source_file_name(df).alias("file")).agg(
        F.count("*").alias("rows"),
        F.min(sort_key).alias("least"),
        F.max(sort_key).alias("greatest"),
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("least", "greatest", "file")
    )
    current_export = F.lit(None).cast("string").alias("export")
    return file_stats.select(
        "shard",
        current_export,
        "file",
        (cumulative_rows - F.col("rows")).alias("first_slot"),
        "rows",
    )
