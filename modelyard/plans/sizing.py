"""Size-aware helpers for scan parallelism, broadcast joins and bounded collects to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from modelyard.plans.staging import stage_with_total

MAX_BROADCAST_BYTES = 64 << 20
TASK_ROWS, TASK_BYTES = 10_000, 32 << 20
# Maximum number of 64-bit words in a Bloom filter. At one row per word, it is always small enough to broadcast.
_FILTER_WORDS = 1 << 21


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan or staged result across all cores, unless it already has enough partitions.

    Useful before decoding or parsing, where a few compressed megabytes can take seconds to process. One
    partition per core is enough only with as many files, since a Parquet row group falls into a single split.
    A stream has no partitions yet, so ``like``, a batch scan of the same files, is inspected instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    reference_df = df if like is None else like
    num_partitions = reference_df.rdd.getNumPartitions()
    has_enough_partitions = num_partitions >= 2 * cores or (
        num_partitions >= cores and len(reference_df.inputFiles()) >= cores
    )
    return df if has_enough_partitions else df.repartition(cores)


def repartition_evenly(
    rows: DataFrame,
    *keys: str,
    task_rows: int = TASK_ROWS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Repartition evenly across all cores, with at most about ``task_rows`` rows and ``task_bytes`` bytes per task.

    Intended for expensive work on a subset of a table. Objects sharing a prefix are stored together, so they occupy
    few partitions however many the scan has, and ``repartition_if_small`` can't detect that skew. ``rows`` is read one
    extra time to measure it. With ``keys``, which should be unique, a later join on them can avoid reshuffling the rows.
    """
    num_rows, size_bytes = rows.agg(
        F.count("*"), F.sum(_estimate_bytes(F.struct(*rows.columns), rows.schema))
    ).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = max(1, num_rows / task_rows, (size_bytes or 0) / task_bytes)
    return rows.repartition(cores * math.ceil(min_tasks / cores), *keys)


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Stage and measure ``rows``, adding a broadcast hint only if they fit in ``max_bytes``.

    Adaptive query execution would also detect this, but only after the shuffle write for the other
    side of the join. Above the limit, the join is a regular shuffle join.
    """
    staged, size_bytes = _stage_with_size(rows)
    return F.broadcast(staged) if size_bytes <= max_bytes else staged


def join_few(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join large ``rows`` to a selective ``lookup_df``, avoiding a shuffle of the unmatched rows.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys is broadcast instead to prefilter
    ``rows`` during the scan. The false positive rate is about 1% at ten million keys and rises beyond that.
    """
    staged, size_bytes = _stage_with_size(lookup_df)
    if size_bytes <= max_bytes:
        return rows.join(F.broadcast(staged), list(keys))
    return rows.join(*_build_bloom_filter(staged, keys), "left_semi").join(
        staged, list(keys)
    )


def without_few(
    rows: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Anti join large ``rows`` against ``exclude_df``, avoiding a shuffle of most of the rows.

    If ``exclude_df`` is too large to broadcast, ``rows`` is read twice, and only rows that pass a Bloom filter
    (as in ``join_few``) are shuffled for the exact anti join. Rows with a null key are kept.
    """
    staged, size_bytes = _stage_with_size(exclude_df.select(*keys))
    if size_bytes <= max_bytes:
        return rows.join(F.broadcast(staged), list(keys), "left_anti")
    # Cast to the key types of ``rows``, since equal numbers of different types hash differently.
    cast_keys = staged.select(
        *[
            F.col(key).try_cast(rows.select(key).schema[0].dataType).alias(key)
            for key in keys
        ]
    )
    bloom_filter = _build_bloom_filter(cast_keys, keys)
    candidates = rows.join(*bloom_filter, "left_semi")
    return candidates.join(staged, list(keys), "left_anti").unionByName(
        rows.join(*bloom_filter, "left_anti")
    )


def _build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the keys, with a broadcast hint, and the join condition for a possible match."""
    word_index = F.pmod(F.xxhash64(*keys), F.lit(_FILTER_WORDS))
    bit_positions = [
        F.shiftright(F.xxhash64(*keys), shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return F.broadcast(bloom), (word_index == bloom["_word"]) & (
        bloom["_bits"].bitwiseAND(mask) == mask
    )


def _stage_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    return stage_with_total(
        rows, F.sum(_estimate_bytes(F.struct(*rows.columns), rows.schema))
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_bytes(F.to_json(value), StringType())
    return (
        slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, (StringType, BinaryType))
        else slot_bytes
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return table
