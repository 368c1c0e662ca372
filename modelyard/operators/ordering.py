"""Row numbers and running aggregates for arbitrarily large groups.

A window partitioned by key processes each group in a single task. These operators instead split
each group into blocks of consecutive rows and process the blocks in parallel. A window over one
summary row per block then computes the aggregate carried over from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage

SEQUENCE_COLUMN = "_sequence"
BLOCK_BITS = 16
_BLOCK_KEYS = ["_block", "_group"]
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_PARTITION_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by how to reduce values and how to combine two partial results."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def running_sum(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative sum, 0 for an empty frame. ``inclusive`` controls whether the current row is included."""
    return RunningAggregate(value, F.sum, _null_safe_add, inclusive)


def running_count(*, inclusive: bool = True) -> RunningAggregate:
    return running_sum(F.lit(1), inclusive=inclusive)


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, inclusive)


def _with_block_keys(
    rows: DataFrame, keys: Sequence[str], sequence_col: str, block_bits: int
) -> DataFrame:
    # Wrap the keys in a struct to make joins on them null-safe.
    group_key = F.struct(*keys) if keys else F.lit(0)
    return rows.withColumns(
        {"_block": F.shiftright(sequence_col, block_bits), "_group": group_key}
    )


def _with_sequence_id(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    sorted_df = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.withColumn(SEQUENCE_COLUMN, F.monotonically_increasing_id())


def with_sequence(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``SEQUENCE_COLUMN``, an integer increasing with ``order_by`` per group, using one range-partitioned sort.

    The result is staged because range boundaries are sampled, and all consumers must see the same values.
    """
    return stage(_with_sequence_id(rows, keys, order_by))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str = SEQUENCE_COLUMN,
    tiebreakers: Sequence[str] = (),
    *,
    backwards: bool = False,
    keep_blocks: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed per group in the order of the integer ``sequence_col``.

    The sequence must be fairly dense, like a version or commit number, with few duplicates per group;
    ``tiebreakers`` orders those. For any other ordering, call ``with_sequence`` first.
    ``keep_blocks`` lets the next call avoid a shuffle; that call must use the same keys and sequence
    column. ``rows`` is read twice, so stage it if it is expensive to compute.
    """
    direction = F.desc if backwards else F.asc
    blocks = (
        rows
        if "_block" in rows.columns
        else _with_block_keys(rows, keys, sequence_col, BLOCK_BITS)
    )

    group_window = Window.partitionBy("_group").orderBy(direction("_block"))
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    block_prefixes = (
        blocks.groupBy(*_BLOCK_KEYS)
        .agg(*[agg.reduce(agg.value).alias(name) for name, agg in aggregates.items()])
        .select(
            *_BLOCK_KEYS,
            F.row_number().over(group_window).alias("_block_no"),
            *[
                agg.reduce(F.col(name)).over(preceding_blocks).alias(f"_before_{name}")
                for name, agg in aggregates.items()
            ],
        )
        .filter(F.col("_block_no") > 1)
        .drop("_block_no")
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        *map(direction, [sequence_col, *tiebreakers])
    )
    columns = {}
    for name, agg in aggregates.items():
        frame = block_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        columns[name] = agg.combine(
            F.col(f"_before_{name}"), agg.reduce(agg.value).over(frame)
        )
    temp_columns = [
        name
        for name in block_prefixes.columns
        if not (keep_blocks and name in _BLOCK_KEYS)
    ]
    return (
        blocks.join(block_prefixes, _BLOCK_KEYS, "left")
        .withColumns(columns)
        .drop(*temp_columns)
    )


def with_positions(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group in ``order_by`` order, and the group's row count as ``size`` if given."""
    if not keys:
        single_group_df = rows.withColumn("_all", F.lit(True))
        return with_positions(
            single_group_df, ["_all"], order_by, position=position, size=size
        ).drop("_all")
    blocks = _with_block_keys(
        with_sequence(rows, keys, order_by), keys, SEQUENCE_COLUMN, _PARTITION_BITS
    )
    # A group has at most one block per sorted partition.
    group_window = Window.partitionBy("_group")
    offsets = (
        blocks.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("_rows"), F.max(SEQUENCE_COLUMN).alias("_last"))
        .select(
            *_BLOCK_KEYS,
            (
                F.sum("_rows").over(group_window.orderBy("_block")) - 1 - F.col("_last")
            ).alias("_shift"),
            *([F.sum("_rows").over(group_window).alias(size)] if size else []),
        )
    )
    joined_df = blocks.join(broadcast_if_small(offsets), _BLOCK_KEYS)
    return joined_df.withColumn(
        position, F.col(SEQUENCE_COLUMN) + F.col("_shift")
    ).drop(*_BLOCK_KEYS, "_shift", SEQUENCE_COLUMN)


def rank_marked_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    is_marked: Column,
) -> DataFrame:
    """Rank the marked rows among all rows of their group, returning one row per ``block`` of consecutive rows.

    ``ranks`` lists the 1-based ranks of the block's marked rows, and ``marked_before`` counts marked rows in preceding
    blocks. Rows are aggregated into blocks right after the sort, so individual rows are never staged or reshuffled.
    """
    sequence = F.col(SEQUENCE_COLUMN)
    blocks = (
        _with_sequence_id(rows, keys, order_by)
        .groupBy(*keys, F.shiftright(sequence, BLOCK_BITS).alias("block"))
        .agg(
            F.count("*").alias("_rows"),
            F.max(sequence).alias("_last"),
            F.sort_array(F.collect_list(F.when(is_marked, sequence))).alias("_marked"),
        )
    )
    marked_before = running_sum(F.size("_marked"), inclusive=False)
    cumulative_df = with_running_aggregates(
        stage(blocks),
        keys,
        "block",
        _last_rank=running_sum(F.col("_rows")),
        marked_before=marked_before,
    )
    ranks = F.transform(
        "_marked",
        lambda sequence_id: sequence_id - F.col("_last") + F.col("_last_rank"),
    )
    return cumulative_df.select(*keys, "block", "marked_before", ranks.alias("ranks"))


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return each group's first row by ``order_by``, which must have no ties. Pre-aggregates before the shuffle."""
    sort_key = F.struct(*order_by)
    return rows.groupBy(*keys).agg(
        *[
            F.min_by(name, sort_key).alias(name)
            for name in rows.columns
            if name not in keys
        ]
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    event_time: str,
    value: str,
) -> DataFrame:
    """Add to each probe row the ``value`` of its group's latest event at or before ``probe_time``, or null.

    Ties on event time resolve to the greatest value. Both sides are unioned into one timeline, so a
    probe row never matches more than one event.
    """
    event = F.struct(F.col(event_time).alias("time"), F.col(value).alias("value"))
    timeline = probes.withColumn("_time", F.col(probe_time)).unionByName(
        events.filter(F.col(event_time).isNotNull()).select(
            *keys, F.col(event_time).alias("_time"), event.alias("_event")
        ),
        allowMissingColumns=True,
    )
    # Salt the sort with a row hash so probes with the same key and timestamp can be split across partitions.
    sorted_df = with_sequence(
        timeline,
        keys,
        ["_time", F.col("_event").isNull(), F.xxhash64(*timeline.columns)],
    )
    matched_df = with_running_aggregates(
        sorted_df, keys, _latest=running_max(F.col("_event"))
    )
    return matched_df.filter(F.col("_event").isNull()).select(
        *probes.columns, F.col("_latest.value").alias(value)
    )
