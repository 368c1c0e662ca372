"""Running best value over ordered rows, where each row specifies whether smaller or larger is better."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import floor_divide

FAN_OUT = 256


def with_previous_best(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    position: str,
    value: str,
    smaller_is_better: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the group's best value before each row, or null for the first row.

    The first row sets the initial best. A later row replaces it if its value is better according
    to that row's ``smaller_is_better``. ``position`` must number each group's rows consecutively
    from 0. ``rows`` is read several times.

    Each row clamps the running best from above or below, and clamps compose into another clamp,
    so this can run as a parallel prefix scan. Blocks of ``FAN_OUT`` rows are reduced in parallel and
    the results scanned recursively, so no aggregation collects more than ``FAN_OUT`` entries.
    """
    is_first = F.col(position) == 0
    minimise = F.col(smaller_is_better)
    low = F.when(minimise & ~is_first, -math.inf).otherwise(F.col(value))
    high = F.when(~minimise & ~is_first, math.inf).otherwise(F.col(value))
    clamps = rows.select(
        *keys, F.col(position).alias("index"), _clamp(low, high).alias("clamp")
    )
    max_index = clamps.agg(F.max("index")).first()[0] or 0
    prefixes = _prefix_scan_clamps(clamps, keys, max_index)
    previous_best = F.when(F.col("index") > 0, F.col("before.low"))
    return rows.join(
        prefixes.select(
            *keys, F.col("index").alias(position), previous_best.alias(name)
        ),
        [*keys, position],
    )


def _clamp(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high")).cast(
        "struct<low: double, high: double>"
    )


def _compose_clamps(earlier: Column, later: Column) -> Column:
    return _clamp(
        *[
            F.least(F.greatest(bound, later.low), later.high)
            for bound in (earlier.low, earlier.high)
        ]
    )


def _prefix_scan_clamps(
    clamps: DataFrame, keys: Sequence[str], max_index: int
) -> DataFrame:
    """Run an exclusive prefix scan over (keys, index, clamp) rows, returning the composed clamp as ``before``."""
    sorted_clamps = F.sort_array(F.collect_list(F.struct("index", "clamp"))).clamp
    identity_clamp = _clamp(F.lit(-math.inf), F.lit(math.inf))
    block_scan = F.aggregate(
        sorted_clamps,
        F.array(identity_clamp),
        lambda acc, clamp: F.array_append(
            acc, _compose_clamps(F.element_at(acc, -1), clamp)
        ),
    )
    blocks = clamps.groupBy(
        *keys, floor_divide(F.col("index"), FAN_OUT).alias("run")
    ).agg(block_scan.alias("folded"))

    prefix = F.col("within")
    if max_index >= FAN_OUT:
        block_clamps = blocks.select(
            *keys,
            F.col("run").alias("index"),
            F.element_at("folded", -1).alias("clamp"),
        )
        block_prefixes = _prefix_scan_clamps(
            block_clamps, keys, max_index // FAN_OUT
        ).withColumnRenamed("index", "run")
        blocks = blocks.join(block_prefixes, [*keys, "run"])
        prefix = _compose_clamps(F.col("before"), prefix)
    exploded_df = blocks.select(
        "*",
        F.posexplode(F.slice("folded", 1, F.size("folded") - 1)).alias(
            "offset", "within"
        ),
    )
    return exploded_df.select(
        *keys,
        (F.col("run") * FAN_OUT + F.col("offset")).alias("index"),
        prefix.alias("before"),
    )
