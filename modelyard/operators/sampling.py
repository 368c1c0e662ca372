"""Deterministic random values, sampling, shuffling and splitting.

Each random value is a hash of the seed and the row's ID columns, so results are independent of
row order and partitioning, and stable across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordering import with_positions


def random_bits(seed: int | str, id_cols: Sequence[str]) -> Column:
    """Return 64 pseudorandom bits per distinct value of ``id_cols``."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    return F.xxhash64(F.lit(str(seed)), *id_cols, *[F.isnull(name) for name in id_cols])


def uniform(seed: int | str, id_cols: Sequence[str]) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, id_cols), 11) / float(2**53)


def sample_exactly(
    df: DataFrame, count: int, id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Sample ``count`` rows uniformly, or all rows if there are fewer. Each task emits only its top ``count`` rows."""
    return df.orderBy(random_bits(seed, id_cols), *id_cols).limit(count)


def shuffle_groups(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``position``, a uniformly random order within each group, and ``group_size``."""
    order_by = [random_bits(seed, [*keys, *id_cols]), *id_cols]
    return with_positions(df, keys, order_by, size="group_size")


def split_exactly(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    *,
    sizes: Callable[[Column], Mapping[str, Column]],
    rest: str,
    seed: int,
) -> DataFrame:
    """Randomly split each group into subsets of exact sizes, adding ``subset`` and ``group_size``.

    ``sizes`` maps a group's size to the sizes of the named subsets. Remaining rows are assigned to ``rest``.
    """
    subset_cases, upper_bound = [], F.lit(0)
    for name, size in sizes(F.col("group_size")).items():
        upper_bound = upper_bound + size
        subset_cases.append(F.when(F.col("position") < upper_bound, name))
    shuffled_df = shuffle_groups(df, keys, id_cols, seed)
    return shuffled_df.withColumn(
        "subset", F.coalesce(*subset_cases, F.lit(rest))
    ).drop("position")
