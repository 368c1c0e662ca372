"""Arrow batch helpers for Python tasks. Batches are processed in chunks so memory scales with the chunk size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def segment_sums(lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integer ``values``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def chunk_slices(row_sizes: np.ndarray, chunk_size: int) -> list[slice]:
    """Split rows into consecutive slices, each totalling less than ``chunk_size`` excluding its last row."""
    boundaries = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // chunk_size, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(row_sizes)])
    ]


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], sql_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func`` on whole strings or lists, about ``chunk_size`` bytes or elements at a time."""
    return_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(return_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            values = (
                values.cast(pa.string())
                if pa.types.is_large_string(values.type)
                else values
            )
            for chunk in chunk_slices(get_lengths(values), chunk_size):
                yield func(values[chunk]).cast(arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
