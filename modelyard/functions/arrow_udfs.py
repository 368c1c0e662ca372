"""Helpers for building vectorised Arrow UDFs where Spark has no built-in expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def batch_udf(
    func: Callable[..., pa.Array | list], sql_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays and returns an Arrow array or a list."""
    return_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        return (
            result.cast(arrow_type)
            if isinstance(result, pa.Array)
            else pa.array(result, arrow_type)
        )

    # Mark as nondeterministic, or Spark inlines the call into every filter on its result and decodes or scores twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sliced_udf(
    func: Callable[..., pa.Array], sql_type: str, rows_per_call: int
) -> Callable[..., Column]:
    """Like ``batch_udf``, but stream the results slice by slice. Use when outputs are much larger than inputs."""
    return_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_call):
                yield func(*batch.slice(start, rows_per_call).flatten()).cast(
                    arrow_type
                )

    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def value_udf(func: Callable[..., object], sql_type: str) -> Callable[..., Column]:
    """Create a UDF from a scalar function, for expensive per-row work such as decoding a file."""
    return batch_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        sql_type,
    )


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert the non-null lists in a batch to matrix rows. The lists must all have the same length."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array) - list_array.null_count, -1)
    )


def from_matrix(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to a list array. With ``valid_mask``, rows fill the true positions and the rest are null."""
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.r_[0, np.cumsum(valid_mask)] * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
