"""Helpers for validating, deduplicating and batching embeddings for the vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import all_finite
from modelyard.llm.batches import get_lengths
from modelyard.operators.scoring import broadcast_model

_BLOCK_ROWS = 512


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and has no null or non-finite components."""
    return embeddings.filter(all_finite(F.col("embedding")))


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate (vec_id, embedding) rows into (id, vector), keeping the maximum valid vector per id.

    Vectors with a null or non-finite component are treated as null. Rows with a null id are dropped.
    """
    valid_vector = F.when(all_finite(F.col("embedding")), F.col("embedding"))
    vectors_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"), valid_vector.alias("vector")
    )
    return (
        vectors_df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, width: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with at least ``width`` columns, zero-padding shorter rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def iter_matrix_blocks(batches: Iterable[pa.Array], width: int) -> Iterator[np.ndarray]:
    """Yield list arrays as float64 matrices with exactly ``width`` columns, in blocks that fit in the CPU cache."""
    for vectors in batches:
        if (max_length := get_lengths(vectors).max(initial=0)) > width:
            raise ValueError(
                f"a vector has {max_length} components, but the model was fitted on {width}"
            )
        for start in range(0, len(vectors), _BLOCK_ROWS):
            yield to_padded_matrix(
                vectors[start : start + _BLOCK_ROWS], np.float64, width
            )


def matrix_udf(
    func: Callable[[np.ndarray], pa.Array], width: int, return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to each block from ``iter_matrix_blocks``.

    ``func`` is broadcast along with any model it references.
    """
    func_broadcast = broadcast_model(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func_broadcast.value, iter_matrix_blocks(batches, width))

    # Mark as non-deterministic so Spark doesn't duplicate the UDF call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()
