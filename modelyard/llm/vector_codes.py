"""Product quantisation: each subvector is encoded as one byte, the index of its nearest codebook centroid.

All arithmetic is exact integer arithmetic, so codebooks and codes are identical on any machine and under any
partitioning. Training does not shuffle vectors: each task emits only partial sums per centroid.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrow_udfs import batch_udf, from_matrix
from modelyard.llm.columns import unique_column_name
from modelyard.llm.limbs import DISTANCE_OVERFLOW, squared_distances
from modelyard.llm.vectors import (
    iter_matrix_blocks,
    matrix_udf,
    to_padded_matrix,
    filter_valid_vectors,
)
from modelyard.operators.scoring import broadcast_model
from modelyard.sources.exports import write_parquet
from modelyard.sources.tables import create_literal_df

MAX_CODEBOOK_SIZE = 256
# Maximum vector dimension for which the broadcast codebooks fit in 32 MiB.
MAX_WIDTH = 1 << 14
_HALF_BITS = 32


@dataclass(frozen=True, eq=False)
class Codebooks:
    """``entries[part, index]`` is a subvector centroid, with each component x quantised to floor(``scale`` * x)."""

    entries: np.ndarray
    scale: float

    @classmethod
    def learn(
        cls,
        embeddings: DataFrame,
        *,
        parts: int = 4,
        entries: int = MAX_CODEBOOK_SIZE,
        rounds: int = 4,
        scale: float = 1024,
    ) -> Codebooks:
        """Train on (vec_id, embedding) rows with ``rounds`` iterations of Lloyd's algorithm, one full scan each.

        Centroids are initialised from the ``entries`` vectors with the smallest ids, or from all vectors if there
        are fewer. Null ids sort last, and ties are broken by vector. Each iteration moves a centroid to the floored
        mean of its assigned subvectors; centroids of empty clusters are unchanged. Duplicate rows are all counted.

        Vectors that are null or have a null or non-finite component are ignored. The rest are zero-padded to the
        maximum length, rounded up to a multiple of ``parts``. More than ``MAX_WIDTH`` components raise an error.
        """
        if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
            raise ValueError(
                f"there must be at least one part, and 1 to {MAX_CODEBOOK_SIZE} entries"
            )
        valid_df = filter_valid_vectors(embeddings.select("vec_id", "embedding"))
        max_length = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
        if max_length > MAX_WIDTH:
            raise ValueError(
                f"a vector has {max_length} components, more than {MAX_WIDTH}"
            )
        part_width = math.ceil(max_length / parts)
        seeds = (
            valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(entries)
            .toArrow()["embedding"]
        )
        initial_centroids = _quantise_vectors(
            to_padded_matrix(seeds, np.float64, parts * part_width), scale
        )
        codebooks = cls(
            initial_centroids.reshape(len(initial_centroids), parts, part_width)
            .transpose(1, 0, 2)
            .copy(),
            scale,
        )
        for _ in range(rounds if len(initial_centroids) else 0):
            codebooks = codebooks._refined(valid_df.select("embedding"))
        return codebooks

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Codebooks:
        """Load codebooks from a folder written by ``save``."""
        row = spark.read.parquet(folder).first()
        return cls(np.array(row.entries, np.int64).reshape(row.shape), row.scale)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the codebooks as the next export under ``path``, and return its folder."""
        row = float(self.scale), list(self.entries.shape), self.entries.ravel()
        return write_parquet(
            create_literal_df(
                spark, [row], "scale double, shape array<int>, entries array<bigint>"
            ),
            path,
        )

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Hash the comma-joined decimal components. Codes are only valid for the codebooks that produced them."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def _nearest(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (subvectors, nearest centroid indices, squared distances) per part. Ties go to the lowest index."""
        for subvectors, codebook in zip(
            np.hsplit(_quantise_vectors(vectors, self.scale), len(self.entries)),
            self.entries,
        ):
            distances = squared_distances(subvectors, codebook)
            centroid_ids = distances.argmin(axis=1)
            min_distances = distances[np.arange(len(subvectors)), centroid_ids]
            if (min_distances == DISTANCE_OVERFLOW).any():
                raise OverflowError(
                    "a squared distance to the nearest entry overflows a long; use a smaller scale"
                )
            yield subvectors, centroid_ids, min_distances

    def _encode(self, vectors: np.ndarray) -> pa.Array:
        _, centroid_ids, distances = zip(*self._nearest(vectors))
        errors = np.cumsum(distances, axis=0)
        if (errors < 0).any():
            raise OverflowError(
                "a vector's error overflows a long; use a smaller scale"
            )
        packed = pa.py_buffer(np.column_stack(centroid_ids).astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(centroid_ids)), len(vectors), [None, packed]
        )
        return pa.StructArray.from_arrays(
            [codes.cast(pa.binary()), errors[-1]], ["code", "error"]
        )

    def _decode(self, codes: pa.Array) -> pa.Array:
        parts = len(self.entries)
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        # Add half a quantisation step to correct the bias from flooring.
        vectors = (
            self.entries[np.arange(parts), centroid_ids].reshape(-1, self.width) + 0.5
        ) / self.scale
        return from_matrix(vectors, codes.is_valid().to_numpy(zero_copy_only=False))

    def _partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's count and sum for each component of each non-empty cluster.

        The high and low 32-bit halves are summed separately to avoid overflow.
        """
        counts, high, low = np.zeros((3, *self.entries.shape), np.int64)
        for vectors in iter_matrix_blocks(
            (batch["embedding"] for batch in batches), self.width
        ):
            for part, (subvectors, centroid_ids, _) in enumerate(
                self._nearest(vectors)
            ):
                order = centroid_ids.argsort()
                non_empty, starts, sizes = np.unique(
                    centroid_ids[order], return_index=True, return_counts=True
                )
                counts[part, non_empty] += sizes[:, None]
                for sums, halves in zip(
                    (high, low), np.divmod(subvectors[order], 2**_HALF_BITS)
                ):
                    sums[part, non_empty] += np.add.reduceat(halves, starts)
        non_empty = counts > 0
        yield pa.record_batch(
            {
                "place": np.flatnonzero(non_empty),
                "pieces": counts[non_empty],
                "high": high[non_empty],
                "low": low[non_empty],
            }
        )

    def _refined(self, vectors: DataFrame) -> Codebooks:
        codebooks_broadcast = broadcast_model(self)
        partial_sums = vectors.mapInArrow(
            lambda batches: codebooks_broadcast.value._partial_sums(batches),
            "place bigint, pieces bigint, high bigint, low bigint",
        )
        total = F.sum(
            F.col("high").cast("decimal(20,0)") * 2**_HALF_BITS + F.col("low")
        )
        count = F.sum("pieces")
        floored_mean = F.call_function("div", total - F.pmod(total, count), count)
        means = partial_sums.groupBy("place").agg(floored_mean.alias("mean")).toArrow()
        entries = self.entries.copy()
        entries.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
        return replace(self, entries=entries)


def compress_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one byte per subvector of ``embedding``, and ``error``, the squared distance to its centroids.

    Ties go to the lowest centroid index. Rows whose vector is null or has a null or non-finite component are
    dropped. All other rows are encoded independently and kept, including duplicates and rows with nulls in other
    columns. Empty input gives empty output. Vectors shorter than the codebook width, including empty ones, are
    zero-padded. A longer vector fails the job, as does a component or error that overflows a long. Existing
    columns with either name are overwritten.
    """
    temp_col = unique_column_name(embeddings, "coded")
    encode_udf = matrix_udf(
        codebooks._encode, codebooks.width, "code binary, error bigint"
    )
    fields = {name: F.col(temp_col)[name] for name in ("code", "error")}
    return (
        filter_valid_vectors(embeddings)
        .withColumn(temp_col, encode_udf("embedding"))
        .withColumns(fields)
        .drop(temp_col)
    )


def reconstruct_vector(codebooks: Codebooks, code: Column | str = "code") -> Column:
    """Decode a code into an approximate vector in the original units. Null codes decode to null."""
    codebooks_broadcast = broadcast_model(codebooks)
    return batch_udf(
        lambda codes: codebooks_broadcast.value._decode(codes), "array<double>"
    )(code)


def _quantise_vectors(vectors: np.ndarray, scale: float) -> np.ndarray:
    floored = np.floor(vectors * scale)
    if np.abs(floored).max(initial=0) >= 2.0**63:
        raise OverflowError("a scaled component overflows a long; use a smaller scale")
    return floored.astype(np.int64)
