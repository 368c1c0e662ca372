"""PCA whitening: project embeddings to uncorrelated, unit-variance coordinates, ordered by explained variance.

The covariance matrix is never formed, since that would square the condition number and lose the low-variance
components. Instead, each task reduces its centred rows to a triangular factor by blockwise QR, and the factors are
merged in a tree reduction (TSQR). The final factor has the same singular values and right singular vectors as the
full centred matrix, and ``bidiagonal`` computes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelyard.functions.arrow_udfs import from_matrix
from modelyard.llm.bidiagonal import truncated_svd
from modelyard.llm.vectors import iter_matrix_blocks, matrix_udf, filter_valid_vectors
from modelyard.plans.sizing import collect_bounded
from modelyard.sources.exports import write_parquet
from modelyard.sources.tables import create_literal_df

# Maximum vector dimension for which the triangular factor fits in 128 MiB.
MAX_WIDTH = 4096
# Per-task limits on the number of factors merged and their total element count. The fan-in never drops below two.
FAN_IN = 64
_MAX_MERGE_VALUES = 1 << 22
_LIMB_BITS = 21
# Sums are serialised as fraction strings because no numeric type can represent them exactly.
_MODEL_SCHEMA = "vectors bigint, sums array<string>, directions array<double>, variances array<double>, total_variance double"


@dataclass(frozen=True)
class Centroid:
    """Vector count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: tuple[Fraction, ...]

    @classmethod
    def of(cls, vectors: DataFrame) -> Centroid:
        value = F.col("col")
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
            # Limb sums fit in a long for trillions of rows, and are much cheaper than decimal sums.
            low, middle, high = (
                F.shiftright(value.cast("bigint"), i * _LIMB_BITS) for i in range(3)
            )
            limbs = [
                low.bitwiseAND(2**_LIMB_BITS - 1),
                middle.bitwiseAND(2**_LIMB_BITS - 1),
                high,
            ]
        else:
            limbs = [value.cast("double")]
        # Every vector, even an empty one, produces a row for dimension 0.
        exploded = vectors.select(F.posexplode_outer("embedding")).fillna(0)
        totals = exploded.groupBy("pos").agg(
            F.count("*").alias("count"), F.array(*map(F.sum, limbs)).alias("limbs")
        )
        collected = (
            collect_bounded(totals, MAX_WIDTH, "the list of dimensions")
            .sort_by("pos")
            .to_pydict()
        )
        sums = (
            sum(Fraction(limb) * 2 ** (n * _LIMB_BITS) for n, limb in enumerate(row))
            for row in collected["limbs"]
        )
        return cls(max(collected["count"], default=0), tuple(sums))

    @cached_property
    def _mean(self) -> np.ndarray:
        """Two rows: the mean rounded to float64, and the rounding residual."""
        means = [total / self.count for total in self.sums]
        return np.array(
            [means, [mean - Fraction(float(mean)) for mean in means]], np.float64
        )

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, preserving precision even when they lie far from the origin."""
        return vectors - self._mean[0] - self._mean[1]


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """``directions`` holds the unit covariance eigenvectors as columns, by descending eigenvalue (``variances``)."""

    centre: Centroid
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, embeddings: DataFrame, num_components: int, *, fan_in: int = FAN_IN
    ) -> WhiteningModel:
        """Fit the top principal components of ``embedding``, using the population covariance (divisor n).

        The input is scanned twice, so stage it if it is expensive to compute. Duplicate rows are all counted;
        deduplicate first to keep repeated vectors from dominating the components. Vectors that are null or have a
        null or non-finite element are ignored. The rest are zero-padded to the maximum length; more than
        ``MAX_WIDTH`` dimensions raise an error. Other columns are ignored.

        Zero-variance components can't be scaled to unit variance and are dropped, so there may be fewer than
        ``num_components``, and none for empty input or a single distinct vector. Components with equal variance
        form an arbitrary orthonormal basis of their subspace.
        """
        if num_components < 1:
            raise ValueError("there must be at least one component")
        vectors = filter_valid_vectors(embeddings.select("embedding"))
        centroid = Centroid.of(vectors)
        if not centroid.count:
            return cls(centroid, np.zeros((0, 0)), np.zeros(0), 0.0)
        singular_values, directions = truncated_svd(
            _compute_r_factor(vectors, centroid, fan_in), num_components
        )
        variances = np.square(singular_values) / centroid.count
        return cls(
            centroid,
            directions,
            variances[: directions.shape[1]],
            float(variances.sum()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a model from a folder written by ``save``."""
        row = spark.read.parquet(folder).first()
        centroid = Centroid(row.vectors, tuple(map(Fraction, row.sums)))
        directions = np.reshape(row.directions, (len(row.sums), len(row.variances)))
        return cls(centroid, directions, np.array(row.variances), row.total_variance)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the model losslessly as the next export under ``path``, and return its folder."""
        sums = [str(total) for total in self.centre.sums]
        row = (
            self.centre.count,
            sums,
            self.directions.ravel(),
            self.variances,
            self.total_variance,
        )
        return write_parquet(create_literal_df(spark, [row], _MODEL_SCHEMA), path)

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each principal component."""
        return self.variances / self.total_variance

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum sums every row in the same order, so equal vectors get equal coordinates.
        return np.einsum(
            "nd,dc->nc", self.centre.subtract_from(vectors), self.directions
        ) / np.sqrt(self.variances)


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, the projection of ``embedding`` onto the principal components, in standard deviations.

    Rows whose vector is null or has a null or non-finite element are dropped. All other rows are kept, including
    duplicates and rows with nulls in other columns. Empty input gives empty output. Vectors shorter than the
    model's input width, including empty ones, are zero-padded, and a longer vector fails the job. An existing
    ``whitened`` column is overwritten.
    """
    project_udf = matrix_udf(
        lambda vectors: from_matrix(model(vectors)),
        len(model.directions),
        "array<double>",
    )
    return filter_valid_vectors(embeddings).withColumn(
        "whitened", project_udf("embedding")
    )


def identity_error(embeddings: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    On the training data this measures rounding error; on new data it measures embedding drift. Returns 0 if
    there are no valid vectors or no components.
    """
    matrix_size = len(model.variances) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((matrix_size, matrix_size))
        for vectors in iter_matrix_blocks(
            (batch["embedding"] for batch in batches), len(model.directions)
        ):
            augmented = np.column_stack([np.ones(len(vectors)), model(vectors)])
            sums += augmented.T @ augmented
        yield pa.record_batch({"place": np.flatnonzero(sums), "sum": sums[sums != 0]})

    partial_sums = filter_valid_vectors(embeddings.select("embedding")).mapInArrow(
        compute_partial_moments, "place bigint, sum double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
    if not totals.num_rows:
        return 0.0
    moments = np.bincount(
        totals["place"], totals["sum"], matrix_size * matrix_size
    ).reshape(matrix_size, matrix_size)
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(matrix_size - 1)).max(initial=0))


def _compute_r_factor(
    vectors: DataFrame, centroid: Centroid, fan_in: int
) -> np.ndarray:
    """Compute the square R factor of the QR factorisation of all centred vectors.

    Each factor is serialised as a single row, so a retried task replaces it atomically.
    """
    width = len(centroid.sums)

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = iter_matrix_blocks((batch["embedding"] for batch in batches), width)
        yield pa.record_batch(
            {
                "factor": [
                    _qr_reduce(map(centroid.subtract_from, blocks), width).tobytes()
                ]
            }
        )

    def merge_factors(factors: pa.Table) -> np.ndarray:
        sorted_factors = factors.sort_by("node")["factor"]
        return _qr_reduce(
            (
                np.frombuffer(factor.as_buffer()).reshape(-1, width)
                for factor in sorted_factors
            ),
            width,
        )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        return pa.table(
            {
                "node": siblings["parent"][:1],
                "factor": [merge_factors(siblings).tobytes()],
            }
        )

    fan_in = max(min(fan_in, _MAX_MERGE_VALUES // width**2), 2)
    num_nodes = vectors.rdd.getNumPartitions()
    nodes = vectors.mapInArrow(factorise_partition, "factor binary").withColumn(
        "node", F.spark_partition_id()
    )
    while num_nodes > fan_in:
        sibling_groups = nodes.withColumn(
            "parent", F.floor(F.col("node") / fan_in)
        ).groupBy("parent")
        nodes = sibling_groups.applyInArrow(
            lambda siblings: merge_siblings(siblings), "node bigint, factor binary"
        )
        num_nodes = math.ceil(num_nodes / fan_in)
    factor = merge_factors(nodes.toArrow())
    return np.pad(factor, [(0, width - len(factor)), (0, 0)])


def _qr_reduce(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Reduce the blocks to an R factor of at most ``width`` rows with the same Gram matrix as the stacked blocks."""
    stacked = np.zeros((0, width))
    for block in blocks:
        stacked = np.vstack([stacked, block])
        if len(stacked) >= 2 * width:
            stacked = np.linalg.qr(stacked, mode="r")
    return np.linalg.qr(stacked, mode="r")
