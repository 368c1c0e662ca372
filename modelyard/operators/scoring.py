"""Models and batch inference on DataFrame columns.

A model is any picklable callable that maps a batch of inputs (a numpy array, one input per row) to a
matrix of logits. It is broadcast, so each worker loads it once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrow_udfs import batch_udf, from_matrix, to_matrix
from modelyard.plans.sizing import collect_bounded
from modelyard.sources.versioned import VersionedTable

Model = Callable[[np.ndarray], np.ndarray]

MAX_FEATURES = 2_000_000
MAX_MODEL_BYTES = 2 << 30


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model computing logits as ``bias + features @ weights``, with weights of shape (features, classes)."""

    bias: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum sums every row in the same order, so scores don't depend on batching.
        return self.bias + np.einsum("nf,fc->nc", features, self.weights)

    @property
    def matrix(self) -> np.ndarray:
        """The parameter matrix, with the bias in the first row followed by the weights."""
        return np.vstack([self.bias, self.weights])

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> LinearModel:
        return cls(matrix[0], matrix[1:])

    @classmethod
    def untrained(cls, num_features: int, num_outputs: int) -> LinearModel:
        return cls(np.zeros(num_outputs), np.zeros((num_features, num_outputs)))

    @classmethod
    def from_table(cls, weights_df: DataFrame, name: str) -> LinearModel:
        """Load a model from rows of (model, feature_no, weights), where feature -1 is the bias."""
        model_df = weights_df.filter(F.col("model") == name).select(
            "feature_no", "weights"
        )
        table = collect_bounded(model_df, MAX_FEATURES, f"model {name!r}")
        if not table.num_rows:
            raise LookupError(f"no weights for model {name!r}")
        feature_indices = table["feature_no"].to_numpy()
        weights = to_matrix(table["weights"].combine_chunks())
        matrix = np.zeros((feature_indices.max() + 2, weights.shape[1]))
        matrix[feature_indices + 1] = weights
        return cls.from_matrix(matrix)

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Convert the model to a DataFrame in the format ``from_table`` expects."""
        table = pa.table(
            {
                "feature_no": np.arange(-1, len(self.weights)),
                "weights": from_matrix(self.matrix),
            }
        )
        return (
            spark.createDataFrame(table)
            .select(F.lit(name).alias("model"), "*")
            .coalesce(1)
        )

    def save(self, table: VersionedTable, name: str) -> int:
        """Save the model as the next version of ``table`` and return the version number."""
        return table.overwrite(self.to_table(table.spark, name))

    @classmethod
    def load(
        cls, table: VersionedTable, name: str, version: int | None = None
    ) -> LinearModel:
        return cls.from_table(table.read(version), name)


class _CloudpickleWrapper:
    """Unpickles to the wrapped object. Broadcasts use plain pickle, which can't serialise closures or classes by value."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return cloudpickle.loads, (self.payload,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model to the executors after checking its serialised size."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large to broadcast; let it load its weights from a file"
        )
    return SparkSession.active().sparkContext.broadcast(_CloudpickleWrapper(payload))


def predict_logits(model: Model, inputs: Column) -> Column:
    """Compute the model's logits for a column of equal-length arrays. Null inputs produce null."""
    model_broadcast = broadcast_model(model)

    def score_batch(batch: pa.Array) -> pa.Array | list:
        if batch.null_count == len(batch):
            return [None] * len(batch)
        return from_matrix(
            model_broadcast.value(to_matrix(batch)),
            batch.is_valid().to_numpy(zero_copy_only=False),
        )

    return batch_udf(score_batch, "array<double>")(inputs)
