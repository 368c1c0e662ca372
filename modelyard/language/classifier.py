"""A class-weighted sentiment classifier on hashed bag-of-words features, trained with Spark ML.

Feature hashing avoids a pass to build a vocabulary and keeps the model size independent of the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import name_to_index
from modelyard.functions.arrow_udfs import batch_udf, from_matrix
from modelyard.language.phrases import SENTIMENTS
from modelyard.operators.scoring import LinearModel, broadcast_model
from modelyard.operators.training import fit_classifier

WORD_BUCKETS = 2**15


def with_word_features(
    examples_df: DataFrame, num_features: int = WORD_BUCKETS
) -> DataFrame:
    """Filter to examples with a known label, index the label and add binary hashed bag-of-words ``features``."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    valid_df = examples_df.filter(F.col("label").isin(*SENTIMENTS))
    tokenised_df = valid_df.select(
        "path",
        "line_no",
        "phase",
        name_to_index(F.col("label"), SENTIMENTS).alias("label"),
        words.alias("words"),
    )
    return (
        HashingTF(
            numFeatures=num_features,
            binary=True,
            inputCol="words",
            outputCol="features",
        )
        .transform(tokenised_df)
        .drop("words")
    )


def train(examples_df: DataFrame, num_features: int = WORD_BUCKETS) -> LinearModel:
    """Fit softmax regression with inverse-frequency class weights (total count / class count)."""
    class_counts = dict(examples_df.groupBy("label").count().take(len(SENTIMENTS)))
    class_weights = [
        sum(class_counts.values()) / class_counts.get(label, 1)
        for label in range(len(SENTIMENTS))
    ]
    weighted_df = examples_df.select(
        "features", "label", F.get(F.lit(class_weights), "label").alias("weight")
    )
    return fit_classifier(
        weighted_df, num_features, len(SENTIMENTS), penalty=0.05, iterations=15
    )


def with_logits(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace ``features`` with the model's ``logits``."""
    model_bc = broadcast_model(model)

    def compute_logits(feature_indices: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(feature_indices)), feature_indices.value_lengths().to_numpy()
        )
        weights_by_class = model_bc.value.weights[
            feature_indices.flatten().to_numpy()
        ].T
        sums = np.column_stack(
            [
                np.bincount(row_indices, weights, len(feature_indices))
                for weights in weights_by_class
            ]
        )
        return from_matrix(model_bc.value.bias + sums)

    logits_udf = batch_udf(compute_logits, "array<double>")
    return examples_df.withColumn(
        "logits", logits_udf(F.unwrap_udt("features")["indices"])
    ).drop("features")
