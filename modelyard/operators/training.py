"""Fit linear models with Spark ML and return them in the format that the scoring jobs load."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from modelyard.operators.scoring import LinearModel

# Spark fits an infinite bias for a single-class training set; this finite value also saturates the softmax.
_SATURATED_LOGIT = 30.0


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    is_array = isinstance(examples.schema["features"].dataType, ArrayType)
    return (
        examples.withColumn("features", array_to_vector("features"))
        if is_array
        else examples
    )


def fit_classifier(
    examples: DataFrame,
    num_features: int,
    num_classes: int,
    *,
    penalty: float,
    iterations: int,
) -> LinearModel:
    """Fit a softmax regression on (features, label) rows with an optional ``weight`` column.

    Empty input yields a model that predicts uniform probabilities. ``examples`` is read more than once,
    so stage it if it is expensive to compute.
    """
    if examples.isEmpty():
        return LinearModel.untrained(num_features, num_classes)
    # The metadata keeps every class in the model, even those missing from the examples.
    label = (
        F.col("label")
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        )
    )
    weight = "weight" if "weight" in examples.columns else F.lit(1.0).alias("weight")
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=penalty, maxIter=iterations
    )
    model = estimator.fit(
        _with_feature_vectors(examples).select("features", label, weight)
    )
    bias = np.nan_to_num(model.interceptVector.toArray(), posinf=_SATURATED_LOGIT)
    return LinearModel(bias, model.coefficientMatrix.toArray().T)


def fit_regression(examples: DataFrame, num_features: int) -> LinearModel:
    """Fit a least-squares regression on (features, target) rows, accumulating the normal equations in one pass."""
    if examples.isEmpty():
        return LinearModel.untrained(num_features, 1)
    # Light regularisation keeps the equations solvable when a feature is constant or duplicated.
    model = LinearRegression(labelCol="target", solver="normal", regParam=1e-6).fit(
        _with_feature_vectors(examples)
    )
    return LinearModel(
        np.array([model.intercept]), model.coefficients.toArray()[:, None]
    )
