"""Classifier training and hyperparameter search for 28 x 28 greyscale images of handwritten digits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow_udfs import value_udf
from modelyard.functions.png import decode
from modelyard.functions.strings import key_matches, path_segment
from modelyard.operators.scoring import LinearModel
from modelyard.operators.search import (
    TrainingSet,
    Trial,
    sample_log_uniform,
    successive_halving,
    compute_validation_losses,
)
from modelyard.operators.training import fit_classifier
from modelyard.plans.sizing import repartition_evenly

IMAGE_SIZE = 28
NUM_CLASSES = 10
# Mean and standard deviation of pixel intensity, used to normalise inputs when training digit models.
PIXEL_MEAN, PIXEL_DEVIATION = 0.1307, 0.3081
LEARNING_RATE_RANGE = (0.0001, 1.0)
WEIGHT_DECAY_RANGE = (0.00001, 0.01)


def normalise(pixels: np.ndarray) -> np.ndarray:
    return (pixels / 255 - PIXEL_MEAN) / PIXEL_DEVIATION


def _extract_features(content: bytes) -> np.ndarray | None:
    pixels = decode(content)
    return (
        None
        if pixels is None or pixels.shape != (IMAGE_SIZE, IMAGE_SIZE, 1)
        else normalise(pixels.ravel()).astype(np.float32)
    )


def read_examples(objects_df: DataFrame) -> DataFrame:
    """Read the valid images at ``digits/SET/SUBSET/LABEL/N.png`` as (object_key, subset, label, features)."""
    key = F.col("object_key")
    images_df = objects_df.filter(
        key_matches("digits/", r"[^/]+/(?:train|val)/[0-9]/[^/]+\.png")
    )
    features = value_udf(_extract_features, "array<float>")("content").alias("features")
    examples_df = repartition_evenly(images_df.select(key, "content")).select(
        key,
        path_segment(key, 3).alias("subset"),
        path_segment(key, 4).cast("int").alias("label"),
        features,
    )
    return examples_df.filter(F.col("features").isNotNull())


def train(examples_df: DataFrame) -> LinearModel:
    return fit_classifier(
        examples_df, IMAGE_SIZE * IMAGE_SIZE, NUM_CLASSES, penalty=0.02, iterations=20
    )


def search(
    train_df: DataFrame, validation_df: DataFrame, num_trials: int = 16, seed: int = 0
) -> list[Trial]:
    """Try random learning rates and weight decays; return all validation results, or ``[]`` if either input is empty."""
    if train_df.isEmpty() or validation_df.isEmpty():
        return []
    rng = np.random.default_rng(seed)
    param_grid = zip(
        *(
            sample_log_uniform(*bounds, num_trials, rng)
            for bounds in (LEARNING_RATE_RANGE, WEIGHT_DECAY_RANGE)
        )
    )
    candidates = [
        Trial(
            trial_id,
            *params,
            LinearModel.untrained(IMAGE_SIZE * IMAGE_SIZE, NUM_CLASSES),
        )
        for trial_id, params in enumerate(param_grid)
    ]
    training_set = TrainingSet(train_df, IMAGE_SIZE * IMAGE_SIZE)
    return successive_halving(
        training_set,
        candidates,
        lambda active_trials: compute_validation_losses(validation_df, active_trials),
        rungs=(1, 2, 4),
    )
