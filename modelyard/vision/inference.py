"""Batch inference over columns of encoded images."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow_udfs import batch_udf
from modelyard.functions.bitmaps import decode_rgb
from modelyard.functions.pictures import block_means
from modelyard.operators.scoring import Model, broadcast_model

# An image model maps a batch of RGB images to one result per image.
ImageModel = Callable[[Sequence[np.ndarray]], Sequence]

INFERENCE_BATCH_SIZE = 128


def apply_image_model(
    model: ImageModel,
    content: Column,
    sql_type: str,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> Column:
    """Apply the model to each image. Unreadable images yield null and are never passed to the model."""
    model_broadcast = broadcast_model(model)

    def predict_batch(batch: pa.Array) -> list:
        results = []
        for start in range(0, len(batch), batch_size):
            images = [
                decode_rgb(encoded)
                for encoded in batch.slice(start, batch_size).to_pylist()
            ]
            valid_images = [pixels for pixels in images if pixels is not None]
            predictions = iter(
                model_broadcast.value(valid_images) if valid_images else ()
            )
            results += [
                None if pixels is None else next(predictions) for pixels in images
            ]
        return results

    return batch_udf(predict_batch, sql_type)(content)


def detect_objects(images_df: DataFrame, detector: ImageModel) -> DataFrame:
    """Replace each row's ``image`` with the detector's raw ``prediction``: flattened boxes, labels and scores."""
    prediction = apply_image_model(detector, F.col("image"), "array<array<float>>")
    return images_df.withColumn("prediction", prediction).drop("image")


@dataclass(frozen=True)
class ImageClassifier:
    """Preprocesses each image with ``prepare`` and returns the logits from ``model``.

    For a network that expects the full 3 x 224 x 224 input, pass ``functions.pictures.normalised_crop`` as ``prepare``.
    """

    model: Model
    prepare: Callable[[np.ndarray], np.ndarray] = block_means

    def __call__(self, pictures: Sequence[np.ndarray]) -> np.ndarray:
        return self.model(np.stack([self.prepare(pixels) for pixels in pictures]))


@dataclass(frozen=True)
class GridCellDetector:
    """Splits an image into a grid, classifies each cell by mean colour and returns cells scoring at least ``least_score``."""

    model: Model
    cells: int = 4
    least_score: float = 0.5

    def __call__(self, pictures: Sequence[np.ndarray]) -> list:
        return [
            self._detect(pixels) if min(pixels.shape[:2]) >= self.cells else None
            for pixels in pictures
        ]

    def _detect(self, pixels: np.ndarray) -> list[list[float]]:
        ys, xs = (
            np.arange(self.cells + 1) * side // self.cells for side in pixels.shape[:2]
        )
        sums = np.add.reduceat(
            np.add.reduceat(pixels, ys[:-1], axis=0, dtype=np.int64), xs[:-1], axis=1
        )
        logits = self.model(
            (sums / np.outer(np.diff(ys), np.diff(xs))[:, :, None] / 255).reshape(-1, 3)
        )
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        cell_indices = np.flatnonzero(scores >= self.least_score)
        row, column = divmod(cell_indices, self.cells)
        boxes = np.stack([xs[column], ys[row], xs[column + 1], ys[row + 1]], axis=1)
        return [
            boxes.ravel().tolist(),
            logits[cell_indices].argmax(axis=1).tolist(),
            scores[cell_indices].tolist(),
        ]
