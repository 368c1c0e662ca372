"""A trainable two-stage object detector, lightweight enough to train on the CPUs of a Spark cluster.

Stage one generates region proposals for an image. Stage two, the trainable part, classifies each region as an
object class or background from its colour and shape. Non-maximum suppression (NMS) removes duplicate detections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax, let
from modelyard.functions.arrow_udfs import to_list_array, sliced_udf, to_matrix
from modelyard.functions.box_grid import (
    find_overlapping_pairs,
    nms_keep_mask,
    non_max_suppression,
)
from modelyard.functions.boxes import CORNER_FIELDS, iou
from modelyard.operators.scoring import LinearModel, Model, broadcast_model
from modelyard.operators.search import (
    TrainingSet,
    Trial,
    sample_log_uniform,
    successive_halving,
)
from modelyard.plans.sizing import repartition_evenly
from modelyard.plans.staging import stage
from modelyard.vision.annotations import CLASS_NAMES, with_targets
from modelyard.vision.detections import pack_prediction
from modelyard.vision.inference import apply_image_model
from modelyard.vision.precision import (
    MATCH_IOU_THRESHOLD,
    average_precision,
    best_target,
    match_boxes,
)
from modelyard.vision.regions import NUM_FEATURES, propose_regions_batch

BACKGROUND_LABEL = len(CLASS_NAMES)
LEARNING_RATE_RANGE = (0.001, 1.0)
WEIGHT_DECAY_RANGE = (0.0001, 0.1)
FINE_TUNING_LR_DIVISOR = 4
# A detection is a duplicate if its IoU with a higher-scoring one exceeds this threshold.
DUPLICATE_IOU_THRESHOLD = 0.7
EVAL_BATCH_SIZE = 512
# Up to this many regions per image, pairwise comparison is cheaper than a grid index.
SMALL_REGION_COUNT = 32
_MATCHED_BOX_TYPE = (
    "struct<box_no: int, x1: float, y1: float, x2: float, y2: float, label: int, score: float, "
    "best_target: int, best_iou: double>"
)


@dataclass(frozen=True)
class RegionDetector:
    """Wraps a trained region classifier as an ``ImageModel`` for ``inference.detect_objects``."""

    model: Model

    def __call__(self, pictures: Sequence[np.ndarray]) -> list:
        return [self.predict(*proposal) for proposal in propose_regions_batch(pictures)]

    def predict(self, boxes: np.ndarray, features: np.ndarray) -> list[list[float]]:
        """Return the raw prediction for one image's regions: flattened boxes, labels and scores, by descending score."""
        return self.predict_each(
            RegionProposals(boxes, features, np.array([len(boxes)]))
        )[0].as_py()

    def find(
        self, proposals: RegionProposals
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the region indices, labels and scores of the detections, sorted by image and descending score."""
        logits = self.model(proposals.features)
        labels = logits.argmax(axis=1)
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        indices = np.lexsort((-scores, proposals.pictures))
        indices = proposals.without_repeats(
            indices[labels[indices] != BACKGROUND_LABEL]
        )
        return indices, labels[indices], scores[indices]

    def predict_each(self, proposals: RegionProposals) -> pa.Array:
        """Return the raw prediction for each image in a batch, using a single model call."""
        indices, labels, scores = self.find(proposals)
        values = np.concatenate([proposals.boxes[indices].ravel(), labels, scores])
        box_list_ids = 3 * proposals.pictures[indices]
        list_ids = np.concatenate(
            [box_list_ids.repeat(4), box_list_ids + 1, box_list_ids + 2]
        )
        inner_lists = to_list_array(
            values[list_ids.argsort(kind="stable")],
            np.bincount(list_ids, minlength=3 * proposals.count),
        )
        return to_list_array(inner_lists, np.full(proposals.count, 3))


class RegionProposals:
    """The concatenated region proposals of ``count`` images, reusable across detectors."""

    def __init__(self, boxes: np.ndarray, features: np.ndarray, lengths: np.ndarray):
        self.boxes = boxes
        self.features = features
        self.count = len(lengths)
        self.pictures = np.arange(self.count).repeat(lengths)
        sparse_regions = np.flatnonzero(lengths[self.pictures] <= SMALL_REGION_COUNT)
        dense_images = np.flatnonzero(lengths > SMALL_REGION_COUNT)
        self._repeats = sparse_regions[
            find_overlapping_pairs(
                boxes[sparse_regions],
                self.pictures[sparse_regions],
                DUPLICATE_IOU_THRESHOLD,
            )
        ]
        self._kept = {}
        # If an image has no duplicate regions, no subset of its regions does, so it can skip NMS later.
        regions_per_image = [
            tuple(range(*span))
            for span in self.pictures.searchsorted(dense_images[:, None] + (0, 1))
        ]
        self._crowded = dense_images[
            [
                len(self._unsuppressed(regions)) < len(regions)
                for regions in regions_per_image
            ]
        ]

    def without_repeats(self, indices: np.ndarray) -> np.ndarray:
        """Return the region indices that survive NMS. The input must be sorted by image and descending score."""
        ranks = np.full(len(self.boxes), -1)
        ranks[indices] = np.arange(len(indices))
        pairs = ranks[self._repeats]
        keep_mask = nms_keep_mask(len(indices), pairs[:, np.minimum(*pairs) >= 0])
        for start, stop in (
            self.pictures[indices]
            .searchsorted(self._crowded[:, None] + (0, 1))
            .tolist()
        ):
            image_mask = keep_mask[start:stop]
            image_mask[:] = False
            image_mask[self._unsuppressed(tuple(indices[start:stop].tolist()))] = True
        return indices[keep_mask]

    def _unsuppressed(self, regions: tuple[int, ...]) -> list[int]:
        if regions not in self._kept:
            self._kept[regions] = non_max_suppression(
                self.boxes[list(regions)].tolist(), DUPLICATE_IOU_THRESHOLD
            )
        return self._kept[regions]


def create_untrained_model() -> LinearModel:
    return LinearModel.untrained(NUM_FEATURES, BACKGROUND_LABEL + 1)


def _propose_region_rows(pictures: Sequence[np.ndarray]) -> list[list[tuple]]:
    proposals = propose_regions_batch(pictures)
    return [
        [(*box, row) for box, row in zip(boxes.tolist(), features)]
        for boxes, features in proposals
    ]


def extract_regions(content: Column) -> Column:
    """Return an image's region proposals as an array of (x1, y1, x2, y2, features), or null if it is unreadable."""
    region_type = "struct<x1: int, y1: int, x2: int, y2: int, features: array<float>>"
    return apply_image_model(_propose_region_rows, content, f"array<{region_type}>")


def with_regions(photos: DataFrame) -> DataFrame:
    """Replace ``image`` with ``regions`` and ``annotations`` with ``targets``; ``problem`` says why either is null."""
    regions_df = photos.withColumn("regions", extract_regions(F.col("image"))).drop(
        "image"
    )
    problem = F.when(F.col("regions").isNull(), "the picture is unreadable").otherwise(
        F.col("problem")
    )
    return (
        with_targets(regions_df, F.col("annotations"))
        .withColumn("problem", problem)
        .drop("annotations")
    )


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the rows from ``with_regions`` that have a readable image and valid annotations."""
    return images.filter(F.col("problem").isNull())


def build_training_set(images: DataFrame) -> TrainingSet:
    """Build one example per region of the valid images, labelled with its matching target's class or as background."""

    def assign_label(ious: Column) -> Column:
        return F.when(
            F.array_max(ious) >= MATCH_IOU_THRESHOLD,
            F.get("targets.label", argmax(ious)),
        ).otherwise(BACKGROUND_LABEL)

    regions_df = filter_valid_images(images).select(
        "targets", F.explode("regions").alias("region")
    )
    ious = F.transform("targets", lambda target: iou(F.col("region"), target))
    return TrainingSet(
        regions_df.select("region.features", let(ious, assign_label).alias("label")),
        NUM_FEATURES,
        pack=True,
    )


class ValidationSet:
    """Images for evaluating detectors. Region proposals and their best targets are computed once for all models."""

    def __init__(self, photos: DataFrame):
        images = filter_valid_images(with_regions(repartition_evenly(photos)))
        best_targets = F.transform("regions", lambda region: best_target(region)).alias(
            "best_targets"
        )
        self._images = stage(
            images.select(
                F.col("key").alias("image_key"), "regions", "targets", best_targets
            )
        )

    def judged(self, models: Mapping[int, Model]) -> DataFrame:
        """Return one row per ``model`` ID and ``image_key`` with ``targets``, the raw ``prediction`` and its ``boxes``.

        Each box also includes the fields of its ``best_target``.
        """
        broadcast_detectors = broadcast_model(
            {model_id: RegionDetector(model) for model_id, model in models.items()}
        )

        def predict_all(pictures: pa.ListArray, best_targets: pa.ListArray) -> pa.Array:
            regions = pictures.flatten()
            flat_best_targets = best_targets.flatten()
            detectors = broadcast_detectors.value
            boxes = np.column_stack([regions.field(name) for name in CORNER_FIELDS])
            proposals = RegionProposals(
                boxes,
                to_matrix(regions.field("features")),
                pictures.value_lengths().to_numpy(),
            )
            detections = pa.concat_arrays(
                [
                    _detect_and_match_boxes(detector, proposals, flat_best_targets)
                    for detector in detectors.values()
                ]
            )
            model_ids = np.repeat(list(detectors), len(pictures))
            by_model = pa.StructArray.from_arrays(
                [model_ids, detections], ["model", "boxes"]
            )
            by_image = by_model.take(
                np.arange(len(by_model)).reshape(len(detectors), -1).T.ravel()
            )
            return to_list_array(by_image, np.full(len(pictures), len(detectors)))

        predict_udf = sliced_udf(
            predict_all,
            f"array<struct<model: int, boxes: array<{_MATCHED_BOX_TYPE}>>>",
            EVAL_BATCH_SIZE,
        )
        predictions_df = self._images.select(
            "image_key", "targets", predict_udf("regions", "best_targets").alias("all")
        )
        per_model_df = predictions_df.select("image_key", "targets", F.inline("all"))
        return per_model_df.select(
            "image_key",
            "targets",
            "model",
            pack_prediction(F.col("boxes")).alias("prediction"),
            "boxes",
        )

    def mean_precisions(self, models: Mapping[int, Model]) -> dict[int, float]:
        """Return each model's mean average precision (mAP), or an empty dict if the images have no targets."""
        class_ap_df = average_precision(match_boxes(self.judged(models)))
        return dict(class_ap_df.select("model", "mean_ap").distinct().take(len(models)))

    def losses(self, trials: Sequence[Trial]) -> dict[int, float]:
        """Return each trial's validation loss, defined as 1 - mAP."""
        mean_aps = self.mean_precisions({trial.number: trial.model for trial in trials})
        return {trial.number: 1 - mean_aps.get(trial.number, 0.0) for trial in trials}


def _detect_and_match_boxes(
    detector: RegionDetector, proposals: RegionProposals, best_targets: pa.StructArray
) -> pa.Array:
    """Return each image's detections as a list of ``_MATCHED_BOX_TYPE``, given the best target of every region."""
    indices, labels, scores = detector.find(proposals)
    image_indices = proposals.pictures[indices]
    corners = proposals.boxes[indices].T.astype(np.float32)
    box_numbers = np.arange(len(indices)) - image_indices.searchsorted(image_indices)
    matched_targets = best_targets.take(indices)
    field_names = [
        "box_no",
        *CORNER_FIELDS,
        "label",
        "score",
        *(field.name for field in matched_targets.type),
    ]
    boxes = pa.StructArray.from_arrays(
        [box_numbers, *corners, labels, scores, *matched_targets.flatten()], field_names
    )
    return to_list_array(boxes, np.bincount(image_indices, minlength=proposals.count))


class DetectorSearch:
    """Hyperparameter search that trains multiple detectors together and evaluates them on a validation set."""

    def __init__(self, validation_photos: DataFrame, seed: int = 0):
        self._validation = ValidationSet(validation_photos)
        self._seed = seed

    def search(self, photos: DataFrame, num_trials: int = 32) -> list[Trial]:
        """Train from scratch with random learning rates and weight decays, and return all validation results."""
        rng = np.random.default_rng(self._seed)
        param_grid = zip(
            *(
                sample_log_uniform(*bounds, num_trials, rng)
                for bounds in (LEARNING_RATE_RANGE, WEIGHT_DECAY_RANGE)
            )
        )
        candidates = [
            Trial(trial_id, *params, create_untrained_model())
            for trial_id, params in enumerate(param_grid)
        ]
        return self._train(photos, candidates, rungs=(2, 6))

    def fine_tune(self, photos: DataFrame, trial: Trial, epochs: int = 2) -> Trial:
        """Continue training a trial on new images at a lower learning rate."""
        reduced_lr_trial = replace(
            trial, learning_rate=trial.learning_rate / FINE_TUNING_LR_DIVISOR
        )
        return self._train(photos, [reduced_lr_trial], rungs=(trial.passes + epochs,))[
            0
        ]

    def _train(
        self, photos: DataFrame, trials: Sequence[Trial], rungs: Sequence[int]
    ) -> list[Trial]:
        return successive_halving(
            build_training_set(with_regions(repartition_evenly(photos))),
            trials,
            self._validation.losses,
            rungs,
        )
