"""Tests for evaluating a run's checkpoints on synthetic images."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.functions import box_grid
from modelyard.operators import ordering
from modelyard.operators.scoring import LinearModel
from modelyard.operators.search import TrainingSet, Trial
from modelyard.plans.staging import stage
from modelyard.sources.tables import create_literal_df
from modelyard.vision import precision
from modelyard.vision.detections import unpack_prediction
from modelyard.vision.detector import (
    BACKGROUND_LABEL,
    DUPLICATE_IOU_THRESHOLD,
    RegionProposals,
    RegionDetector,
    ValidationSet,
    create_untrained_model,
)
from tests.pictures import encode_png, make_noise_image
from tests.support import assert_rows_equal


def test_each_checkpoint_scores_images_in_batches(spark):
    def make_checkpoint(label: int):
        """Return a stub model that predicts `label`, or background if called with only a blank image's single region."""
        return lambda features: np.eye(BACKGROUND_LABEL + 1)[
            [label if len(features) > 1 else BACKGROUND_LABEL] * len(features)
        ]

    widths, labels = range(1, 161), {7: 2, 3: 0, 5: 1}
    image_rows = [
        (str(width), encode_png(np.zeros((2, width, 3), np.uint8)), "<annotation/>")
        for width in widths
    ]
    validation_set = ValidationSet(
        create_literal_df(
            spark, image_rows, "key string, image binary, annotations string"
        )
    )
    prediction_rows = validation_set.judged(
        {epoch: make_checkpoint(label) for epoch, label in labels.items()}
    ).collect()
    assert sorted(
        (int(row.image_key), row.model, *row.prediction[:2]) for row in prediction_rows
    ) == [
        (width, epoch, [0, 0, width, 2], [labels[epoch]])
        for width in widths
        for epoch in sorted(labels)
    ]


def test_non_max_suppression_is_vectorized_for_images_with_few_regions(monkeypatch):
    rng = np.random.default_rng(0)
    region_counts = np.tile(np.arange(1, 31), 5)
    boxes = rng.integers(0, 5, (region_counts.sum(), 4)) + (0, 0, 10, 10)
    ranked_indices = [
        rng.permutation(count)[1:] + stop - count
        for count, stop in zip(region_counts, region_counts.cumsum())
    ]
    expected = np.concatenate(
        [
            indices[
                box_grid.non_max_suppression(
                    boxes[indices].tolist(), DUPLICATE_IOU_THRESHOLD
                )
            ]
            for indices in ranked_indices
        ]
    )
    monkeypatch.delattr(box_grid, "_overlap")
    kept_indices = RegionProposals(
        boxes, np.zeros((len(boxes), 1)), region_counts
    ).without_repeats(np.concatenate(ranked_indices))
    assert kept_indices.tolist() == expected.tolist() and len(kept_indices) < sum(
        map(len, ranked_indices)
    )


def test_ground_truth_iou_is_computed_once_for_all_checkpoints(spark, monkeypatch):
    box_template = (
        "<bndbox><xmin>{0}</xmin><ymin>0</ymin><xmax>{1}</xmax><ymax>1</ymax></bndbox>"
    )
    objects = [
        f"<object><name>bird</name>{box_template.format(left, left + 1.25)}</object>"
        for left in range(3)
    ]
    images = [make_noise_image(seed, 1 + seed % 9, 6, 3) for seed in range(24)]
    image_rows = [
        (
            str(index),
            encode_png(pixels),
            f"<annotation>{''.join(objects[: index % 4])}</annotation>",
        )
        for index, pixels in enumerate(images)
    ]
    matrices = np.random.default_rng(0).normal(
        size=(3, *create_untrained_model().matrix.shape)
    )
    matrices[1, 0, 2] = matrices[2, 0, BACKGROUND_LABEL] = 100
    models = dict(enumerate(map(LinearModel.from_matrix, matrices)))
    validation_set = ValidationSet(
        create_literal_df(
            spark, image_rows, "key string, image binary, annotations string"
        )
    )
    predictions_df = validation_set.judged(models)
    assert {
        (row.model, int(row.image_key)): row.prediction
        for row in predictions_df.collect()
    } == {
        (epoch, index): [np.float32(values).tolist() for values in prediction]
        for epoch, model in models.items()
        for index, prediction in enumerate(RegionDetector(model)(images))
    }

    expected_df = precision.explode_matches(
        precision.match_boxes(
            predictions_df.withColumn("boxes", unpack_prediction(F.col("prediction")))
        )
    )
    monkeypatch.delattr(precision, "iou")
    assert_rows_equal(
        precision.explode_matches(precision.match_boxes(validation_set.judged(models))),
        expected_df.toArrow(),
    )
    assert expected_df.filter("true_positive").count() > 10


@pytest.mark.usefixtures("many_partitions")
def test_average_precision_stages_blocks_of_ranked_boxes_and_stays_exact(
    spark, monkeypatch
):
    rng, num_boxes = np.random.default_rng(0), 3000
    scores = rng.integers(0, 64, num_boxes) / 64
    labels = rng.integers(0, 3, num_boxes)
    # Mid-range scores are never true positives, so some blocks have none and later blocks raise the precision envelope. Class 2 has no true positives.
    true_positives = (
        (rng.random(num_boxes) < 1.1 - scores)
        & (abs(scores - 0.6) > 0.1)
        & (labels < 2)
    )
    boxes = enumerate(zip(labels.tolist(), scores.tolist(), true_positives.tolist()))
    rows = [("m", f"{index:04}", [(0, *box)], [box[0]]) for index, box in boxes]
    match_type = "struct<box_no: int, label: int, score: float, true_positive: boolean>"
    schema = f"model string, image_key string, matches array<{match_type}>, target_labels array<int>"
    expected = {}
    for label in range(3):
        ranked_tp = true_positives[labels == label][
            np.argsort(-scores[labels == label], kind="stable")
        ]
        envelope = np.maximum.accumulate(
            (ranked_tp.cumsum() / np.arange(1, len(ranked_tp) + 1))[::-1]
        )[::-1]
        expected[label] = (envelope * ranked_tp).mean()

    staged_dfs = []
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    monkeypatch.setattr(
        ordering, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    class_ap_df = precision.average_precision(create_literal_df(spark, rows, schema))
    assert dict(class_ap_df.select("label", "ap").collect()) == pytest.approx(
        expected, abs=1e-12
    )
    assert num_boxes / 32 <= sum(df.count() for df in staged_dfs) < num_boxes / 16


@pytest.mark.parametrize("count", [0, 25_000])
def test_packed_and_unpacked_examples_train_identical_checkpoints(spark, count):
    features = F.array(F.sin("id"), F.cos("id")).cast("array<float>").alias("features")
    examples_df = spark.range(count, numPartitions=2).select(
        features, (F.sin("id") > 0.3).cast("int").alias("label")
    )
    trial = Trial(0, 0.5, 0.001, LinearModel.untrained(2, 2))
    unpacked_weights, packed_weights = (
        TrainingSet(examples_df, 2, pack=pack).advance([trial])[0].model.matrix
        for pack in (False, True)
    )
    assert np.array_equal(
        unpacked_weights, packed_weights
    ) and packed_weights.any() == bool(count)
