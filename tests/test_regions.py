"""Tests for region proposals and non-maximum suppression (NMS), using synthetic images."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.functions import box_grid
from modelyard.operators.scoring import LinearModel
from modelyard.vision import regions
from modelyard.vision.detector import (
    BACKGROUND_LABEL,
    DUPLICATE_IOU_THRESHOLD,
    RegionProposals,
    RegionDetector,
    create_untrained_model,
)
from modelyard.vision.regions import (
    NUM_FEATURES,
    propose_regions_batch,
    propose_regions,
)
from tests.pictures import make_noise_image
from tests.test_detection import iou, suppress


def noisy_gradient(height: int, width: int, *patches: tuple) -> np.ndarray:
    rows, columns = np.meshgrid(
        np.linspace(0, 255, height), np.linspace(0, 255, width), indexing="ij"
    )
    pixels = np.stack([rows, columns, np.full_like(rows, 128)], axis=2)
    for (x1, y1, x2, y2), colour in patches:
        pixels[y1:y2, x1:x2] = colour
    return (
        (pixels + np.random.default_rng(0).normal(0, 6, pixels.shape))
        .clip(0, 255)
        .astype(np.uint8)
    )


@pytest.mark.parametrize(
    "pixels",
    [
        noisy_gradient(375, 500),
        noisy_gradient(750, 1000),
        make_noise_image(0, 375, 500, 3),
        make_noise_image(0, 1, 1, 3),
        make_noise_image(0, 1, 9, 3),
    ],
    ids=["photo", "large photo", "noise", "pixel", "line"],
)
def test_proposal_count_is_bounded_regardless_of_image_size_and_noise(pixels):
    boxes, features = propose_regions(pixels)
    assert (
        1 <= len(boxes) < 1000
        and features.shape == (len(boxes), NUM_FEATURES)
        and np.isfinite(features).all()
    )


def test_proposals_cover_small_and_two_tone_objects_in_noisy_image():
    small_box = (300, 40, 320, 60)
    upper_box = (50, 300, 130, 350)
    lower_box = (50, 350, 130, 400)
    pixels = noisy_gradient(
        504,
        504,
        (small_box, (226, 30, 30)),
        (upper_box, (20, 20, 240)),
        (lower_box, (20, 50, 240)),
    )
    boxes = propose_regions(pixels)[0].tolist()
    for target in (small_box, upper_box, lower_box, (50, 300, 130, 400)):
        assert max(iou(box, target) for box in boxes) > 0.9


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.integers(-20, 40)] * 2, *[st.integers(-2, 30)] * 2), max_size=60
    )
)
def test_grid_nms_matches_brute_force_nms(xywh_boxes):
    boxes = [(x, y, x + width, y + height) for x, y, width, height in xywh_boxes]
    expected = suppress([(index, box, 0, -index) for index, box in enumerate(boxes)])
    assert box_grid.non_max_suppression(boxes, 0.1) == [box[0] for box in expected]


def test_grid_nms_compares_only_neighbouring_boxes(monkeypatch):
    compared_pairs = []
    original_overlap = box_grid._overlap
    monkeypatch.setattr(
        box_grid,
        "_overlap",
        lambda *pair: compared_pairs.append(pair) or original_overlap(*pair),
    )
    boxes = [
        (x, y, x + 9, y + 9) for x in range(0, 1000, 10) for y in range(0, 1000, 10)
    ]
    assert (
        len(box_grid.non_max_suppression(boxes, 0.1)) == 10_000
        and len(compared_pairs) < 50_000
    )


def make_mixed_images() -> list[np.ndarray]:
    blank_images = [np.zeros((4, 6, 3), np.uint8)] * 2
    noise_images = [
        make_noise_image(seed, *shape, 3)
        for seed, shape in enumerate([(1, 1), (1, 9), (9, 1), (20, 30), (30, 20)])
    ]
    return [
        *blank_images,
        *noise_images,
        noisy_gradient(40, 50, ((5, 5, 20, 30), (226, 30, 30))),
        *blank_images,
    ]


@pytest.mark.parametrize("pixels_per_pass", [1000, regions.PIXELS_PER_PASS])
def test_batched_proposals_match_single_image_proposals(monkeypatch, pixels_per_pass):
    monkeypatch.setattr(regions, "PIXELS_PER_PASS", pixels_per_pass)
    images = make_mixed_images()
    for batched_proposals, pixels in zip(
        propose_regions_batch(images), images, strict=True
    ):
        assert all(map(np.array_equal, batched_proposals, propose_regions(pixels)))
    assert propose_regions_batch([]) == []


def test_batch_of_small_images_takes_same_merge_steps_as_single_image(monkeypatch):
    merge_calls = []
    original_merges = regions._cheap_merges
    monkeypatch.setattr(
        regions,
        "_cheap_merges",
        lambda *args: merge_calls.append(1) or original_merges(*args),
    )
    RegionDetector(create_untrained_model())([noisy_gradient(20, 30)])
    single_image_calls = len(merge_calls)
    RegionDetector(create_untrained_model())([noisy_gradient(20, 30)] * 50)
    assert len(merge_calls) == 2 * single_image_calls


def test_batch_prediction_applies_nms_per_image():
    proposals = propose_regions_batch(make_mixed_images())
    expected = []
    num_suppressed = 0
    model = LinearModel.from_matrix(
        np.random.default_rng(0).normal(size=create_untrained_model().matrix.shape)
    )
    for boxes, features in proposals:
        logits = model(features)
        labels, scores = logits.argmax(axis=1), 1 / np.exp(
            logits - logits.max(axis=1, keepdims=True)
        ).sum(axis=1)
        ranked_indices = sorted(
            np.flatnonzero(labels != BACKGROUND_LABEL),
            key=lambda region: -scores[region],
        )
        keep_indices = [
            ranked_indices[rank]
            for rank in box_grid.non_max_suppression(
                boxes[ranked_indices].tolist(), DUPLICATE_IOU_THRESHOLD
            )
        ]
        expected.append(
            [
                boxes[keep_indices].ravel().tolist(),
                labels[keep_indices].tolist(),
                scores[keep_indices].tolist(),
            ]
        )
        num_suppressed += len(ranked_indices) - len(keep_indices)
    batch = RegionProposals(
        *map(np.vstack, zip(*proposals)),
        np.array([len(boxes) for boxes, _ in proposals]),
    )
    assert (
        num_suppressed
        and RegionDetector(model).predict_each(batch).to_pylist() == expected
    )

    background_only_model = LinearModel(
        np.eye(BACKGROUND_LABEL + 1)[BACKGROUND_LABEL], create_untrained_model().weights
    )
    assert RegionDetector(background_only_model).predict_each(batch).to_pylist() == [
        [[], [], []]
    ] * len(proposals)
