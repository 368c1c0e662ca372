"""Non-maximum suppression (NMS).

Large groups use a spatial grid index, so each box is compared only with nearby kept boxes. Small groups use pairwise
comparison instead, vectorised across many groups.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def non_max_suppression(
    boxes: Sequence[Sequence[float]], iou_threshold: float
) -> list[int]:
    """Return the indices of the boxes whose IoU with every previously kept box is at most ``iou_threshold``.

    Boxes are (x1, y1, x2, y2) and must be sorted by descending score. Each kept box is indexed in every grid cell it
    touches. The grid has roughly as many cells as there are boxes.
    """
    if not boxes:
        return []
    cell_size = (max(map(max, boxes)) - min(map(min, boxes))) / math.isqrt(
        len(boxes)
    ) or 1.0
    grid, keep_indices = defaultdict(list), []
    for index, box in enumerate(boxes):
        left, top, right, bottom = (math.floor(coord / cell_size) for coord in box)
        cells = [
            grid[cell]
            for cell in itertools.product(
                range(left, right + 1), range(top, bottom + 1)
            )
        ]
        if not any(
            _overlap(box, boxes[neighbour]) > iou_threshold
            for neighbour in set().union(*cells)
        ):
            keep_indices.append(index)
            for cell in cells:
                cell.append(index)
    return keep_indices


def find_overlapping_pairs(
    boxes: np.ndarray, group_ids: np.ndarray, iou_threshold: float
) -> np.ndarray:
    """Return 2 x n indices of same-group box pairs with IoU above ``iou_threshold``. ``group_ids`` must be sorted."""
    indices = np.arange(len(group_ids))
    pair_counts = group_ids.searchsorted(group_ids, side="right") - indices - 1
    first = indices.repeat(pair_counts)
    pairs = np.stack(
        [
            first,
            first
            + 1
            + np.arange(len(first))
            - (pair_counts.cumsum() - pair_counts)[first],
        ]
    )
    (ax1, bx1), (ay1, by1), (ax2, bx2), (ay2, by2) = boxes.T.astype(float).take(
        pairs, axis=1
    )
    width = np.minimum(ax2, bx2) - np.maximum(ax1, bx1)
    height = np.minimum(ay2, by2) - np.maximum(ay1, by1)
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - width * height
    ious = np.divide(
        width * height,
        union,
        out=np.zeros(len(first)),
        where=(width > 0) & (height > 0),
    )
    return pairs[:, ious > iou_threshold]


def nms_keep_mask(count: int, pairs: np.ndarray) -> np.ndarray:
    """Return the NMS keep mask for ``count`` boxes sorted by descending score, given their overlapping ``pairs``."""
    higher_ranked = np.minimum(*pairs)
    lower_ranked = np.maximum(*pairs)
    keep = np.ones(count, bool)
    # Each iteration resolves at least the next highest-scoring box in every group.
    while not np.array_equal(
        keep,
        next_keep := np.bincount(lower_ranked[keep[higher_ranked]], minlength=count)
        == 0,
    ):
        keep = next_keep
    return keep


def _overlap(first: Sequence[float], second: Sequence[float]) -> float:
    (ax1, ay1, ax2, ay2), (bx1, by1, bx2, by2) = first, second
    width = min(ax2, bx2) - max(ax1, bx1)
    height = min(ay2, by2) - max(ay1, by1)
    if width <= 0 or height <= 0:
        return 0.0
    return (
        width
        * height
        / ((ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - width * height)
    )
