"""Geometry expressions for bounding boxes, represented as structs with fields x1, y1, x2 and y2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORNER_FIELDS = ("x1", "y1", "x2", "y2")


def _corners(box: Column) -> list[Column]:
    return [box[name].cast("double") for name in CORNER_FIELDS]


def iou(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) as a double, or 0 if the union area is not positive."""
    (ax1, ay1, ax2, ay2), (bx1, by1, bx2, by2) = _corners(box_a), _corners(box_b)
    width = F.least(ax2, bx2) - F.greatest(ax1, bx1)
    height = F.least(ay2, by2) - F.greatest(ay1, by1)
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - width * height
    return F.when(
        (width > 0) & (height > 0) & (union > 0), width * height / union
    ).otherwise(0.0)
