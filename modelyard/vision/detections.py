"""Post-process raw detector output: validation, unpacking, non-maximum suppression and score thresholding.

A raw prediction consists of three arrays: flattened box coordinates, labels and scores. All of an
image's boxes stay in a single row, so comparing them with each other doesn't require a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import all_finite
from modelyard.functions.boxes import CORNER_FIELDS, iou
from modelyard.vision.annotations import CLASS_NAMES

IMAGE_KEY = ("model", "image_key")
NMS_IOU_THRESHOLD = 0.1
SERVED_SCORE, PREVIEW_SCORE = 0.9, 0.7


def _validation_error() -> Column:
    prediction = F.col("prediction")
    corners, labels, scores = (F.get(prediction, index) for index in range(3))
    has_valid_shape = (
        (F.size(prediction) == 3)
        & (F.size(corners) == 4 * F.size(labels))
        & (F.size(labels) == F.size(scores))
    )
    has_valid_labels = F.forall(
        labels,
        lambda label: label.between(0, len(CLASS_NAMES) - 1) & (label == F.rint(label)),
    )
    return (
        F.when(prediction.isNull(), "the prediction is null")
        .when(
            ~has_valid_shape.eqNullSafe(True),
            "it isn't three lists of lengths 4n, n and n",
        )
        .when(~all_finite(F.flatten(prediction)), "it holds a number that isn't finite")
        .when(~has_valid_labels, "a label isn't a class number")
    )


def find_invalid_predictions(detections: DataFrame) -> DataFrame:
    return (
        detections.select(*IMAGE_KEY, _validation_error().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def unpack_prediction(prediction: Column) -> Column:
    """Convert a valid raw prediction to an array of (box_no, x1, y1, x2, y2, label, score) structs."""

    def build_box(score: Column, index: Column) -> Column:
        corners = [
            prediction[0][4 * index + offset].alias(name)
            for offset, name in enumerate(CORNER_FIELDS)
        ]
        return F.struct(
            index.alias("box_no"),
            *corners,
            prediction[1][index].cast("int").alias("label"),
            score.alias("score"),
        )

    return F.transform(prediction[2], build_box)


def pack_prediction(boxes: Column) -> Column:
    """Convert boxes back to a raw prediction. This is the inverse of ``unpack_prediction``."""
    return F.array(
        F.flatten(to_corner_arrays(boxes)),
        boxes.label.cast("array<float>"),
        boxes.score,
    )


def parse_predictions(detections: DataFrame) -> DataFrame:
    """Deduplicate valid predictions by model and image, and unpack each into ``boxes``."""
    valid = detections.filter(_validation_error().isNull()).dropDuplicates(
        list(IMAGE_KEY)
    )
    return valid.select(
        *IMAGE_KEY, unpack_prediction(F.col("prediction")).alias("boxes")
    )


def sort_by_score(boxes: Column) -> Column:
    """Sort boxes by descending score, breaking ties by ``box_no``."""
    return F.sort_array(
        F.transform(boxes, lambda box: F.struct(-box.score, box.alias("box")))
    ).box


def non_max_suppression(
    boxes: Column, iou_threshold: float = NMS_IOU_THRESHOLD
) -> Column:
    """Select boxes by descending score, dropping any whose IoU with a selected box exceeds ``iou_threshold``."""

    def append_unless_suppressed(selected: Column, box: Column) -> Column:
        return F.when(
            F.exists(
                selected, lambda selected_box: iou(box, selected_box) > iou_threshold
            ),
            selected,
        ).otherwise(F.array_append(selected, box))

    return F.aggregate(
        sort_by_score(boxes), F.slice(boxes, 1, 0), append_unless_suppressed
    )


def apply_score_thresholds(
    predictions: DataFrame,
    served_score: float = SERVED_SCORE,
    preview_score: float = PREVIEW_SCORE,
) -> DataFrame:
    """Truncate each image's boxes at the first one that scores below the threshold, without sorting them.

    The served response always keeps the first box. The preview count excludes the last box before its cutoff.
    """

    def count_leading_boxes(threshold: float) -> Column:
        first_below = F.array_position(
            F.transform("boxes.score", lambda score: score.cast("double") < threshold),
            True,
        )
        return (
            F.when(first_below > 0, first_below - 1)
            .otherwise(F.size("boxes"))
            .cast("int")
        )

    num_served = F.least(
        F.greatest(count_leading_boxes(served_score), F.lit(1)), F.size("boxes")
    )
    return predictions.withColumn("served", num_served).select(
        *IMAGE_KEY,
        F.size("boxes").alias("detected"),
        "served",
        to_corner_arrays(F.slice("boxes", 1, F.col("served"))).alias("boxes"),
        F.greatest(count_leading_boxes(preview_score) - 1, F.lit(0)).alias("preview"),
    )


def to_corner_arrays(boxes: Column) -> Column:
    return F.transform(
        boxes, lambda box: F.array(*[box[name] for name in CORNER_FIELDS])
    )
