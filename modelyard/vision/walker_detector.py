"""A pedestrian detector that classifies region proposals with logistic regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import evaluate_once, total
from modelyard.functions.arrow_udfs import value_udf
from modelyard.functions.box_grid import non_max_suppression
from modelyard.functions.boxes import CORNER_FIELDS, iou
from modelyard.operators.scoring import LinearModel
from modelyard.operators.training import fit_classifier
from modelyard.plans.sizing import repartition_evenly
from modelyard.plans.staging import stage
from modelyard.vision.detections import (
    NMS_IOU_THRESHOLD,
    sort_by_score,
    to_corner_arrays,
)
from modelyard.vision.detector import extract_regions
from modelyard.vision.precision import MATCH_IOU_THRESHOLD
from modelyard.vision.regions import NUM_FEATURES
from modelyard.vision.walkers import sum_best_iou, is_pedestrian_image

MIN_SCORE = 0.5


def build_examples(objects: DataFrame, pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Return each paired image's ``subset``, ``regions`` and ``targets``, with a rejection ``reason`` if invalid."""

    def to_inclusive_coords(region: Column) -> Column:
        """Convert exclusive end coordinates to inclusive ones to match the targets."""
        return region.withField("x2", region.x2 - 1).withField("y2", region.y2 - 1)

    images = objects.filter(is_pedestrian_image()).select(
        F.col("object_key").alias("image_key"), "content"
    )
    reason = (
        F.when(~F.col("aligned"), "it isn't paired with its own mask")
        .when(F.col("regions").isNull(), "the picture is unreadable")
        .when(F.col("targets").isNull(), "the mask isn't a complete 8-bit grey PNG")
    )
    # Shuffle the pairs to the images' partitions so that training and detection are as evenly distributed as decoding.
    repartitioned = repartition_evenly(images, "image_key")
    joined = pairs.join(masks.hint("merge"), "mask_key", "left").join(
        repartitioned.hint("merge"), "image_key"
    )
    with_regions = joined.withColumn("regions", extract_regions(F.col("content")))
    regions = F.transform("regions", to_inclusive_coords).alias("regions")
    return with_regions.select(
        "image_key", "subset", regions, "targets", reason.alias("reason")
    )


def train(examples: DataFrame) -> LinearModel:
    """Train a classifier on all region proposals, labelling a region positive if it matches a target."""
    label = F.exists(
        "targets", lambda target: iou(F.col("region"), target) >= MATCH_IOU_THRESHOLD
    ).alias("label")
    regions = examples.select("targets", F.explode("regions").alias("region")).select(
        "region.features", label
    )
    return fit_classifier(stage(regions), NUM_FEATURES, 2, penalty=0.01, iterations=15)


def detect(
    examples: DataFrame, model: LinearModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each image's boxes and scores after NMS, by descending score, and the sum of its targets' best IoUs."""
    logit_weights = model.matrix[:, 1] - model.matrix[:, 0]

    def score_region(region: Column, index: Column) -> Column:
        terms = F.zip_with(
            region.features,
            F.lit(logit_weights[1:].tolist()),
            lambda value, weight: value * weight,
        )
        score = 1 / (1 + F.exp(-total(terms) - logit_weights[0].item()))
        corners = [region[name].cast("float").alias(name) for name in CORNER_FIELDS]
        return F.struct(
            index.alias("box_no"), *corners, score.cast("float").alias("score")
        )

    candidates = F.filter(
        F.transform("regions", score_region), lambda box: box.score >= min_score
    )
    nms_indices = value_udf(
        lambda boxes: non_max_suppression(boxes, NMS_IOU_THRESHOLD), "array<int>"
    )(to_corner_arrays(F.col("likely")))
    ranked = examples.withColumn(
        "likely", evaluate_once(sort_by_score(candidates))
    ).withColumn("places", nms_indices)
    return ranked.withColumn(
        "kept", F.transform("places", lambda index: F.col("likely")[index])
    ).select(
        "image_key",
        "subset",
        F.size("targets").alias("targets"),
        to_corner_arrays(F.col("kept")).alias("boxes"),
        F.col("kept.score").alias("scores"),
        sum_best_iou(F.col("kept")).alias("iou_sum"),
    )
