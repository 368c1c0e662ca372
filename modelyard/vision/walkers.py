"""Pedestrian datasets: images, instance masks and detector evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import floor_divide
from modelyard.functions.arrays import let, total
from modelyard.functions.arrow_udfs import value_udf
from modelyard.functions.boxes import CORNER_FIELDS, iou
from modelyard.functions.pictures import compute_value_regions
from modelyard.functions.png import decode
from modelyard.functions.strings import file_name, key_matches, path_segment
from modelyard.operators.ordering import with_positions
from modelyard.operators.sampling import split_exactly
from modelyard.plans.sizing import repartition_evenly
from modelyard.vision.detections import non_max_suppression

PEDESTRIAN_LABEL = 1


def _extract_instances(content: bytes) -> list[tuple] | None:
    pixels = decode(content)
    if pixels is None or pixels.shape[2] != 1:
        return None
    instance_ids, _, boxes = compute_value_regions(pixels[:, :, 0])
    return [
        (instance_id, *box)
        for instance_id, box in zip(instance_ids[1:].tolist(), boxes[1:].tolist())
    ]


def read_masks(objects: DataFrame) -> DataFrame:
    """Decode each mask into ``targets``: one box per pixel value except the lowest (background); null if unreadable."""
    instances_udf = value_udf(
        _extract_instances,
        "array<struct<instance: int, x1: int, y1: int, x2: int, y2: int>>",
    )
    masks = objects.filter(key_matches("walkers/", "[^/]+/PedMasks/.+"))
    repartitioned = repartition_evenly(
        masks.select(F.col("object_key").alias("mask_key"), "content")
    )
    return repartitioned.select("mask_key", instances_udf("content").alias("targets"))


def find_unreadable_masks(masks: DataFrame) -> DataFrame:
    return masks.filter(F.col("targets").isNull()).select(
        "mask_key", F.lit("not a complete 8-bit grey PNG").alias("reason")
    )


def explode_mask_targets(masks: DataFrame) -> DataFrame:
    """Return one row per pedestrian, with the fields required for detector training."""
    targets = masks.select(
        "mask_key", F.posexplode("targets").alias("target_no", "target")
    ).select("*", "target.*")
    area = (F.col("x2") - F.col("x1")).cast("bigint") * (F.col("y2") - F.col("y1"))
    constants = F.lit(PEDESTRIAN_LABEL).alias("label"), F.lit(0).alias("iscrowd")
    return targets.select(
        "mask_key",
        "instance",
        "target_no",
        *CORNER_FIELDS,
        area.alias("area"),
        *constants,
    )


def is_pedestrian_image() -> Column:
    return key_matches("walkers/", "[^/]+/PNGImages/.+")


def _files(objects: DataFrame) -> DataFrame:
    key = F.col("object_key")
    files = objects.filter(key_matches("walkers/", "[^/]+/(?:PNGImages|PedMasks)/.+"))
    return files.select(
        key,
        path_segment(key, 2).alias("set_name"),
        (path_segment(key, 3) == "PedMasks").alias("is_mask"),
    )


def _expected_mask_name(image_name: Column) -> Column:
    """Insert '_mask' before the '.png' suffix of an image name or key. Return null if it has no such suffix."""
    return F.when(
        image_name.endswith(".png"),
        F.regexp_replace(image_name, r"\.png\z", "_mask.png"),
    )


def pair_by_position(objects: DataFrame) -> DataFrame:
    """Pair each dataset's n-th image with its n-th mask. ``aligned`` indicates whether their file names match."""
    key = F.col("object_key")
    is_mask = F.col("is_mask")
    pairs = (
        with_positions(
            _files(objects),
            ["set_name", "is_mask"],
            ["object_key"],
            position="image_id",
        )
        .groupBy("set_name", "image_id")
        .agg(
            F.max(F.when(~is_mask, key)).alias("image_key"),
            F.max(F.when(is_mask, key)).alias("mask_key"),
        )
        .filter(F.col("image_key").isNotNull())
    )
    aligned = (
        file_name(F.col("mask_key"))
        == _expected_mask_name(file_name(F.col("image_key")))
    ).eqNullSafe(True)
    return pairs.select(
        "image_key", "set_name", "image_id", "mask_key", aligned.alias("aligned")
    )


def pair_images_with_masks(objects: DataFrame) -> DataFrame:
    """Join images to masks by file name. This is a full outer join, so unmatched files are retained."""
    files, key = _files(objects), F.col("object_key")
    join_key = F.regexp_replace(
        _expected_mask_name(key), r"\A([^/]+/[^/]+)/PNGImages/", "$1/PedMasks/"
    ).alias("wanted")
    images = files.filter(~F.col("is_mask")).select(
        "set_name", join_key, key.alias("image_key")
    )
    masks = files.filter("is_mask").select(
        "set_name", key.alias("wanted"), key.alias("mask_key")
    )
    return images.join(masks, ["set_name", "wanted"], "full").drop("wanted")


def split_train_val(pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Assign 80% of each dataset's images (rounded down) to 'train' and the rest to 'val'."""
    split_df = split_exactly(
        pairs,
        ["set_name"],
        ["image_key"],
        sizes=lambda n: {"train": floor_divide(4 * n, 5)},
        rest="val",
        seed=seed,
    )
    return split_df.drop("group_size")


def sum_best_iou(boxes: Column) -> Column:
    """Sum each target's highest IoU with any of ``boxes`` over the row's ``targets``."""

    def best_iou(target: Column) -> Column:
        return F.aggregate(
            boxes, F.lit(0.0), lambda acc, box: F.greatest(acc, iou(box, target))
        )

    return total(F.transform("targets", best_iou))


def average_best_iou(
    pairs: DataFrame, masks: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Average, per dataset, each target's best IoU with the boxes left after NMS (0 if there are none)."""
    images = pairs.join(masks.filter(F.size("targets") > 0), "mask_key").join(
        predictions, "image_key"
    )
    iou_sum = let(non_max_suppression(F.col("boxes")), sum_best_iou)
    per_image = images.select(
        "set_name", F.size("targets").alias("count"), iou_sum.alias("overlap")
    )
    return per_image.groupBy("set_name").agg(
        F.count("*").alias("pictures"),
        F.sum("count").alias("targets"),
        (F.sum("overlap") / F.sum("count")).alias("average_iou"),
    )
