"""Ingest annotated photos from a bucket's ``photos/SET/RELEASE/`` folders into versioned tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.strings import key_matches, path_segment, stem, decode_utf8
from modelyard.operators.ordering import with_positions
from modelyard.plans.sizing import join_few
from modelyard.sources.versioned import VersionedTable

PHOTO_KEY = ("set_name", "image_id")


def open_gzip_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, compression="gzip")


def parse_image_ids(objects: DataFrame, release: str, subset: str) -> DataFrame:
    """Return the distinct (set_name, image_id) pairs in each set's ID list for ``subset``. Lines are not trimmed."""
    id_files = objects.filter(
        key_matches(
            "photos/", "[^/]+/" + re.escape(f"{release}/ImageSets/Main/{subset}.txt")
        )
    )
    lines = F.array_remove(
        F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n"), ""
    )
    return id_files.select(
        path_segment(F.col("object_key"), 2).alias("set_name"),
        F.explode(lines).alias("image_id"),
    ).distinct()


def _select_images(objects: DataFrame, release: str) -> DataFrame:
    images = objects.filter(
        key_matches("photos/", rf"[^/]+/{re.escape(release)}/JPEGImages/.*\.jpg")
    )
    return images.select(
        F.col("object_key").alias("key"), F.col("content").alias("image")
    )


def _resolve_photo_keys(objects: DataFrame, ids: DataFrame, release: str) -> DataFrame:
    """Return the key and annotation text of each photo in ``ids``, without reading any image bytes."""
    key = F.col("key")
    object_key = F.col("object_key")
    annotation_key = F.replace(
        F.replace(key, F.lit("JPEGImages"), F.lit("Annotations")),
        F.lit(".jpg"),
        F.lit(".xml"),
    )
    image_keys = _select_images(objects, release).select(
        key,
        path_segment(key, 2).alias("set_name"),
        stem(key).alias("image_id"),
        annotation_key.alias("object_key"),
    )
    annotations = objects.filter(
        object_key.startswith("photos/") & object_key.endswith(".xml")
    ).select(
        object_key,
        decode_utf8(F.col("content")).alias("annotations"),
        F.lit(True).alias("annotated"),
    )
    return image_keys.join(ids, list(PHOTO_KEY), "left_semi").join(
        annotations, "object_key", "left"
    )


def select_photos(objects: DataFrame, ids: DataFrame, release: str) -> DataFrame:
    """Select the photos in ``ids`` that have a non-empty image and a valid UTF-8 annotation.

    IDs and annotations are joined on keys alone. Image bytes are joined last, so the selected images
    are shuffled at most once and the rest are never shuffled.
    """
    annotated = _resolve_photo_keys(objects, ids, release).filter(
        F.col("annotations").isNotNull()
    )
    images = _select_images(objects, release).withColumn(
        "image_bytes", F.length("image").cast("bigint")
    )
    photos = join_few(
        images.filter(F.col("image_bytes") > 0),
        annotated.drop("object_key", "annotated"),
        ["key"],
    )
    return photos.select(*PHOTO_KEY, "key", "image", "image_bytes", "annotations")


def select_subset_photos(
    objects: DataFrame, release: str, subset: str = "train"
) -> DataFrame:
    """Apply ``select_photos`` to all IDs listed for ``subset``."""
    return select_photos(objects, parse_image_ids(objects, release, subset), release)


def to_photo_metadata(photos: DataFrame) -> DataFrame:
    """Replace the image content in photo table rows with its size in bytes."""
    return photos.select(
        "key", F.length("image").cast("bigint").alias("image_bytes"), "annotations"
    )


def to_table_rows(photos: DataFrame) -> DataFrame:
    """Project photos to the photo table schema."""
    return photos.select("key", "image", "annotations")


def find_rejected_photos(
    objects: DataFrame, loaded: DataFrame, release: str, subset: str = "train"
) -> DataFrame:
    """Return listed photos missing from ``loaded``, with a reason. Anti-joining on keys avoids rereading the images."""
    reason = (
        F.when(F.col("annotated").isNull(), "the annotation is missing")
        .when(F.col("annotations").isNull(), "the annotation isn't UTF-8")
        .otherwise("the picture is empty")
    )
    expected = _resolve_photo_keys(
        objects, parse_image_ids(objects, release, subset), release
    )
    return expected.select("key", reason.alias("reason")).join(
        loaded, "key", "left_anti"
    )


def with_row_positions(photos: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` in key order. Drop the image column first; ``rows_between`` joins it back."""
    return with_positions(photos, [], ["key"])


def rows_between(
    table: DataFrame, positions: DataFrame, start: int, stop: int
) -> DataFrame:
    """Return the table rows at positions from ``start`` (inclusive) to ``stop`` (exclusive)."""
    in_range = positions.filter(F.col("position").between(start, stop - 1))
    return table.join(in_range.select("key", "position"), "key")


def row_at(table: DataFrame, positions: DataFrame, position: int) -> DataFrame:
    return rows_between(table, positions, position, position + 1)


def first_rows(table: DataFrame, positions: DataFrame, count: int) -> DataFrame:
    return rows_between(table, positions, 0, count)
