"""Dog/cat image classification: labelling by file name, preprocessing, evaluation and training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax, cross_entropy, index_to_name, softmax
from modelyard.functions.arrow_udfs import value_udf
from modelyard.functions.bitmaps import decode_rgb
from modelyard.functions.pictures import (
    BLOCKS,
    CROP_SIDE,
    Crop,
    block_means,
    normalised_crop,
    resized_size,
)
from modelyard.functions.strings import file_name, path_segment, whole
from modelyard.operators.sampling import uniform
from modelyard.operators.scoring import LinearModel, Model, predict_logits
from modelyard.operators.training import fit_classifier
from modelyard.sources.files import read_objects
from modelyard.versioning.commits import is_file, label_from_path, filter_latest_commits
from modelyard.vision.inference import ImageModel, apply_image_model

PET_CLASS_NAMES = ("dog", "cat")
# Placeholder that a service returns when it can't make a prediction.
UNKNOWN_PREDICTION = "???"
PICTURE = ("repo", "path")
NUM_FEATURES = 3 * BLOCKS * BLOCKS


def read_checkout(
    spark: SparkSession, root: str, repo: str, *, decode_pictures: bool = False
) -> DataFrame:
    """Read the files under ``root`` as the listing of a single-commit repo."""
    return read_objects(
        spark, root, key_prefix="/", decode_pictures=decode_pictures
    ).select(
        F.lit(repo).alias("repo"),
        F.lit(0).alias("commit_no"),
        F.col("object_key").alias("path"),
        F.lit("FILE").alias("file_type"),
        "content",
    )


def select_labelled_images(listings: DataFrame) -> DataFrame:
    """Select '.jpg' files directly in the train and eval folders of each repo's latest commit, labelled by name."""
    path = F.col("path")
    images = filter_latest_commits(listings).filter(
        is_file() & path.rlike(whole(r"/images/(?:train|eval)/[^/]*\.jpg"))
    )
    label = (~file_name(path).startswith("dog")).cast("int")
    return images.select(
        *PICTURE,
        path_segment(path, 3).alias("subset"),
        label.alias("label"),
        index_to_name(label, PET_CLASS_NAMES).alias("class_name"),
        label_from_path().alias("path_label"),
        "content",
    )


def _preprocess_image(content: bytes | None) -> tuple:
    pixels = decode_rgb(content)
    return (
        (None, None, None)
        if pixels is None
        else (pixels.shape[1], pixels.shape[0], block_means(pixels))
    )


def preprocess(images: DataFrame) -> DataFrame:
    """Replace ``content`` with ``width``, ``height`` and the centre crop's block means, all null if unreadable."""
    preprocessed = value_udf(
        _preprocess_image, "struct<width: int, height: int, features: array<double>>"
    )("content")
    passthrough_cols = images.drop("content").columns
    return images.withColumn("prepared", preprocessed).select(
        *passthrough_cols, "prepared.*"
    )


def full_center_crop(content: Column) -> Column:
    """Return an image's normalised 3 x 224 x 224 centre crop as a flat array, or null if unreadable."""
    return apply_image_model(
        lambda batch: [
            normalised_crop(pixels).ravel().astype("float32") for pixels in batch
        ],
        content,
        "array<float>",
    )


def _augment_image(
    content: bytes | None, x_fraction: float, y_fraction: float, flipped: bool
) -> tuple | None:
    pixels = decode_rgb(content)
    if pixels is None:
        return None
    width, height = resized_size(pixels)
    crop = Crop(
        int(x_fraction * (width - CROP_SIDE + 1)),
        int(y_fraction * (height - CROP_SIDE + 1)),
        flipped,
    )
    return width, height, crop.left, crop.top, flipped, block_means(pixels, crop)


def augment(images: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly crop each readable image and flip it with probability 0.5. Deterministic for a given seed."""
    augment_udf = value_udf(
        _augment_image,
        "struct<resized_width: int, resized_height: int, crop_left: int, crop_top: int, "
        "flipped: boolean, features: array<double>>",
    )
    x_fraction, y_fraction, flip_rand = (
        uniform(f"{seed}/{salt}", PICTURE) for salt in ("left", "top", "flip")
    )
    augmented = images.select(
        *PICTURE,
        augment_udf("content", x_fraction, y_fraction, flip_rand < 0.5).alias("result"),
    )
    return augmented.select(*PICTURE, "result.*").filter(F.col("features").isNotNull())


def p_dog(logits: Column) -> Column:
    return softmax(logits)[0]


def evaluate(images: DataFrame, classifier: ImageModel) -> DataFrame:
    """Compute accuracy and cross-entropy per repo over the readable images, and count the unreadable ones."""
    logits, label = F.col("logits"), F.col("label")
    scored = images.select(
        "repo",
        label,
        apply_image_model(classifier, F.col("content"), "array<double>").alias(
            "logits"
        ),
    )
    return scored.groupBy("repo").agg(
        F.count(logits).alias("pictures"),
        F.count_if(logits.isNull()).alias("unreadable"),
        F.count_if(argmax(logits) == label).alias("correct"),
        F.avg((argmax(logits) == label).cast("int")).alias("accuracy"),
        F.avg(cross_entropy(logits, label)).alias("loss"),
    )


def train(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression model on the (features, label) rows produced by ``preprocess``."""
    return fit_classifier(
        examples, NUM_FEATURES, len(PET_CLASS_NAMES), penalty=0.02, iterations=15
    )


def classify(examples: DataFrame, model: Model) -> DataFrame:
    """Return the dog-class probability and the predicted label for each preprocessed image."""
    scored = examples.withColumn(
        "logits", predict_logits(model, F.col("features"))
    ).withColumn("p_dog", p_dog(F.col("logits")))
    return scored.select(
        *PICTURE,
        "label",
        "p_dog",
        (F.col("p_dog") < 0.5).cast("int").alias("predicted"),
    )
