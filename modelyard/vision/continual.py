"""Incrementally train one dog/cat classifier per repo, using only the new images in each commit.

The model is ridge regression on the mean colours of an image's centre and border. Its entire state
is the sums in its normal equations, so resuming from the previous version just adds the new images'
sums to the saved ones. Any number of training runs can therefore use one running sum, with no loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import index_to_name, total
from modelyard.functions.arrow_udfs import batch_udf, from_matrix, to_matrix
from modelyard.functions.pictures import BLOCKS, block_means
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    first_row_per_group,
    running_max,
    running_sum,
    with_running_aggregates,
)
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage
from modelyard.sources.versioned import VersionedTable
from modelyard.versioning.commits import COMMIT_KEY, join_file_contents
from modelyard.vision.inference import apply_image_model
from modelyard.vision.pets import UNKNOWN_PREDICTION, PET_CLASS_NAMES

RIDGE_PENALTY = 0.1
NUM_INPUTS = 7
RUN_COLUMNS = (
    *COMMIT_KEY,
    "version",
    "continued_from",
    "train_files",
    "val_files",
    "accuracy",
)
_STATE_SCHEMA = "repo string, commit_no int, version int, sums array<double>"


def continue_training(
    splits: DataFrame, listings: DataFrame, models: VersionedTable
) -> None:
    """Append a version to ``models`` for each commit in ``splits`` that is newer than its repo's last trained commit."""
    saved_states = models.read_or_empty(_STATE_SCHEMA).select(
        *COMMIT_KEY, "version", "sums"
    )
    latest_states = first_row_per_group(saved_states, ["repo"], [-F.col("commit_no")])
    with_last_commit = join_lookup(
        splits,
        latest_states.select("repo", F.col("commit_no").alias("reached")),
        ["repo"],
        "left",
    )
    pending = with_last_commit.filter(
        F.col("reached").isNull() | (F.col("commit_no") > F.col("reached"))
    )
    num_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = join_file_contents(pending, listings).repartition(num_partitions)
    examples = stage(
        files.select(
            *COMMIT_KEY,
            "subset",
            "label",
            _extract_features(F.col("content")).alias("inputs"),
        )
    )

    versions = stage(_train_next_versions(examples, latest_states))
    version_names = listings.groupBy(*COMMIT_KEY).agg(
        F.min("commit_id").alias("version_name")
    )
    predicted_label = (_dog_probability() < 0.5).cast("int")
    is_validation = F.col("subset") == "val"
    metrics = (
        join_lookup(examples, versions.select(*COMMIT_KEY, "weights"), COMMIT_KEY)
        .groupBy(*COMMIT_KEY)
        .agg(
            F.count_if(~is_validation).alias("train_files"),
            F.count_if(is_validation).alias("val_files"),
            F.avg(
                F.when(is_validation, (predicted_label == F.col("label")).cast("int"))
            ).alias("accuracy"),
        )
    )
    models.append(
        versions.join(metrics, list(COMMIT_KEY)).join(version_names, list(COMMIT_KEY))
    )


def get_saved_versions(
    models: DataFrame,
    repo: str | None = None,
    version_name: str | None = None,
    latest: bool = False,
) -> DataFrame:
    """Return saved model versions as (repo, version, version_name, latest, weights), optionally filtered.

    Raises ``LookupError`` if the requested ``repo`` or ``version_name`` doesn't exist.
    """
    max_versions = models.groupBy("repo").agg(F.max("version").alias("newest"))
    is_latest = (F.col("version") == F.col("newest")).alias("latest")
    versions = join_lookup(models, max_versions, ["repo"]).select(
        "repo", "version", "version_name", is_latest, "weights"
    )
    for column, value, entity in (
        ("repo", repo, "model"),
        ("version_name", version_name, "version"),
    ):
        if (
            value is not None
            and (versions := versions.filter(F.col(column) == value)).isEmpty()
        ):
            raise LookupError(f"no {entity} named {value!r} was saved")
    return versions.filter("latest") if latest else versions


def score_with_versions(images: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each image with every given version of its repo's model, decoding the image only once."""
    features = images.select(
        "repo", "path", "label", _extract_features(F.col("content")).alias("inputs")
    )
    scored = join_lookup(features, broadcast_if_small(versions), ["repo"]).withColumn(
        "p_dog", _dog_probability()
    )
    prediction = F.coalesce(
        index_to_name((F.col("p_dog") < 0.5).cast("int"), PET_CLASS_NAMES),
        F.lit(UNKNOWN_PREDICTION),
    )
    return scored.select(
        "repo",
        "version",
        "path",
        "version_name",
        "latest",
        "label",
        "p_dog",
        prediction.alias("reply"),
    )


def _dog_probability() -> Column:
    """Convert the regression output to a dog probability with a logistic function.

    The targets are -1 for dog and 1 for cat. Doubling the output matches the slope of the linear fit near 0.
    """
    return 1 / (
        1
        + F.exp(
            2
            * total(
                F.zip_with("inputs", "weights", lambda value, weight: value * weight)
            )
        )
    )


def _extract_features(content: Column) -> Column:
    return apply_image_model(
        lambda images: [_inputs(pixels) for pixels in images], content, "array<double>"
    )


def _inputs(pixels: np.ndarray) -> np.ndarray:
    """Build the feature vector: a bias term, then the mean colours of the 4 centre blocks and the 12 border blocks."""
    blocks = block_means(pixels).reshape(3, BLOCKS, BLOCKS)
    centre_sum = blocks[:, 1:-1, 1:-1].sum(axis=(1, 2))
    return np.concatenate(
        [[1.0], centre_sum / 4, (blocks.sum(axis=(1, 2)) - centre_sum) / 12]
    )


def _products() -> Column:
    """Return an example's contribution to the normal equations, or zeros unless it is a decodable training image."""
    with_target = F.array_append("inputs", 2.0 * F.col("label") - 1)
    outer_product = F.flatten(
        F.transform(
            "inputs", lambda left: F.transform(with_target, lambda right: left * right)
        )
    )
    return F.coalesce(
        F.when(F.col("subset") == "train", outer_product),
        F.array_repeat(F.lit(0.0), NUM_INPUTS * (NUM_INPUTS + 1)),
    )


def _train_next_versions(examples: DataFrame, latest_states: DataFrame) -> DataFrame:
    new_sums = (
        examples.select(*COMMIT_KEY, F.posexplode(_products()).alias("cell", "amount"))
        .groupBy(*COMMIT_KEY, "cell")
        .agg(
            F.sum("amount").alias("amount"),
            F.lit(1).alias("runs"),
            F.lit(True).alias("is_new"),
        )
    )
    saved_sums = latest_states.select(
        *COMMIT_KEY,
        F.posexplode("sums").alias("cell", "amount"),
        F.col("version").alias("runs"),
    )
    running_totals = with_running_aggregates(
        new_sums.unionByName(saved_sums, allowMissingColumns=True),
        ["repo", "cell"],
        "commit_no",
        sum=running_sum(F.col("amount")),
        version=running_sum(F.col("runs")),
        continued_from=running_max(F.col("commit_no"), inclusive=False),
    )
    states = (
        running_totals.filter("is_new")
        .groupBy(*COMMIT_KEY, F.col("version").cast("int"), "continued_from")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "sum")))["sum"].alias("sums"))
    )
    return states.withColumn(
        "weights", batch_udf(_solve_ridge, "array<double>")("sums")
    )


def _solve_ridge(sums: pa.Array) -> pa.Array:
    equations = to_matrix(sums).reshape(-1, NUM_INPUTS, NUM_INPUTS + 1)
    return from_matrix(
        np.linalg.solve(
            equations[:, :, :-1] + RIDGE_PENALTY * np.eye(NUM_INPUTS),
            equations[:, :, -1:],
        )[:, :, 0]
    )
