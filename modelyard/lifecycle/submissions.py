"""Validate submitted runs by joining each submission's console log to its experiment's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup

# Matches the line that the submission tool prints after creating the experiment.
CREATED_PATTERN = "Created experiment ([0-9]+)"


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read top checkpoint metrics from a CSV with ``experiment_id`` and ``metric`` headers, one row per experiment."""
    raw = spark.read.csv(path, header=True, escape='"')
    metric = F.nanvl(F.col("metric").try_cast("double"), F.lit(None))
    return raw.select(F.col("experiment_id").cast("bigint"), metric.alias("metric"))


def check_submissions(
    objects: DataFrame,
    experiments: DataFrame,
    top_metrics: DataFrame,
    metric_to_beat: float = 0.0,
) -> DataFrame:
    """Return one row per log under ``submits/``, with its first experiment id and whether the top metric passes."""
    experiment_id = F.regexp_extract(
        F.make_valid_utf8(F.col("content").cast("string")), CREATED_PATTERN, 1
    )
    logs = objects.filter(F.col("object_key").startswith("submits/"))
    submissions = logs.select(
        "object_key", experiment_id.try_cast("bigint").alias("experiment_id")
    )
    results = experiments.select("experiment_id", "state").join(
        top_metrics.select("experiment_id", "metric"), "experiment_id", "left"
    )
    passed = F.coalesce(F.col("metric") > metric_to_beat, F.lit(False)).alias("passed")
    joined = join_lookup(submissions, results, ["experiment_id"], "left")
    return joined.select("object_key", "experiment_id", "state", "metric", passed)
