"""Request input monitoring: per-batch drift and per-instance outlier detection against a reference period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import floor_divide
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    running_sum,
    with_positions,
    with_running_aggregates,
    with_sequence,
)
from modelyard.plans.sizing import broadcast_if_small
from modelyard.serving.payloads import NUM_FLOWER_FEATURES, parse_request_bodies

REFERENCE_END = datetime(2025, 3, 8, tzinfo=UTC)
REQUESTS_PER_BATCH = 4
ARRIVAL_ORDER = ("received_at", "request_id")
BATCH_KEYS = ("model_name", "batch_no")
# The Kolmogorov-Smirnov coefficient for a 5% significance level, Bonferroni-corrected for four features.
DRIFT_COEFFICIENT = 1.593
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.467


def parse_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the well-formed 'flowers' requests with their parsed ``instances``, including duplicates."""
    parsed = parse_request_bodies(requests, "flowers").withColumnRenamed(
        "content", "instances"
    )
    return parsed.filter(F.col("instances").isNotNull())


def get_reference_instances(
    requests: DataFrame, end: datetime = REFERENCE_END
) -> DataFrame:
    """Return the ``features`` of every instance received before ``end``."""
    reference_requests = parse_valid_requests(
        requests.filter(F.col("received_at") < end)
    ).dropDuplicates(["request_id"])
    return reference_requests.select(F.explode("instances").alias("features"))


def get_monitored_requests(
    requests: DataFrame, start: datetime = REFERENCE_END
) -> DataFrame:
    """Apply ``parse_valid_requests`` to the requests received at or after ``start``."""
    return parse_valid_requests(requests.filter(F.col("received_at") >= start))


def with_arrival_positions(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, then add each one's arrival ``position`` per model and the model's ``requests`` count."""
    return with_positions(
        requests.dropDuplicates(["request_id"]),
        ["model_name"],
        ARRIVAL_ORDER,
        size="requests",
    )


def assign_complete_batches(
    numbered_requests: DataFrame, batch_size: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Assign each numbered request a ``batch_no`` and drop incomplete batches."""
    batched = numbered_requests.withColumn(
        "batch_no", floor_divide(F.col("position"), batch_size)
    )
    return batched.filter(
        F.col("batch_no") < floor_divide(F.col("requests"), batch_size)
    )


def count_feature_values(instances: DataFrame) -> DataFrame:
    """Count the occurrences of each value per feature, which is all a drift test needs from the reference."""
    return (
        instances.select(F.posexplode("features").alias("feature_no", "value"))
        .groupBy("feature_no", "value")
        .count()
    )


def run_drift_tests(
    batches: DataFrame, reference: DataFrame, coefficient: float = DRIFT_COEFFICIENT
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per batch and feature against the reference.

    ``reference`` is the output of ``count_feature_values``. A batch's empirical CDF is flat between its values,
    so the maximum difference occurs at one of them or just below it. Each batch therefore needs the reference CDF
    at only a few points, and one sort of the distinct values provides these for all batches. ``batches`` is read twice.
    """
    value_keys = ["feature_no", "value"]
    instances = batches.select(*BATCH_KEYS, F.explode("instances").alias("features"))
    values = instances.select(*BATCH_KEYS, F.posexplode("features").alias(*value_keys))

    value_counts = (
        reference.unionByName(values.select(*value_keys, F.lit(0).alias("count")))
        .groupBy(*value_keys)
        .agg(F.sum("count").alias("count"))
    )
    cumulative_counts = with_running_aggregates(
        with_sequence(value_counts, ["feature_no"], ["value"]),
        ["feature_no"],
        up_to=running_sum(F.col("count")),
    )
    sizes = reference.groupBy("feature_no").agg(F.sum("count").alias("reference_size"))
    # ``sizes`` has one row per feature, so it is safe to broadcast.
    reference_cdf = cumulative_counts.join(F.broadcast(sizes), "feature_no").select(
        *value_keys, "count", "up_to", "reference_size"
    )

    sample_window = Window.partitionBy(*BATCH_KEYS, "feature_no").orderBy("value")
    rank = F.row_number().over(sample_window)
    n = F.col("instances")
    m = F.col("reference_size")
    joined = join_lookup(
        values, broadcast_if_small(reference_cdf), value_keys
    ).withColumn(
        "instances",
        F.count("*").over(
            sample_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    cdf_diff = F.greatest(
        rank / n - F.col("up_to") / m,
        (F.col("up_to") - F.col("count")) / m - (rank - 1) / n,
    )
    ks_stats = (
        joined.withColumn("gap", cdf_diff)
        .groupBy(*BATCH_KEYS, "feature_no", n, m)
        .agg(F.max("gap").alias("distance"))
    )
    has_drift = F.col("distance") > coefficient * F.sqrt(
        (n + m) / (n.cast("double") * m)
    )
    return ks_stats.select(
        *BATCH_KEYS, "feature_no", n, "distance", has_drift.alias("drift")
    )


def summarise_batch_drift(batches: DataFrame, reference: DataFrame) -> DataFrame:
    """Return one row per batch with its first and last request and whether any feature drifted."""
    batch_bounds = batches.groupBy(*BATCH_KEYS).agg(
        F.min_by("request_id", "position").alias("first_request_id"),
        F.max_by("request_id", "position").alias("last_request_id"),
    )
    drift_summary = (
        run_drift_tests(batches, reference)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.max("instances").alias("instances"),
            F.max("distance").alias("max_distance"),
            F.count_if("drift").cast("int").alias("drifted_features"),
            F.bool_or("drift").alias("drift"),
        )
    )
    return batch_bounds.join(drift_summary, list(BATCH_KEYS))


def compute_moments(instances: DataFrame) -> DataFrame:
    """Return one row with the instance count, the ``mean`` vector and the sample ``covariance`` matrix."""
    features = [F.col("features")[index] for index in range(NUM_FLOWER_FEATURES)]
    covariance = F.array(
        *[F.array(*[F.covar_samp(x, y) for y in features]) for x in features]
    )
    return instances.agg(
        F.count("*").alias("instances"),
        F.array(*map(F.avg, features)).alias("mean"),
        covariance.alias("covariance"),
    )


@dataclass(frozen=True)
class OutlierDetector:
    """Scores instances by their squared Mahalanobis distance from the reference."""

    mean: list[float]
    inverse_covariance: list[list[float]]

    @classmethod
    def from_moments(cls, moments: DataFrame) -> OutlierDetector | None:
        """Build a detector from ``compute_moments`` output; None for too few instances or a singular covariance."""
        row = moments.first()
        if row.instances <= NUM_FLOWER_FEATURES:
            return None
        covariance = np.array(row.covariance)
        stddev = np.sqrt(covariance.diagonal())
        if not (np.isfinite(covariance).all() and stddev.all()):
            return None
        # Check the rank of the correlation matrix, so that the result doesn't depend on feature scale.
        if (
            np.linalg.matrix_rank(covariance / np.outer(stddev, stddev), tol=1e-12)
            < NUM_FLOWER_FEATURES
        ):
            return None
        return cls(row.mean, np.linalg.inv(covariance).tolist())

    def score(self, features: Column) -> Column:
        deviations = [
            features[index] - feature_mean
            for index, feature_mean in enumerate(self.mean)
        ]
        return sum(
            deviation * sum(other * weight for other, weight in zip(deviations, row))
            for deviation, row in zip(deviations, self.inverse_covariance)
        )


def score_outliers(
    batches: DataFrame,
    detector: OutlierDetector | None,
    limit: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return one row per instance in the batches with its outlier ``score``, or no rows if ``detector`` is None."""
    instances = batches.select(
        "request_id",
        F.posexplode("instances").alias("instance_no", "features"),
        *BATCH_KEYS,
    )
    score = (
        F.lit(None).cast("double")
        if detector is None
        else detector.score(F.col("features"))
    )
    scored = (
        instances.withColumn("score", score)
        .withColumn("outlier", F.col("score") > limit)
        .drop("features")
    )
    return scored.filter(F.lit(detector is not None))
