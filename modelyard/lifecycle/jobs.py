"""Model lifecycle jobs over the ``experiments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.lifecycle import checkpoints, lineage, submissions
from modelyard.lifecycle.registry import (
    ModelRegistry,
    derive_latest_versions,
    assign_versions,
)
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.tables import read_table


def _read_experiments(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "experiments", wide=True)


def checkpoint_metrics(spark: SparkSession, data: str) -> DataFrame:
    """List every checkpoint with the value of its experiment's search metric and its learning rate."""
    return checkpoints.extract_checkpoint_metrics(_read_experiments(spark, data))


def top_checkpoints(spark: SparkSession, data: str) -> DataFrame:
    """Select each experiment's best checkpoint, using the metric and direction from its config."""
    return checkpoints.get_top_checkpoints(_read_experiments(spark, data))


def checkpoint_retention(
    spark: SparkSession,
    data: str,
    policy: checkpoints.RetentionPolicy = checkpoints.DEFAULT_POLICY,
) -> DataFrame:
    """Flag the checkpoints to retain: by default the best and the latest of each trial."""
    return checkpoints.apply_retention_policy(checkpoint_metrics(spark, data), policy)


def model_registry_versions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Register each completed run's top checkpoint as the next version of its model, and list all versions."""
    registry = ModelRegistry(
        spark, resolve_output_folder(spark, output, "model_registry")
    )
    registry.register(checkpoints.get_finished_runs(_read_experiments(spark, data)))
    return registry.listing()


def model_latest_versions(spark: SparkSession, data: str) -> DataFrame:
    """List the run and checkpoint of each model's latest version, which is the one a new server loads."""
    return derive_latest_versions(
        checkpoints.get_finished_runs(_read_experiments(spark, data))
    )


def promotion_gate(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Register only the runs that outperform their model's latest version, and list the decision for every run."""
    registry = ModelRegistry(
        spark, resolve_output_folder(spark, output, "promotion_gate")
    )
    registry.register_if_better(
        checkpoints.get_finished_runs(_read_experiments(spark, data))
    )
    return registry.decision_records()


def run_warm_start(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each experiment trained from scratch or warm-started, and from which version and checkpoint."""
    versions = stage(
        assign_versions(checkpoints.get_finished_runs(_read_experiments(spark, data)))
    )
    return lineage.resolve_warm_starts(read_table(spark, data, "experiments"), versions)


def experiment_ancestry(spark: SparkSession, data: str) -> DataFrame:
    """Group experiments by root ancestor, following fork chains of any depth."""
    return lineage.resolve_ancestry(read_table(spark, data, "experiments"))


def submitted_run_check(
    spark: SparkSession,
    data: str,
    metric_to_beat: float = 0.0,
    leaderboard: str | None = None,
) -> DataFrame:
    """Check whether the experiment referenced by each submission log exceeds a metric threshold.

    The top metrics come from the experiments or, if given, from the CSV file ``leaderboard``.
    """
    top_metrics = (
        top_checkpoints(spark, data)
        if leaderboard is None
        else submissions.read_leaderboard(spark, leaderboard)
    )
    objects = read_table(spark, data, "bucket_objects")
    experiments = read_table(spark, data, "experiments")
    return submissions.check_submissions(
        objects, experiments, top_metrics, metric_to_beat
    )
