"""Model registry with sequential versions per model and an optional promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.bests import with_previous_best
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    first_row_per_group,
    running_sum,
    with_positions,
    with_running_aggregates,
)
from modelyard.plans.staging import stage
from modelyard.sources.versioned import VersionedTable

RUN_ORDER = ("ended_at", "experiment_id")
NOTES_PREFIX = "Job_id/commit_id = "
VERSION_SCHEMA = (
    "model_name string, version int, experiment_id bigint, uuid string, metric double, "
    "registered_at timestamp, version_name string, notes string, repo string"
)


def _to_version_rows(runs: DataFrame) -> DataFrame:
    return runs.select(
        "model_name",
        F.col("version").cast("int"),
        "experiment_id",
        "uuid",
        "metric",
        F.col("ended_at").alias("registered_at"),
        F.col("commit_id").alias("version_name"),
        F.concat(F.lit(NOTES_PREFIX), "commit_id").alias("notes"),
        "repo",
    )


def assign_versions(runs: DataFrame) -> DataFrame:
    """Assign versions to finished runs, assuming an empty registry: from 1 per model, ordered by end time."""
    indexed = with_positions(stage(runs), ["model_name"], RUN_ORDER)
    return _to_version_rows(indexed.withColumn("version", F.col("position") + 1))


def derive_latest_versions(runs: DataFrame) -> DataFrame:
    """Return each model's last row of ``assign_versions``, counting its runs to avoid a sort."""
    last_run = F.max(F.struct(*RUN_ORDER, "uuid", "metric", "commit_id", "repo")).alias(
        "last"
    )
    return _to_version_rows(
        runs.groupBy("model_name")
        .agg(F.count("*").alias("version"), last_run)
        .select("*", "last.*")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest version of each model."""
    return first_row_per_group(versions, ["model_name"], [-F.col("version")])


def decide_promotions(runs: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Decide, in run order, whether each run outperforms the latest version of its model.

    ``latest_versions`` holds the baselines that the first runs are compared with. Adds ``previous_metric``,
    ``promoted`` and, for promoted runs, their ``version``.
    """
    baselines = latest_versions.select(
        "model_name", "metric", F.col("version").alias("held_version")
    )
    # A baseline row has a null end time, so it sorts before all runs of its model.
    combined = stage(runs.unionByName(baselines, allowMissingColumns=True))
    with_previous = with_previous_best(
        with_positions(combined, ["model_name"], RUN_ORDER),
        ["model_name"],
        position="position",
        value="metric",
        smaller_is_better="smaller_is_better",
        name="previous_metric",
    )
    metric = F.col("metric")
    previous_metric = F.col("previous_metric")
    is_better = F.when(F.col("smaller_is_better"), metric < previous_metric).otherwise(
        metric > previous_metric
    )
    decisions = stage(
        with_previous.withColumn("promoted", previous_metric.isNull() | is_better)
    )
    version_increment = F.coalesce("held_version", F.col("promoted").cast("int"))
    versioned = with_running_aggregates(
        decisions, ["model_name"], "position", version=running_sum(version_increment)
    )
    version = F.when(F.col("promoted"), F.col("version").cast("int")).alias("version")
    return versioned.filter(F.col("held_version").isNull()).select(
        *runs.columns, "previous_metric", "promoted", version
    )


class ModelRegistry:
    """Manages the ``models``, ``versions``, ``model_info`` and ``decisions`` tables under one folder.

    Registration is idempotent: each call first commits one table as the source of truth, then backfills
    missing rows in the others. An interrupted or repeated call therefore never registers a run twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.models = VersionedTable(spark, f"{folder}/models")
        self.versions = VersionedTable(spark, f"{folder}/versions")
        self.model_info = VersionedTable(spark, f"{folder}/model_info")
        self.decisions = VersionedTable(spark, f"{folder}/decisions")

    def register(self, runs: DataFrame) -> None:
        """Register each finished run as the next version of its model, skipping runs already registered."""
        existing_versions = self.versions.read_or_empty(VERSION_SCHEMA)
        new_versions = assign_versions(
            runs.join(existing_versions, "experiment_id", "left_anti")
        )
        max_versions = existing_versions.groupBy("model_name").agg(
            F.max("version").alias("taken")
        )
        with_offset = join_lookup(new_versions, max_versions, ["model_name"], "left")
        self.versions.append(
            with_offset.withColumn(
                "version", F.col("version") + F.coalesce("taken", F.lit(0))
            ).drop("taken")
        )
        self._add_models()
        model_info = self.versions.read().select(
            "model_name", "version", "version_name", "repo"
        )
        self.model_info.append_absent(model_info, ["model_name", "version"])

    def register_if_better(self, runs: DataFrame) -> None:
        """Record a decision for each new run, and register those that outperform their model's latest version."""
        if self.decisions.exists():
            self._add_promoted_versions()
            runs = runs.join(self.decisions.read(), "experiment_id", "left_anti")
        self.decisions.append(
            decide_promotions(
                runs, get_latest_versions(self.versions.read_or_empty(VERSION_SCHEMA))
            )
        )
        self._add_promoted_versions()
        self._add_models()

    def listing(self) -> DataFrame:
        """Return all versions, each with the repo that its model was created from."""
        return join_lookup(
            self.versions.read().drop("repo"), self.models.read(), ["model_name"]
        )

    def decision_records(self) -> DataFrame:
        decision = F.when(F.col("promoted"), "yes").otherwise("no").alias("decision")
        return self.decisions.read().select(
            "experiment_id",
            "model_name",
            "metric",
            "previous_metric",
            decision,
            "version",
        )

    def find_version(self, model_name: str, version_name: str | None = None) -> dict:
        """Return the first version named ``version_name``, or the latest if omitted. Raise LookupError if not found."""
        versions = self.versions.read().filter(F.col("model_name") == model_name)
        if version_name is None:
            row = versions.orderBy(F.desc("version")).first()
        else:
            row = (
                versions.filter(F.col("version_name") == version_name)
                .orderBy("version")
                .first()
            )
        if row is None:
            raise LookupError(
                f"model {model_name!r} has no version"
                + (f" named {version_name!r}" if version_name else "")
            )
        return row.asDict()

    def _add_promoted_versions(self) -> None:
        self.versions.append_absent(
            _to_version_rows(self.decisions.read().filter("promoted")),
            ["experiment_id"],
        )

    def _add_models(self) -> None:
        first_versions = self.versions.read().filter(F.col("version") == 1)
        self.models.append_absent(
            first_versions.select("model_name", F.col("repo").alias("model_repo")),
            ["model_name"],
        )
