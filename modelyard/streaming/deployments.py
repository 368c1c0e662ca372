"""Streaming jobs that gate and update deployments as training runs finish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.lifecycle.checkpoints import get_finished_runs
from modelyard.lifecycle.registry import RUN_ORDER
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    running_min,
    with_running_aggregates,
    with_sequence,
)
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.staging import stage
from modelyard.sources.tables import BATCH_BYTES, create_empty_df
from modelyard.streaming.microbatch import MicroBatchJob, start_query
from modelyard.streaming.ordered import OrderedJob, Slice
from modelyard.streaming.state import reduce_by_key

DETECTOR_NAME_LENGTH = 5
MODEL_INFO_SCHEMA = "model_name string, ended_at timestamp, experiment_id bigint, version_name string, repo string, uuid string"
DEPLOYMENT_SCHEMA = (
    "model_name string, experiment_id bigint, version_name string, repo string, uuid string, "
    "detector_name string, rollouts bigint"
)


class DeployGateJob(OrderedJob):
    """Deploys a run only if its metric is the lowest so far for its model, processing runs by end time.

    The state stores each model's lowest metric. Decisions are appended to the ``decisions`` table, and each new
    minimum is written to ``best``. Decisions are final, so a late-arriving run must also beat any later runs that
    were already evaluated.
    """

    order = "ended_at"

    def __init__(
        self, spark: SparkSession, output_dir: str, slice_bytes: int = BATCH_BYTES
    ):
        super().__init__(spark, output_dir, slice_bytes)
        self.decisions, self.best = self.table("decisions"), self.table("best")
        self._bests = self.state(
            "bests", reduce_by_key(["model_name"], _merge_best_metric)
        )

    def process(self, batch_slice: Slice) -> None:
        finished_runs = stage(
            get_finished_runs(repartition_if_small(batch_slice.rows)).select(
                "model_name", *RUN_ORDER, "metric"
            )
        )
        previous_state = self._bests.ask(
            _best_metrics(finished_runs), batch_slice.number
        )
        runs = with_sequence(finished_runs, ["model_name"], RUN_ORDER)
        runs_with_best = with_running_aggregates(
            runs,
            ["model_name"],
            best_in_slice=running_min(F.col("metric"), inclusive=False),
        )
        last_best = F.least("best_in_slice", "best_metric")
        decision = F.when(last_best <= F.col("metric"), "failure").otherwise("deploy")
        decisions = join_lookup(
            runs_with_best, previous_state, ["model_name"], "left"
        ).select(
            "experiment_id",
            "model_name",
            "metric",
            last_best.alias("last_best"),
            decision.alias("decision"),
        )
        self.decisions.write(decisions, batch_slice.number)
        deployed_runs = self.decisions.read_batch(batch_slice.number).filter(
            F.col("decision") == "deploy"
        )
        self.best.write(_best_metrics(deployed_runs), batch_slice.number)


def _best_metrics(runs: DataFrame) -> DataFrame:
    return runs.groupBy("model_name").agg(F.min("metric").alias("best_metric"))


def _merge_best_metric(state: dict, update: dict) -> dict:
    return {"best_metric": min(state["best_metric"], update["best_metric"])}


def publish_model_info(
    experiments: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write a ``model_info`` record for each finished run with a commit ID (first stage of the cascade)."""
    runs = get_finished_runs(experiments.filter(F.col("commit_id").isNotNull()))
    records = runs.select(
        "model_name",
        *RUN_ORDER,
        F.col("commit_id").alias("version_name"),
        "repo",
        "uuid",
    )
    writer = records.writeStream.format("parquet").option(
        "path", f"{output_dir}/model_info"
    )
    return start_query(writer, f"{output_dir}/model_info_progress", trigger_interval)


def read_model_info_stream(
    spark: SparkSession, output_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the records committed by ``publish_model_info`` as a stream."""
    reader = spark.readStream.schema(MODEL_INFO_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{output_dir}/model_info")


class DeploymentUpdateJob(MicroBatchJob):
    """Upserts each model's latest record into ``deployments``, even if it arrives late (second cascade stage)."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.deployments = self.table("deployments")

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct(*RUN_ORDER, "version_name", "repo", "uuid")
        ).alias("newest")
        models = stream.groupBy("model_name").agg(
            latest_record, F.count("*").alias("rollouts")
        )
        detector_name = F.substring(
            "newest.version_name", 1, DETECTOR_NAME_LENGTH
        ).alias("detector_name")
        return models.select("model_name", "newest.*", detector_name, "rollouts").drop(
            "ended_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging materializes the batch, so its state is committed even when a replay skips the write.
        self.deployments.write(stage(batch_df), batch_id)

    def current(self) -> DataFrame:
        if not self.deployments.holds(0):
            return create_empty_df(self.spark, DEPLOYMENT_SCHEMA)
        return self.deployments.current(["model_name"])
