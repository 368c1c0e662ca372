"""Entry points that run each streaming job until it has processed all available input.

Rerunning a job with the same ``output`` processes only the files added since the last run. Jobs
process about ``batch_bytes`` of input at a time, which does not affect the results. To run a job
continuously, call ``start(stream, every=...)`` on its class instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.language.sentiment import SentenceScorer
from modelyard.monitoring.api import API_JOB
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule
from modelyard.operators.scoring import Model
from modelyard.plans.staging import resolve_output_folder
from modelyard.serving import drift
from modelyard.sources.tables import BATCH_BYTES, read_table, stream_table
from modelyard.sources.versioned import VersionedTable
from modelyard.streaming.commits import CommitRunsJob
from modelyard.streaming.deployments import (
    DeployGateJob,
    DeploymentUpdateJob,
    read_model_info_stream,
    publish_model_info,
)
from modelyard.streaming.metrics import RequestRatesJob, SampleIngestJob
from modelyard.streaming.requests import BatchMonitor, SentimentCountsJob


def commit_runs_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Trigger a run for each incoming commit that changed data, and return the ledger of all commits."""
    runs_job = CommitRunsJob(
        spark, resolve_output_folder(spark, output, "commit_runs"), batch_bytes
    )
    runs_job.catch_up(stream_table(spark, data, "repo_files", batch_bytes=None))
    return runs_job.ledger.read()


def metric_ingest_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    rules: tuple[RelabelRule, ...] = DEFAULT_RULES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest scraped samples, quarantining those over two minutes late, and return all stored samples."""
    ingest_job = SampleIngestJob(
        spark, resolve_output_folder(spark, output, "sample_ingest"), rules
    )
    ingest_job.catch_up(stream_table(spark, data, "metric_samples", batch_bytes))
    return ingest_job.series.samples()


def api_rate_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    job: str = API_JOB,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update and return each endpoint's one-minute and five-minute request and error rates."""
    rates_job = RequestRatesJob(
        spark, resolve_output_folder(spark, output, "request_rates"), job, batch_bytes
    )
    rates_job.catch_up(stream_table(spark, data, "metric_samples", batch_bytes=None))
    return rates_job.current()


def deploy_gate_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Check whether each finished run improves on its model's best metric, and return all deployment decisions."""
    gate_job = DeployGateJob(
        spark, resolve_output_folder(spark, output, "deploy_gate"), batch_bytes
    )
    gate_job.catch_up(stream_table(spark, data, "experiments", batch_bytes=None))
    return gate_job.decisions.read()


def deploy_cascade_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Publish model-info records for finished runs, then update and return the current deployments."""
    output_dir = resolve_output_folder(spark, output, "deploy_cascade")
    publish_model_info(
        stream_table(spark, data, "experiments", batch_bytes, wide=True), output_dir
    ).awaitTermination()
    deployment_job = DeploymentUpdateJob(spark, output_dir)
    deployment_job.catch_up(read_model_info_stream(spark, output_dir, batch_bytes))
    return deployment_job.current()


def sentiment_counts_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    model: Model | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming texts and return each model's counts of positive, negative and neutral responses."""
    scorer = SentenceScorer.from_table(read_table(spark, data, "model_weights"), model)
    counts_job = SentimentCountsJob(
        spark, resolve_output_folder(spark, output, "sentiment_counts"), scorer
    )
    counts_job.catch_up(
        stream_table(spark, data, "serving_requests", batch_bytes, wide=True)
    )
    return counts_job.shares()


def _load_reference_instances(
    spark: SparkSession, data: str, reference_end: datetime
) -> DataFrame:
    return drift.get_reference_instances(
        read_table(spark, data, "serving_requests", wide=True), reference_end
    )


def _run_monitor(
    spark: SparkSession,
    data: str,
    output_dir: str,
    evaluate_fn: Callable[[DataFrame], DataFrame],
    start_time: datetime,
    batch_bytes: int,
) -> DataFrame:
    monitor = BatchMonitor(
        spark, output_dir, evaluate_fn, start_time, slice_bytes=batch_bytes
    )
    monitor.catch_up(stream_table(spark, data, "serving_requests", batch_bytes=None))
    return monitor.results.read()


def request_drift_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    reference_end: datetime = drift.REFERENCE_END,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Test each batch of four requests to a model for drift against the stored ``reference`` table."""
    output_dir = resolve_output_folder(spark, output, "request_drift")
    reference = VersionedTable(spark, f"{output_dir}/reference").read_or_create(
        lambda: drift.count_feature_values(
            _load_reference_instances(spark, data, reference_end)
        )
    )
    evaluate_fn = partial(drift.summarise_batch_drift, reference=reference)
    return _run_monitor(
        spark, data, output_dir, evaluate_fn, reference_end, batch_bytes
    )


def request_outlier_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    reference_end: datetime = drift.REFERENCE_END,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flag outliers among incoming instances using the mean and covariance stored in the ``detector`` table."""
    output_dir = resolve_output_folder(spark, output, "request_outliers")
    moments = VersionedTable(spark, f"{output_dir}/detector").read_or_create(
        lambda: drift.compute_moments(
            _load_reference_instances(spark, data, reference_end)
        )
    )
    detector = drift.OutlierDetector.from_moments(moments)
    evaluate_fn = partial(drift.score_outliers, detector=detector)
    return _run_monitor(
        spark, data, output_dir, evaluate_fn, reference_end, batch_bytes
    )
