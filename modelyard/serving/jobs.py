"""Serving jobs over the ``serving_requests``, ``model_weights`` and ``experiments`` tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from modelyard.language.sentiment import SentenceScorer
from modelyard.lifecycle.checkpoints import get_finished_runs
from modelyard.lifecycle.registry import assign_versions
from modelyard.operators.scoring import LinearModel, Model
from modelyard.plans.staging import stage
from modelyard.serving import drift, payloads, replies
from modelyard.sources.tables import read_table
from modelyard.vision.inference import ImageClassifier, ImageModel


def _read_requests(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "serving_requests", wide=True)


def _load_model(spark: SparkSession, data: str, model_name: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, data, "model_weights"), model_name)


def request_payloads(spark: SparkSession, data: str) -> DataFrame:
    """Validate each logged request's JSON body against its task's schema and report the payload size."""
    return payloads.validate_requests(_read_requests(spark, data))


def digit_request_scoring(
    spark: SparkSession, data: str, model: Model | None = None
) -> DataFrame:
    """Replay the digit requests through a model; malformed requests are kept with a null prediction."""
    return replies.predict_digit_responses(
        _read_requests(spark, data), model or _load_model(spark, data, "digits")
    )


def pet_request_scoring(
    spark: SparkSession, data: str, classifier: ImageModel | None = None
) -> DataFrame:
    """Replay the pet requests through a model, returning '???' for unreadable input."""
    classifier = classifier or ImageClassifier(_load_model(spark, data, "pets"))
    return replies.predict_pet_responses(_read_requests(spark, data), classifier)


def sentiment_replies(
    spark: SparkSession, data: str, model: Model | None = None
) -> DataFrame:
    """Reconstruct the sentiment service's response to each text, which covers its last chunk of up to five sentences."""
    scorer = SentenceScorer.from_table(read_table(spark, data, "model_weights"), model)
    return replies.predict_sentiment_responses(_read_requests(spark, data), scorer)


def request_version_lookup(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each request to a registered model version and checkpoint, as of the time it was received."""
    versions = stage(
        assign_versions(
            get_finished_runs(read_table(spark, data, "experiments", wide=True))
        )
    )
    return replies.resolve_versions(
        read_table(spark, data, "serving_requests"), versions
    )


def request_drift_batches(
    spark: SparkSession,
    data: str,
    reference_end: datetime = drift.REFERENCE_END,
    batch_size: int = drift.REQUESTS_PER_BATCH,
) -> DataFrame:
    """Test each model's request batches for per-feature drift against the requests before ``reference_end``."""
    requests = _read_requests(spark, data)
    reference = stage(
        drift.count_feature_values(
            drift.get_reference_instances(requests, reference_end)
        )
    )
    batches = drift.assign_complete_batches(
        drift.with_arrival_positions(
            drift.get_monitored_requests(requests, reference_end)
        ),
        batch_size,
    )
    return drift.run_drift_tests(batches, reference)
