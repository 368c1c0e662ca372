"""Evaluation jobs for sentiment models, based on the ``eval_logits`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.evaluation import classification
from modelyard.language.phrases import SENTIMENTS
from modelyard.sources.tables import read_table


def _examples(spark: SparkSession, data: str) -> DataFrame:
    return classification.score_examples(
        read_table(spark, data, "eval_logits"), len(SENTIMENTS)
    )


def classification_report(spark: SparkSession, data: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each validation pass."""
    return classification.compute_class_metrics(_examples(spark, data), SENTIMENTS)


def validation_accuracy(
    spark: SparkSession, data: str, batch_size: int = classification.BATCH_SIZE
) -> DataFrame:
    """Report each validation pass's overall accuracy and the batch-averaged accuracy that a training loop logs."""
    return classification.accuracy(_examples(spark, data), batch_size)


def validation_by_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Break down each validation pass by annotator agreement to distinguish model error from label noise."""
    return classification.compute_metrics_by_agreement(_examples(spark, data))


def validation_loss(
    spark: SparkSession, data: str, batch_size: int = classification.BATCH_SIZE
) -> DataFrame:
    """Report each validation pass's unweighted, class-weighted and batch-averaged class-weighted cross-entropy."""
    return classification.loss(_examples(spark, data), batch_size)


def best_epochs(
    spark: SparkSession, data: str, batch_size: int = classification.BATCH_SIZE
) -> DataFrame:
    """Flag the epochs with each experiment's lowest loss so far, and the epoch whose checkpoint is kept."""
    return classification.mark_best_epochs(validation_loss(spark, data, batch_size))
