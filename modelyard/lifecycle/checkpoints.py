"""Experiment checkpoints: metric extraction, best-checkpoint selection and retention.

Each experiment row stores its checkpoints in an array, so metrics and the top checkpoint are computed
within that row. This is stateless and needs no shuffle, so it runs unchanged on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelyard.functions.arrays import let, evaluate_once
from modelyard.functions.json_values import (
    at,
    boolean_at,
    get_member,
    number_at,
    parse_object,
    string_at,
)


@dataclass(frozen=True)
class RetentionPolicy:
    """How many checkpoints to keep: the best per experiment, the best per trial and the latest per trial."""

    experiment_best: int = 0
    trial_best: int = 1
    trial_latest: int = 1


DEFAULT_POLICY = RetentionPolicy()


def _deduplicate_by_uuid(checkpoints: Column) -> Column:
    with_uuid = F.filter(checkpoints, lambda checkpoint: checkpoint.uuid.isNotNull())
    keyed = F.transform(
        with_uuid,
        lambda checkpoint, i: F.struct(
            checkpoint.uuid.alias("uuid"), i, checkpoint.alias("entry")
        ),
    )
    return let(
        F.sort_array(keyed),
        lambda by_uuid: F.filter(
            by_uuid, lambda item, i: ~item.uuid.eqNullSafe(F.get(by_uuid, i - 1).uuid)
        ),
    ).entry


def _validation_metric(validation: Column, metric_name: Column) -> Column:
    """Extract a numeric metric from a validation record, whose section key may be snake_case or camelCase."""
    section = let(
        at(parse_object(validation), "$.metrics"),
        lambda metrics: F.coalesce(
            get_member(metrics, "validation_metrics"),
            get_member(metrics, "validationMetrics"),
        ),
    )
    return number_at(get_member(section, metric_name))


def _learning_rate() -> Column:
    return number_at(parse_object(F.col("hparams")), "$.learning_rate").alias(
        "learning_rate"
    )


def _with_search_metric(experiments: DataFrame) -> DataFrame:
    """Add the searcher's ``metric_name`` and direction, deduplicate checkpoints and add ``metric`` to each."""
    config = F.col("config")
    searcher_columns = {
        "metric_name": string_at(config, "$.searcher.metric"),
        "smaller_is_better": F.coalesce(
            boolean_at(config, "$.searcher.smaller_is_better"), F.lit(True)
        ),
    }
    checkpoints = F.transform(
        _deduplicate_by_uuid(F.col("checkpoints")),
        lambda entry: entry.withField(
            "metric", _validation_metric(entry.validation, F.col("metric_name"))
        ),
    )
    parsed = experiments.withColumn(
        "config", evaluate_once(parse_object(config))
    ).withColumns(searcher_columns)
    return parsed.withColumn("checkpoints", checkpoints)


def _checkpoint_sort_key(metric: Column, reported_at: Column, uuid: Column) -> Column:
    """Build a sort key that orders by best metric, breaking ties by earliest report time, then lowest uuid."""
    signed_metric = F.when(F.col("smaller_is_better"), metric).otherwise(-metric)
    return F.struct(
        metric.isNull(), signed_metric, reported_at.isNull(), reported_at, uuid
    )


def extract_checkpoint_metrics(experiments: DataFrame) -> DataFrame:
    """Return one row per experiment and checkpoint uuid, with the value of the experiment's search metric."""
    exploded = _with_search_metric(experiments).select(
        "experiment_id",
        "metric_name",
        "smaller_is_better",
        F.inline_outer("checkpoints"),
    )
    return exploded.filter(F.col("uuid").isNotNull()).select(
        "experiment_id",
        "uuid",
        "trial_id",
        "batches",
        "reported_at",
        "metric_name",
        "smaller_is_better",
        "metric",
        _learning_rate(),
    )


def with_top_checkpoint(experiments: DataFrame) -> DataFrame:
    """Add the columns of each experiment's best checkpoint, dropping experiments where no checkpoint has a metric."""
    candidates = F.transform(
        F.filter("checkpoints", lambda entry: entry.metric.isNotNull()),
        lambda entry: F.struct(
            _checkpoint_sort_key(entry.metric, entry.reported_at, entry.uuid),
            entry.alias("entry"),
        ),
    )

    def select_best(entries: Column) -> Column:
        return F.array_min(entries).entry.withField(
            "candidates", F.size(entries).cast("bigint")
        )

    best = F.array_compact(F.array(let(candidates, select_best)))
    passthrough_cols = [
        name for name in experiments.columns if name not in ("config", "checkpoints")
    ]
    with_best = _with_search_metric(experiments).select(
        *passthrough_cols, "metric_name", "smaller_is_better", F.inline(best)
    )
    return with_best.select(
        *passthrough_cols,
        "uuid",
        "trial_id",
        "metric_name",
        "smaller_is_better",
        "metric",
        _learning_rate(),
        "candidates",
    )


def get_top_checkpoints(experiments: DataFrame) -> DataFrame:
    """Return the best checkpoint of each experiment, regardless of experiment state."""
    return with_top_checkpoint(
        experiments.select("experiment_id", "config", "checkpoints")
    )


def get_finished_runs(experiments: DataFrame) -> DataFrame:
    """Return completed experiments eligible for registration: those with a model name, end time and top checkpoint."""
    is_finished = (
        (F.col("state") == "COMPLETED")
        & F.col("model_name").isNotNull()
        & F.col("ended_at").isNotNull()
    )
    return with_top_checkpoint(experiments.filter(is_finished)).select(
        "model_name",
        "experiment_id",
        "repo",
        "commit_id",
        "ended_at",
        "uuid",
        "metric",
        "smaller_is_better",
    )


def apply_retention_policy(
    checkpoints: DataFrame, policy: RetentionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Flag the rows of ``extract_checkpoint_metrics`` that the policy retains. A null metric never ranks as best."""
    # Window partitions are bounded: each holds at most one experiment's checkpoints, which already fit in one row.
    experiment_window = Window.partitionBy("experiment_id")
    trial_window = Window.partitionBy("experiment_id", "trial_id")
    sort_key = _checkpoint_sort_key(
        F.col("metric"), F.col("reported_at"), F.col("uuid")
    )
    recency_window = trial_window.orderBy(
        F.col("reported_at").desc_nulls_last(),
        F.col("batches").desc_nulls_last(),
        "uuid",
    )

    def is_top_n(window: WindowSpec, n: int) -> Column:
        if not n:
            return F.lit(False)
        return F.col("metric").isNotNull() & (
            F.row_number().over(window.orderBy(sort_key)) <= n
        )

    trial_best = is_top_n(trial_window, policy.trial_best)
    trial_latest = F.row_number().over(recency_window) <= policy.trial_latest
    return checkpoints.select(
        "experiment_id",
        "uuid",
        "trial_id",
        trial_best.alias("trial_best"),
        trial_latest.alias("trial_latest"),
        (
            trial_best
            | trial_latest
            | is_top_n(experiment_window, policy.experiment_best)
        ).alias("keep"),
    )
