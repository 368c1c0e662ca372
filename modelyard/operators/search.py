"""Hyperparameter search for softmax classifiers, with all trials sharing each pass over the data.

A pass is one round of least-squares boosting: the current residuals are regressed on the features, and
each trial adds that fit scaled by its learning rate. The regression needs only sums over the rows, so
its result doesn't depend on how they are partitioned. Underperforming trials are pruned by successive
halving (Jamieson and Talwalkar, 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import cross_entropy
from modelyard.functions.arrow_udfs import from_matrix, to_matrix
from modelyard.operators.scoring import LinearModel, predict_logits
from modelyard.plans.staging import stage

# The regression's ridge penalty, as a fraction of the features' mean square.
RIDGE_PENALTY = 0.25


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration, its model after ``passes`` over the data, and its validation ``loss``."""

    number: int
    learning_rate: float
    weight_decay: float
    model: LinearModel
    passes: int = 0
    loss: float | None = None


class TrainingSet:
    """Staged (features, label) rows and the second moments of their ``num_features`` features.

    With ``pack``, the rows are staged here instead, as serialised Arrow batches. This suits rows with few
    features, where the per-row read overhead exceeds the cost of the training pass itself.
    """

    def __init__(self, examples: DataFrame, num_features: int, *, pack: bool = False):
        self._examples = examples.select("features", "label")
        self._is_packed = pack
        if pack:
            self._examples = stage(
                self._examples.mapInArrow(_serialise_batches, "batch binary")
            )
        self._inputs = num_features + 1
        moments = self._mean_products(lambda inputs, labels: inputs, self._inputs)
        # Avoid ``solve``: some OpenBLAS builds deadlock in a threaded LU after a fork, such as when Spark starts.
        eigvals, eigvecs = np.linalg.eigh(moments)
        self._inverse = (
            eigvecs
            / (eigvals + RIDGE_PENALTY * max(moments.trace(), 1) / self._inputs)
            @ eigvecs.T
        )

    def advance(self, trials: Sequence[Trial]) -> list[Trial]:
        """Train all trials for one more pass."""
        stacked_weights = np.hstack([trial.model.matrix for trial in trials])
        num_classes = len(trials[0].model.bias)

        def compute_residuals(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
            logits = (inputs @ stacked_weights).reshape(len(inputs), -1, num_classes)
            probabilities = np.exp(logits - logits.max(axis=2, keepdims=True))
            probabilities /= probabilities.sum(axis=2, keepdims=True)
            return (np.eye(num_classes)[labels, None] - probabilities).reshape(
                len(inputs), -1
            )

        # At a uniform distribution, a probability changes by 1 / num_classes per unit of its logit.
        updates = (
            num_classes
            * self._inverse
            @ self._mean_products(compute_residuals, stacked_weights.shape[1])
        )

        def apply_update(trial: Trial, update: np.ndarray) -> Trial:
            matrix = (
                1 - trial.weight_decay
            ) * trial.model.matrix + trial.learning_rate * update
            return replace(
                trial,
                model=LinearModel.from_matrix(matrix),
                passes=trial.passes + 1,
                loss=None,
            )

        return list(map(apply_update, trials, np.hsplit(updates, len(trials))))

    def _mean_products(
        self,
        target_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        num_targets: int,
    ) -> np.ndarray:
        """Return the mean outer product of the inputs (with a leading constant 1) and the targets over all rows."""
        is_packed = self._is_packed

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums, num_rows = 0, 0
            for batch in _deserialise_batches(batches) if is_packed else batches:
                inputs = np.c_[np.ones(len(batch)), to_matrix(batch["features"])]
                sums = sums + inputs.T @ target_fn(inputs, batch["label"].to_numpy())
                num_rows = num_rows + len(batch)
            if num_rows:
                input_indices = np.arange(len(sums))
                counts = np.full(len(sums), num_rows)
                yield pa.record_batch(
                    {"input": input_indices, "rows": counts, "sums": from_matrix(sums)}
                )

        totals = (
            self._examples.mapInArrow(
                compute_partial_sums, "input bigint, rows bigint, sums array<double>"
            )
            .groupBy("input")
            .agg(
                F.sum("rows").alias("rows"),
                vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"),
            )
            .toArrow()
            .sort_by("input")
        )
        if not totals.num_rows:
            return np.zeros((self._inputs, num_targets))
        return to_matrix(totals["sums"].combine_chunks()) / totals["rows"][0].as_py()


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialised in batch["batch"]:
            yield from pa.ipc.open_stream(serialised.as_buffer())


def sample_log_uniform(
    low: float, high: float, count: int, rng: np.random.Generator
) -> list[float]:
    """Draw ``count`` distinct stratified samples, one from each equal interval of the range on a log scale."""
    quantiles = (rng.permutation(count) + rng.random(count)) / count
    return (low * (high / low) ** quantiles).tolist()


def with_trial_logits(examples: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Explode each example into one row per trial, replacing ``features`` with ``trial_no`` and ``logits``."""
    stacked_model = LinearModel.from_matrix(
        np.hstack([trial.model.matrix for trial in trials])
    )
    num_classes = len(trials[0].model.bias)
    other_cols = [name for name in examples.columns if name != "features"]
    scored = examples.select(
        *other_cols, predict_logits(stacked_model, F.col("features")).alias("all")
    )
    exploded = scored.select(
        "*",
        F.posexplode(F.lit([trial.number for trial in trials])).alias(
            "slot", "trial_no"
        ),
    )
    return exploded.select(
        *other_cols,
        "trial_no",
        F.slice("all", F.col("slot") * num_classes + 1, num_classes).alias("logits"),
    )


def compute_validation_losses(
    examples: DataFrame, trials: Sequence[Trial]
) -> dict[int, float]:
    """Return each trial's mean cross-entropy over (features, label) rows."""
    scored = with_trial_logits(examples.select("features", "label"), trials)
    return dict(
        scored.groupBy("trial_no")
        .agg(F.avg(cross_entropy(F.col("logits"), F.col("label"))))
        .take(len(trials))
    )


def successive_halving(
    training_set: TrainingSet,
    trials: Sequence[Trial],
    validate: Callable[[Sequence[Trial]], Mapping[int, float]],
    rungs: Sequence[int],
    reduction_factor: int = 4,
) -> list[Trial]:
    """Train up to each pass count in ``rungs``, validate, and keep the best ``1/reduction_factor`` of the trials.

    ``validate`` returns a loss per trial number. The result holds a snapshot of every trial at every validation.
    """
    history = []
    for passes in rungs:
        while trials[0].passes < passes:
            trials = training_set.advance(trials)
        losses = validate(trials)
        trials = sorted(
            (replace(trial, loss=losses[trial.number]) for trial in trials),
            key=_trial_sort_key,
        )
        history += trials
        trials = trials[: max(1, len(trials) // reduction_factor)]
    return history


def select_best_trial(history: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest loss among those trained for the most passes."""
    return min(history, key=_trial_sort_key)


def get_final_results(history: Sequence[Trial]) -> list[Trial]:
    """Return the last snapshot of each trial."""
    return list({trial.number: trial for trial in history}.values())


def _trial_sort_key(trial: Trial) -> tuple:
    return -trial.passes, trial.loss, trial.number
