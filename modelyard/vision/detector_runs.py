"""Named detector training runs, each trained from scratch or fine-tuned from an earlier run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.scoring import LinearModel
from modelyard.operators.search import Trial
from modelyard.plans.staging import stage
from modelyard.sources.exports import write_json
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_literal_df
from modelyard.sources.versioned import VersionedTable
from modelyard.versioning.snapshots import SNAPSHOT_KEY, SnapshotReadResult
from modelyard.vision.detector import (
    FINE_TUNING_LR_DIVISOR,
    ValidationSet,
    build_training_set,
    create_untrained_model,
    filter_valid_images,
)
from modelyard.vision.precision import average_precision, match_boxes

PASSES = 8
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.001
_MODEL_NAME = "detector"


class UnknownRunError(LookupError):
    """Raised when no saved run has the requested name."""


@dataclass(frozen=True)
class Run:
    """A run's best checkpoint, its number of training images, and the name of its parent run, if any."""

    name: str
    model: LinearModel
    train_photos: int
    started_from: str | None


class DetectorRunStore:
    """Stores one directory per run: the ``detector`` table and the ``checkpoints``, ``refused`` and ``left_out`` exports."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def load(self, name: str) -> Run:
        """Load the latest saved version of the named run."""
        if not self._table(name).exists():
            available_runs = [
                run_name
                for run_name in HadoopDirectory(self._spark, self._path).names()
                if self._table(run_name).exists()
            ]
            raise UnknownRunError(
                f"{self._path} holds no run {name!r}, only {available_runs}"
            )
        weights_df = self._table(name).read()
        metadata = weights_df.select("train_photos", "started_from").first()
        return Run(name, LinearModel.from_table(weights_df, _MODEL_NAME), *metadata)

    def train(
        self,
        name: str,
        snapshots: SnapshotReadResult,
        validation: ValidationSet,
        parent_run: Run | None = None,
    ) -> None:
        """Train on snapshots read using ``with_regions``, and save the checkpoint with the best validation mAP.

        Fine-tuning from ``parent_run`` uses a lower learning rate. With no valid images, the initial model is saved.
        """
        run_dir = f"{self._path}/{name}"
        images = snapshots.rows
        write_json(snapshots.refused, f"{run_dir}/refused")
        errors_df = images.select(
            *SNAPSHOT_KEY, "path", "row_no", "key", F.col("problem").alias("reason")
        )
        write_json(errors_df.filter(F.col("reason").isNotNull()), f"{run_dir}/left_out")

        trial = Trial(0, LEARNING_RATE, WEIGHT_DECAY, create_untrained_model())
        num_images = filter_valid_images(images).count()
        if parent_run is not None:
            trial = replace(
                trial,
                model=parent_run.model,
                learning_rate=LEARNING_RATE / FINE_TUNING_LR_DIVISOR,
            )
        checkpoints = (
            _train_checkpoints(images, trial) if num_images else {0: trial.model}
        )
        mean_aps = validation.mean_precisions(checkpoints)
        best_epoch = max(
            checkpoints, key=lambda epoch: (mean_aps.get(epoch, 0.0), epoch)
        )
        checkpoint_rows = [
            (epoch, mean_aps.get(epoch), epoch == best_epoch) for epoch in checkpoints
        ]
        schema = "passes int, mean_ap double, best boolean"
        write_json(
            create_literal_df(self._spark, checkpoint_rows, schema),
            f"{run_dir}/checkpoints",
        )

        metadata = {
            "train_photos": F.lit(num_images),
            "started_from": F.lit(parent_run and parent_run.name).cast("string"),
        }
        self._table(name).overwrite(
            checkpoints[best_epoch]
            .to_table(self._spark, _MODEL_NAME)
            .withColumns(metadata)
        )

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/{name}/{_MODEL_NAME}")


def evaluate_runs(runs: Sequence[Run], validation: ValidationSet) -> DataFrame:
    """Return each run's prediction for each validation image, with its true positive count and the run's ``mean_ap``."""
    predictions_df = validation.judged(
        {run_no: run.model for run_no, run in enumerate(runs, 1)}
    )
    matched_df = stage(match_boxes(predictions_df, keep=["prediction"]))
    # Small enough to broadcast: one row per run.
    mean_ap_df = F.broadcast(
        average_precision(matched_df.drop("prediction"))
        .select("model", "mean_ap")
        .distinct()
    )
    return matched_df.join(mean_ap_df, "model", "left").select(
        F.col("model").alias("run_no"),
        F.col("image_key").alias("key"),
        F.element_at(F.lit([run.train_photos for run in runs]), F.col("model"))
        .cast("bigint")
        .alias("train_photos"),
        F.size("target_labels").alias("targets"),
        "prediction",
        F.size(F.filter("matches", lambda box: box.true_positive)).alias(
            "true_positives"
        ),
        "mean_ap",
    )


def _train_checkpoints(images: DataFrame, trial: Trial) -> dict[int, LinearModel]:
    training_set = build_training_set(images)
    checkpoints = {}
    while trial.passes < PASSES:
        (trial,) = training_set.advance([trial])
        checkpoints[trial.passes] = trial.model
    return checkpoints
