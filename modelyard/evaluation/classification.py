"""Classification metrics per validation pass. A pass is one experiment's output for one epoch, and can be of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import float_divide, floor_divide
from modelyard.functions.arrays import all_finite, argmax, cross_entropy
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import with_positions

PASS = ("experiment_id", "epoch")
BATCH_SIZE = 64
# Relative tolerance for treating losses as tied. Differences caused by summation order are smaller than this.
_TIE_TOLERANCE = 1e-9


def score_examples(outputs: DataFrame, num_classes: int) -> DataFrame:
    """Deduplicate examples with a valid label and finite logits, adding the prediction ``guess`` and cross-entropy ``loss``."""
    logits, label = F.col("logits"), F.col("label")
    valid_outputs = outputs.filter(
        label.between(0, num_classes - 1)
        & (F.size(logits) == num_classes)
        & all_finite(logits)
    )
    score_columns = {"guess": argmax(logits), "loss": cross_entropy(logits, label)}
    return (
        valid_outputs.withColumns(score_columns)
        .drop("logits")
        .dropDuplicates([*PASS, "example_no"])
    )


def _is_correct() -> Column:
    return F.col("guess") == F.col("label")


def _assign_batches(examples: DataFrame, batch_size: int, *columns: str) -> DataFrame:
    """Select the keys and ``columns``, and assign a ``batch_no`` within each pass in ``example_no`` order."""
    numbered = with_positions(
        examples.select(*PASS, "example_no", *columns), PASS, ["example_no"]
    )
    return numbered.withColumn("batch_no", floor_divide(F.col("position"), batch_size))


def compute_class_metrics(
    examples: DataFrame, class_names: Sequence[str], keys: Sequence[str] = PASS
) -> DataFrame:
    """Compute precision, recall and F1 per pass and class (NaN for 0/0), along with each pass's accuracy."""
    class_counts = [
        F.struct(
            F.lit(name).alias("class_name"),
            F.count_if(F.col("label") == class_id).alias("support"),
            F.count_if(F.col("guess") == class_id).alias("guessed"),
            F.count_if(_is_correct() & (F.col("label") == class_id)).alias("correct"),
        )
        for class_id, name in enumerate(class_names)
    ]
    pass_stats = examples.groupBy(*keys).agg(
        F.array(*class_counts).alias("classes"),
        F.avg(_is_correct().cast("int")).alias("accuracy"),
    )
    precision = float_divide(F.col("correct"), F.col("guessed"))
    recall = float_divide(F.col("correct"), F.col("support"))
    return pass_stats.select(*keys, F.inline("classes"), "accuracy").select(
        *keys,
        "class_name",
        "support",
        "guessed",
        "correct",
        precision.alias("precision"),
        recall.alias("recall"),
        float_divide(2 * precision * recall, precision + recall).alias("f1"),
        "accuracy",
    )


def accuracy(examples: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute accuracy per pass, both over all examples and as the mean over consecutive batches."""
    batches = (
        _assign_batches(examples, batch_size, "label", "guess")
        .groupBy(*PASS, "batch_no")
        .agg(F.count("*").alias("size"), F.count_if(_is_correct()).alias("right"))
    )
    return batches.groupBy(*PASS).agg(
        F.sum("size").alias("examples"),
        F.sum("right").alias("correct"),
        F.count("*").alias("batches"),
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        F.avg(F.col("right") / F.col("size")).alias("batch_accuracy"),
    )


def compute_metrics_by_agreement(examples: DataFrame) -> DataFrame:
    """Compute accuracy and loss per pass and annotator agreement level."""
    return examples.groupBy(*PASS, "agree_level").agg(
        F.count("*").alias("examples"),
        F.avg(_is_correct().cast("int")).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )


def loss(examples: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute cross-entropy per pass: unweighted, weighted by inverse class frequency, and weighted and batch-averaged."""
    batched = _assign_batches(examples, batch_size, "label", "loss")
    class_sizes = batched.groupBy(*PASS, "label").agg(F.count("*").alias("class_size"))
    batch_class_stats = batched.groupBy(*PASS, "batch_no", "label").agg(
        F.count("*").alias("size"), F.sum("loss").alias("loss")
    )
    batch_class_stats = join_lookup(batch_class_stats, class_sizes, [*PASS, "label"])
    # The class weight is pass size / class size. Pass size cancels out of every weighted mean, so it is omitted.
    batches = batch_class_stats.groupBy(*PASS, "batch_no").agg(
        F.sum("size").alias("size"),
        F.sum("loss").alias("loss"),
        F.sum(F.col("size") / F.col("class_size")).alias("weight"),
        F.sum(F.col("loss") / F.col("class_size")).alias("weighted"),
    )
    return batches.groupBy(*PASS).agg(
        F.sum("size").alias("examples"),
        (F.sum("loss") / F.sum("size")).alias("loss"),
        (F.sum("weighted") / F.sum("weight")).alias("weighted_loss"),
        F.avg(F.col("weighted") / F.col("weight")).alias("batch_loss"),
    )


def mark_best_epochs(losses: DataFrame) -> DataFrame:
    """Flag epochs whose ``batch_loss`` matches the running minimum as ``is_best``, and the last of them as ``kept``."""
    # These window functions run on one row per epoch rather than per example, so partitions stay small.
    experiment_window = Window.partitionBy("experiment_id")
    epochs = losses.select(
        *PASS,
        "batch_loss",
        F.min("batch_loss")
        .over(experiment_window.orderBy("epoch"))
        .alias("best_so_far"),
    )
    epochs = epochs.withColumn(
        "is_best", F.col("batch_loss") <= F.col("best_so_far") * (1 + _TIE_TOLERANCE)
    )
    return epochs.withColumn(
        "kept",
        F.col("epoch")
        == F.max(F.when(F.col("is_best"), F.col("epoch"))).over(experiment_window),
    )
