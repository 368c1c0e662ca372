"""Object detection metrics: true positives, precision-recall curves and average precision.

Evaluation inputs have one row per (model, image_key) with ``boxes`` and ``targets``. Matching is done within each row.
Each class's boxes are ranked with a range-partitioned sort, so a skewed class is still spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax, let
from modelyard.functions.boxes import iou
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    rank_marked_rows,
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
    with_sequence,
)
from modelyard.operators.sampling import random_bits
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage
from modelyard.vision.annotations import class_name
from modelyard.vision.detections import IMAGE_KEY

CLASS_KEY = ("model", "label")
MATCH_IOU_THRESHOLD = 0.5
_BIN_KEY = [*CLASS_KEY, "bin"]
_NUM_PIVOTS = 64


def join_ground_truth(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Join predictions to their ground-truth targets, dropping images without a valid annotation."""
    ground_truth = annotations.filter(F.col("targets").isNotNull()).select(
        "image_key", "targets"
    )
    return predictions.join(ground_truth, "image_key")


def best_target(box: Column, *fields: str) -> Column:
    """Return a struct of the box's ``fields``, ``best_target`` (its highest-IoU target's index) and ``best_iou``."""
    return let(
        F.transform("targets", lambda target: iou(box, target)),
        lambda ious: F.struct(
            *[box[name].alias(name) for name in fields],
            argmax(ious).alias("best_target"),
            F.array_max(ious).alias("best_iou"),
        ),
    )


def match_boxes(
    eval_df: DataFrame, least_iou: float = MATCH_IOU_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Match boxes to targets, returning ``matches`` (one per box), ``target_labels`` and the ``keep`` columns per image.

    A box is assigned to its highest-IoU target if the IoU is at least ``least_iou`` and any target in the image
    has the box's label. The first box assigned to a target is a true positive.
    IoUs are not recomputed if the boxes already have the fields added by ``best_target``.
    """
    box_fields = ("box_no", "label", "score")

    def assign_target(box: Column) -> Column:
        return F.when(
            (box.best_iou >= least_iou) & F.array_contains("targets.label", box.label),
            box.best_target,
        )

    def build_match(box: Column, is_first_match: Column) -> Column:
        fields = [
            box[name].alias(name) for name in (*box_fields, "best_target", "best_iou")
        ]
        return F.struct(*fields, is_first_match.alias("true_positive"))

    def flag_true_positives(boxes: Column) -> Column:
        return let(
            F.transform(boxes, assign_target),
            lambda assignments: F.transform(
                boxes,
                lambda box, i: build_match(
                    box, F.array_position(assignments, assignments[i]).eqNullSafe(i + 1)
                ),
            ),
        )

    if "best_target" in eval_df.schema["boxes"].dataType.elementType.names:
        matches = flag_true_positives(F.col("boxes"))
    else:
        matches = let(
            F.transform("boxes", lambda box: best_target(box, *box_fields)),
            flag_true_positives,
        )
    return eval_df.select(
        *IMAGE_KEY,
        matches.alias("matches"),
        F.col("targets.label").alias("target_labels"),
        *keep,
    )


def explode_matches(matched: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per predicted box."""
    return matched.select(*IMAGE_KEY, F.inline_outer("matches")).filter(
        F.col("box_no").isNotNull()
    )


def _stage_match_results(matched: DataFrame) -> DataFrame:
    pruned_matches = F.transform(
        "matches", lambda box: box.dropFields("best_target", "best_iou")
    )
    return stage(matched.withColumn("matches", pruned_matches))


def _compute_class_totals(matched: DataFrame) -> DataFrame:
    """Count ``targets``, ``predictions`` and ``hits`` (true positives) for each class that has targets."""
    boxes = F.transform(
        "matches",
        lambda box: F.struct(box.label.alias("label"), box.true_positive.alias("hit")),
    )
    targets = F.transform(
        "target_labels",
        lambda label: F.struct(label.alias("label"), F.lit(None).alias("hit")),
    )
    totals = (
        matched.select("model", F.inline(F.concat(boxes, targets)))
        .groupBy(*CLASS_KEY)
        .agg(
            F.count_if(F.col("hit").isNull()).alias("targets"),
            F.count("hit").alias("predictions"),
            F.count_if("hit").alias("hits"),
        )
    )
    return totals.filter(F.col("targets") > 0)


def _build_ranking_spec(
    boxes: DataFrame,
) -> tuple[DataFrame, Sequence[str], Sequence[str | Column]]:
    """Return the rows to rank, the partition columns and the sort order."""
    projected = boxes.select(
        *CLASS_KEY, "image_key", "box_no", "score", "true_positive"
    )
    return projected, CLASS_KEY, [F.desc("score"), "image_key", "box_no"]


def _rank_boxes(boxes: DataFrame) -> DataFrame:
    """Add each box's ``rank`` within its class and the cumulative ``true_positives`` and ``precision``."""
    ordered = with_sequence(*_build_ranking_spec(boxes))
    tp_count = running_sum(F.col("true_positive").cast("int"))
    ranked = with_running_aggregates(
        ordered,
        CLASS_KEY,
        keep_blocks=True,
        rank=running_count(),
        true_positives=tp_count,
    )
    return ranked.withColumn("precision", F.col("true_positives") / F.col("rank"))


def _with_precision_envelope(ranked: DataFrame) -> DataFrame:
    return with_running_aggregates(
        ranked, CLASS_KEY, backwards=True, envelope=running_max(F.col("precision"))
    )


def _sum_precision_envelope(boxes: DataFrame) -> DataFrame:
    # Precision peaks at true positives, so false positives can't raise the envelope.
    tp_ranks = rank_marked_rows(*_build_ranking_spec(boxes), F.col("true_positive"))
    precisions = F.transform(
        "ranks", lambda rank, i: (F.col("marked_before") + i + 1) / rank
    )
    blocks = stage(tp_ranks.select(*CLASS_KEY, "block", precisions.alias("precisions")))
    suffix_max = running_max(F.array_max("precisions"), inclusive=False)
    blocks = with_running_aggregates(
        blocks, CLASS_KEY, "block", backwards=True, later_peak=suffix_max
    )

    def accumulate(acc: Column, precision: Column) -> Column:
        peak = F.greatest(acc.peak, precision)
        return F.struct(peak.alias("peak"), (acc.total + peak).alias("total"))

    initial = F.struct(F.col("later_peak").alias("peak"), F.lit(0.0).alias("total"))
    block_sum = F.aggregate(F.reverse("precisions"), initial, accumulate).total
    return blocks.groupBy(*CLASS_KEY).agg(F.sum(block_sum).alias("envelope_sum"))


def _with_mean_ap(class_metrics: DataFrame) -> DataFrame:
    return class_metrics.withColumn(
        "mean_ap", F.avg("ap").over(Window.partitionBy("model"))
    )


def compute_pr_curves(matched: DataFrame) -> DataFrame:
    """Compute the precision-recall curve of every class that has targets, with one point per box."""
    matched = _stage_match_results(matched)
    points = join_lookup(
        _with_precision_envelope(_rank_boxes(explode_matches(matched))),
        broadcast_if_small(_compute_class_totals(matched)),
        CLASS_KEY,
    )
    recall = (F.col("true_positives") / F.col("targets")).alias("recall")
    return points.select(
        *CLASS_KEY,
        "rank",
        "image_key",
        "box_no",
        "score",
        "true_positives",
        "precision",
        recall,
        "envelope",
    )


def average_precision(matched: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and AP (area under the precision envelope) per class with targets, plus mAP."""
    matched = _stage_match_results(matched)
    class_stats = _compute_class_totals(matched).join(
        _sum_precision_envelope(explode_matches(matched)), list(CLASS_KEY), "left"
    )
    true_positives = F.col("hits")
    predictions = F.col("predictions")
    targets = F.col("targets")
    return _with_mean_ap(
        class_stats.fillna(0).select(
            *CLASS_KEY,
            class_name(),
            targets,
            predictions,
            (true_positives / F.greatest(predictions, F.lit(1))).alias("precision"),
            (true_positives / targets).alias("recall"),
            (2 * true_positives / (predictions + targets)).alias("f1"),
            (F.col("envelope_sum") / targets).alias("ap"),
        )
    )


def estimate_average_precision(
    matched: DataFrame, max_error: float = 0.01, bins: int = 4096
) -> DataFrame:
    """Estimate average precision to within ``max_error`` using a score histogram instead of a sort.

    Ranking each bin's true positives first or last gives upper and lower bounds on the exact value. If a class's
    bounds are too wide, e.g. because of tied scores, only the bins responsible are split at randomly sampled
    pivots and recounted, so no class ever needs a full sort.
    """
    matched = _stage_match_results(matched)
    totals = stage(
        _compute_class_totals(matched).withColumnRenamed("hits", "true_positives")
    )
    score_bin = F.floor(
        F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) * bins
    ).cast("int")
    sort_key = F.struct(0 - F.col("score"), "image_key", "box_no").alias("place")
    boxes = explode_matches(matched).select(
        *CLASS_KEY, F.array(-score_bin).alias("bin"), sort_key, "true_positive"
    )
    histogram = _build_score_histogram(boxes)
    max_width = 2 * max_error * (1 - 1e-9)
    while True:
        histogram = stage(_with_precision_bounds(histogram))
        class_bounds = stage(
            totals.join(
                _compute_area_bounds(histogram), list(CLASS_KEY), "left"
            ).fillna(0)
        )
        width = F.col("high") - F.col("low")
        unconverged = class_bounds.filter(width / F.col("targets") > max_width).select(
            *CLASS_KEY
        )
        # A class's bounds are never wider than the widest bounds of any of its bins.
        bins_to_split = histogram.filter(
            (F.col("hits") > 0) & (width > max_width)
        ).join(unconverged, list(CLASS_KEY), "left_semi")
        bins_to_split = broadcast_if_small(bins_to_split.select(*_BIN_KEY))
        if bins_to_split.isEmpty():
            break
        boxes = stage(
            _split_bins(stage(boxes.join(bins_to_split, _BIN_KEY, "left_semi")))
        )
        histogram = (
            histogram.drop("low", "high")
            .join(bins_to_split, _BIN_KEY, "left_anti")
            .unionByName(_build_score_histogram(boxes))
        )
    ap = ((F.col("low") + F.col("high")) / 2 / F.col("targets")).alias("ap")
    return _with_mean_ap(
        class_bounds.select(*CLASS_KEY, "targets", "predictions", "true_positives", ap)
    )


def _build_score_histogram(boxes: DataFrame) -> DataFrame:
    return boxes.groupBy(*_BIN_KEY).agg(
        F.count("*").alias("boxes"), F.count_if("true_positive").alias("hits")
    )


def _with_precision_bounds(histogram: DataFrame) -> DataFrame:
    """Bound the precision at each bin's last true positive: ``low`` if true positives rank last, ``high`` if first."""
    by_score_desc = Window.partitionBy(*CLASS_KEY).orderBy("bin")
    cum_tp = F.sum("hits").over(by_score_desc)
    cum_boxes = F.sum("boxes").over(by_score_desc)
    fp_in_bin = F.col("boxes") - F.col("hits")
    return histogram.withColumns(
        {"low": cum_tp / cum_boxes, "high": F.try_divide(cum_tp, cum_boxes - fp_in_bin)}
    )


def _compute_area_bounds(histogram: DataFrame) -> DataFrame:
    by_score_asc = Window.partitionBy(*CLASS_KEY).orderBy(F.desc("bin"))
    bound_cols = ("low", "high")
    envelopes = histogram.withColumns(
        {name: F.max(name).over(by_score_asc) for name in bound_cols}
    )
    return envelopes.groupBy(*CLASS_KEY).agg(
        *[F.sum(F.col("hits") * F.col(name)).alias(name) for name in bound_cols]
    )


def _split_bins(boxes: DataFrame) -> DataFrame:
    """Split each bin at randomly sampled pivot boxes by appending a sub-bin index. Each pivot gets its own sub-bin."""
    random_key = random_bits(0, ["bin", "place"])
    pivots = (
        boxes.groupBy(*_BIN_KEY, F.pmod(random_key, F.lit(_NUM_PIVOTS)))
        .agg(F.min_by("place", random_key).alias("pivot"))
        .groupBy(*_BIN_KEY)
        .agg(F.collect_list("pivot").alias("pivots"))
    )
    num_preceding_pivots = F.size(
        F.filter("pivots", lambda pivot: pivot < F.col("place"))
    )
    sub_bin = 2 * num_preceding_pivots + F.array_contains(
        "pivots", F.col("place")
    ).cast("int")
    return (
        join_lookup(boxes, pivots, _BIN_KEY)
        .withColumn("bin", F.array_append("bin", sub_bin))
        .drop("pivots")
    )


def build_metrics_records(class_metrics: DataFrame) -> DataFrame:
    """Convert the output of ``average_precision`` to one map per model, with keys 'mAP' and 'AP_<class>'."""
    per_class = F.sort_array(
        F.collect_list(F.struct(F.concat(F.lit("AP_"), "class_name"), "ap"))
    )
    record = F.map_concat(
        F.create_map(F.lit("mAP"), F.max("mean_ap")), F.map_from_entries(per_class)
    )
    return class_metrics.groupBy("model").agg(record.alias("metrics"))


def compare_models(
    eval_df: DataFrame,
    histogram: DataFrame,
    before: str,
    after: str,
    versions: Collection[int],
) -> DataFrame:
    """Compare two models' per-class AP on their common images, along with the object counts of each of ``versions``."""
    models_df = eval_df.filter(F.col("model").isin(before, after))
    common_images = models_df.withColumn(
        "models", F.count("*").over(Window.partitionBy("image_key"))
    ).filter(F.col("models") == 2)
    ap_by_class = (
        average_precision(match_boxes(common_images))
        .groupBy("class_name")
        .agg(
            F.max("targets").alias("targets"),
            *[
                F.max(F.when(F.col("model") == model, F.col("ap"))).alias(f"ap_{model}")
                for model in (before, after)
            ],
        )
    )
    object_counts = histogram.groupBy("class_name").agg(
        *[
            F.max(F.when(F.col("version") == version, F.col("objects"))).alias(
                f"objects_v{version}"
            )
            for version in versions
        ]
    )
    return ap_by_class.join(object_counts, "class_name", "right").fillna(0, ["targets"])
