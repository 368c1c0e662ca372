"""Tune the null-odds threshold above which a model predicts no answer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.answering.grading import score_answers
from modelyard.answering.spans import NO_ANSWER, choose_answers
from modelyard.operators.ordering import (
    running_count,
    running_sum,
    with_running_aggregates,
    with_sequence,
)
from modelyard.plans.staging import stage

_F1_TOLERANCE = 1e-9
# Sum scores as decimals so that accumulated rounding error can't bias the choice of threshold on large datasets.
_EXACT_DECIMAL_TYPE = "decimal(20,18)"
_METRIC_COLUMNS = ("exact", "f1")


def threshold_curve(questions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute exact match and F1 for ``questions`` (question_id, answers) at every candidate threshold.

    The thresholds are negative infinity, 0 and each question's null odds. A question is scored with the empty
    answer at negative infinity and switches to its best span at its own null odds, so a single cumulative sum
    of the score deltas evaluates all thresholds. ``best`` flags the lowest threshold with the maximum F1.
    """
    span_scores = score_answers(choose_answers(questions, candidates, math.inf))
    span_scores = span_scores.withColumnsRenamed(
        {name: f"span_{name}" for name in ("answer", *_METRIC_COLUMNS)}
    )
    scored = score_answers(span_scores.withColumn("answer", F.lit(NO_ANSWER)))

    def make_delta(
        threshold: Column,
        num_questions: int,
        answered: Column,
        exact: Column,
        f1: Column,
    ) -> Column:
        fields = f"threshold: double, questions: int, answered: int, exact: {_EXACT_DECIMAL_TYPE}, f1: {_EXACT_DECIMAL_TYPE}"
        return F.struct(threshold, F.lit(num_questions), answered, exact, f1).cast(
            f"struct<{fields}>"
        )

    neg_inf, zero = F.lit(-math.inf), F.lit(0)
    gains = [F.col(f"span_{name}") - F.col(name) for name in _METRIC_COLUMNS]
    deltas = F.array(
        make_delta(neg_inf, 1, zero, *map(F.col, _METRIC_COLUMNS)),
        make_delta(zero, 0, zero, zero, zero),
        make_delta(
            F.coalesce("null_odds", neg_inf) + 0.0,
            0,
            (F.col("span_answer") != NO_ANSWER).cast("int"),
            *gains,
        ),
    )
    sum_cols = ("questions", "answered", *_METRIC_COLUMNS)
    threshold_deltas = (
        scored.select(F.inline(deltas))
        .groupBy("threshold")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    running_totals = with_running_aggregates(
        with_sequence(
            stage(threshold_deltas.withColumn("curve", F.lit(0))),
            ["curve"],
            ["threshold"],
        ),
        ["curve"],
        rank=running_count(),
        **{f"all_{name}": running_sum(F.col(name)) for name in sum_cols},
    )
    percentages = [
        (100 * F.col(f"all_{name}").cast("double") / F.col("all_questions")).alias(name)
        for name in _METRIC_COLUMNS
    ]
    curve = stage(
        running_totals.select(
            "rank", "threshold", F.col("all_answered").alias("answered"), *percentages
        )
    )
    max_f1 = curve.agg(F.max("f1")).first()[0] or 0.0
    best_rank = (
        curve.filter(F.col("f1") >= max_f1 - _F1_TOLERANCE)
        .agg(F.min("rank"))
        .first()[0]
    )
    return curve.withColumn("best", F.col("rank") == F.lit(best_rank))
