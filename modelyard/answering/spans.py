"""Decode start and end logits into ranked answer candidates and one prediction per question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.answering.windows import DEFAULT_LAYOUT, WindowLayout, context_offset
from modelyard.functions.arrays import (
    all_finite,
    index_range,
    let,
    array_slice,
    softmax,
)
from modelyard.sources.exports import write_json

N_BEST_SIZE = 20
MAX_ANSWER_LENGTH = 30
NO_ANSWER = ""
WINDOW_KEYS = ("question_id", "window_no")


def attach_logits(
    windows: DataFrame, logits: DataFrame, layout: WindowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join an external model's logits, keeping windows with full-length, finite ``start_logits`` and ``end_logits``."""
    for name in ("start_logits", "end_logits"):
        logits = logits.filter(
            (F.size(name) == layout.length) & all_finite(F.col(name))
        )
    return windows.join(logits.dropDuplicates(list(WINDOW_KEYS)), list(WINDOW_KEYS))


def _top_k_positions(logits: Column, k: int) -> Column:
    """Return the positions of the ``k`` highest logits, breaking ties by earliest position."""

    def rank_positions(cutoff: Column) -> Column:
        top_positions = F.filter(
            index_range(F.lit(0), F.size(logits)),
            lambda position: logits[position] >= cutoff,
        )
        return F.sort_array(
            F.transform(
                top_positions,
                lambda position: F.struct(-logits[position], position.alias("at")),
            )
        ).at

    # Sorting scalars to find the cutoff, then only the few structs that reach it, is faster than sorting all structs.
    return F.slice(
        let(
            F.array_min(F.slice(F.sort_array(logits, asc=False), 1, k)), rank_positions
        ),
        1,
        k,
    )


def _top_context_logits(
    logits: Column, k: int, first_word: Column, end_word: Column
) -> Column:
    """Filter a window's top ``k`` logits to context words in [first_word, end_word), as (word, logit) structs."""

    def to_word_logit(position: Column) -> Column:
        return F.struct(
            (position - context_offset()).alias("word"),
            logits[position].cast("double").alias("logit"),
        )

    top_logits = F.transform(_top_k_positions(logits, k), to_word_logit)
    return F.filter(
        top_logits, lambda entry: (entry.word >= first_word) & (entry.word < end_word)
    )


def _make_candidate(text: Column, score: Column) -> Column:
    """Build a candidate struct that sorts by descending score, then by text."""
    return F.struct((0 - score).alias("cost"), text.alias("text"))


def _top_distinct_candidates(candidates: Column, k: int) -> Column:
    """Deduplicate candidates by text, keeping the highest score, and return the top ``k`` in rank order."""

    def deduplicate_by_text(ordered: Column) -> Column:
        return let(
            ordered.text,
            lambda texts: F.transform(
                F.slice(F.array_distinct(texts), 1, k),
                lambda text: ordered[F.array_position(texts, text) - 1],
            ),
        )

    return let(F.sort_array(candidates), deduplicate_by_text)


def _window_candidates(k: int, max_answer_length: int) -> Column:
    """Build a window's candidate spans by pairing its top starts in the owned range with its top ends."""

    def make_span(start: Column, end: Column) -> Column:
        words = array_slice(F.col("words"), start.word, end.word + 1)
        return _make_candidate(F.array_join(words, " "), start.logit + end.logit)

    def spans_from(start: Column, ends: Column) -> Column:
        valid_ends = F.filter(
            ends, lambda end: (end.word - start.word).between(0, max_answer_length - 1)
        )
        return F.transform(valid_ends, lambda end: make_span(start, end))

    starts = _top_context_logits(
        F.col("start_logits"), k, F.col("owned_from"), F.col("owned_to")
    )
    return let(
        _top_context_logits(F.col("end_logits"), k, F.lit(0), F.size("words")),
        lambda ends: F.flatten(
            F.transform(starts, lambda start: spans_from(start, ends))
        ),
    )


def select_best_spans(
    windows: DataFrame,
    allow_no_answer: Column,
    n_best: int = N_BEST_SIZE,
    max_answer_length: int = MAX_ANSWER_LENGTH,
) -> DataFrame:
    """Return one row per question with ``candidates``, an array of (rank, text, score, probability).

    The candidates are the top ``n_best`` distinct texts. Where ``allow_no_answer`` is true, the empty answer
    is also ranked, using its minimum score across windows, and is appended if it falls outside the top
    ``n_best``. Any text in a question's top ``n_best`` is also in the top ``n_best`` of the window that scores
    it highest, so each window can be pruned to that many texts before the shuffle.
    """
    null_score = F.when(
        allow_no_answer,
        F.col("start_logits")[0].cast("double") + F.col("end_logits")[0],
    )
    pruned = windows.select(
        "question_id",
        _top_distinct_candidates(
            _window_candidates(n_best, max_answer_length), n_best
        ).alias("spans"),
        null_score.alias("abstention"),
    )
    questions = pruned.groupBy("question_id").agg(
        _top_distinct_candidates(F.flatten(F.collect_list("spans")), n_best).alias(
            "spans"
        ),
        F.min("abstention").alias("abstention"),
    )

    def rank_candidates(ordered: Column) -> Column:
        def make_entry(probability: Column, index: Column) -> Column:
            text = ordered[index].text.alias("text")
            score = (0 - ordered[index].cost).alias("score")
            return F.struct(
                (index + 1).alias("rank"), text, score, probability.alias("probability")
            )

        return F.transform(
            softmax(F.transform(ordered, lambda candidate: -candidate.cost)), make_entry
        )

    no_answer = F.when(
        F.col("abstention").isNotNull(),
        _make_candidate(F.lit(NO_ANSWER), F.col("abstention")),
    )
    candidates = F.filter(
        F.sort_array(F.array_compact(F.array_append("spans", no_answer))),
        lambda candidate, index: (index < n_best) | (candidate.text == NO_ANSWER),
    )
    return questions.select(
        "question_id", let(candidates, rank_candidates).alias("candidates")
    )


def explode_candidates(spans: DataFrame) -> DataFrame:
    """Explode candidates into one row per question and rank."""
    return spans.select("question_id", F.inline_outer("candidates")).filter(
        F.col("rank").isNotNull()
    )


def choose_answers(
    questions: DataFrame, spans: DataFrame, null_threshold: float = 0.0
) -> DataFrame:
    """Add ``answer``, ``span_score`` and ``null_odds`` to each question.

    The answer is the best span, or empty if there is no span or ``null_odds`` exceeds ``null_threshold``.
    """
    best_span = F.get(
        F.filter("candidates", lambda candidate: candidate.text != NO_ANSWER), 0
    )
    no_answer = F.get(
        F.filter("candidates", lambda candidate: candidate.text == NO_ANSWER), 0
    )
    top_answers = spans.select(
        "question_id",
        best_span.text.alias("span"),
        best_span.score.alias("span_score"),
        (no_answer.score - best_span.score).alias("null_odds"),
    )
    answer = F.when(
        F.col("span").isNull() | (F.col("null_odds") > null_threshold), NO_ANSWER
    ).otherwise(F.col("span"))
    return questions.join(top_answers, "question_id", "left").select(
        *questions.columns, answer.alias("answer"), "span_score", "null_odds"
    )


def write_predictions(answers: DataFrame, spans: DataFrame, output_dir: str) -> None:
    """Write ``predictions``, ``nbest`` and ``null_odds`` as JSON Lines, with one record per question."""
    write_json(answers.select("question_id", "answer"), f"{output_dir}/predictions")
    write_json(spans.filter(F.size("candidates") > 0), f"{output_dir}/nbest")
    write_json(
        answers.filter(F.col("null_odds").isNotNull()).select(
            "question_id", "null_odds"
        ),
        f"{output_dir}/null_odds",
    )
