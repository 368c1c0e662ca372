"""Split each question's context into overlapping sliding windows for model input.

Each window is laid out as: [CLS], question tokens, [SEP], context words, [SEP].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.answering.questions import split_words
from modelyard.functions.arithmetic import ceil_divide, floor_divide
from modelyard.functions.arrays import let, array_slice

NUM_SPECIAL_TOKENS = 3


@dataclass(frozen=True)
class WindowLayout:
    """Sliding window settings: sequence length, stride in words, and maximum question length in words."""

    length: int = 384
    stride: int = 128
    question_words: int = 64

    def __post_init__(self):
        if (
            not 2
            <= self.stride
            <= self.length - NUM_SPECIAL_TOKENS - self.question_words
        ):
            raise ValueError(
                "the stride must be at least 2 and at most the words that fit beside the longest question"
            )


DEFAULT_LAYOUT = WindowLayout()


def context_offset() -> Column:
    """Return the position of a window's first context word."""
    return F.size("question_tokens") + 2


def split_into_windows(
    questions: DataFrame, layout: WindowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Explode each question into one row per window, dropping ``question`` and ``context``.

    Adds ``question_tokens``, ``window_no``, ``first_word``, ``words`` (original case) and the half-open range
    [``owned_from``, ``owned_to``) of words that the window owns, meaning that it gives them the most context.
    """
    question_tokens = F.slice(
        split_words(F.lower("question")), 1, layout.question_words
    ).alias("question_tokens")
    max_context_words = layout.length - NUM_SPECIAL_TOKENS - F.size("question_tokens")

    def build_windows(words: Column) -> Column:
        num_words = F.size(words)

        def window_size(start: Column) -> Column:
            return F.least(max_context_words, num_words - start)

        def owned_end(start: Column) -> Column:
            return _ownership_boundary(
                window_size(start), window_size(start + layout.stride), layout.stride
            )

        def build_window(window_no: Column) -> Column:
            start = window_no * layout.stride
            return F.struct(
                window_no.alias("window_no"),
                start.alias("first_word"),
                array_slice(words, start, start + window_size(start)).alias("words"),
                F.when(window_no > 0, owned_end(start - layout.stride) - layout.stride)
                .otherwise(0)
                .alias("owned_from"),
                F.when(start + max_context_words < num_words, owned_end(start))
                .otherwise(window_size(start))
                .alias("owned_to"),
            )

        last_window_no = ceil_divide(
            F.greatest(num_words - max_context_words, F.lit(0)), layout.stride
        ).cast("int")
        return F.when(
            num_words > 0,
            F.transform(F.sequence(F.lit(0), last_window_no), build_window),
        )

    passthrough_cols = questions.drop("question", "context").columns
    tokenised = questions.select(*passthrough_cols, question_tokens, "context")
    return tokenised.select(
        *passthrough_cols,
        "question_tokens",
        F.inline(let(split_words(F.col("context")), build_windows)),
    )


def _ownership_boundary(size: Column, next_size: Column, stride: int) -> Column:
    """Return the index, relative to this window, of the first word owned by the next window.

    A word's max-context score is 100 times its distance from the nearer window edge, plus the window size.
    Across the overlap the earlier window's score decreases and the later one's increases, so ownership
    switches once, where the scores cross. A final window that is barely longer than the overlap never
    scores higher, and owns only the words outside the overlap.
    """
    size_diff = size - next_size
    crossover = floor_divide(100 * (size - 1 + stride) + size_diff, 200) + 1
    return (
        F.when(100 * (stride - size_diff) > size_diff, F.least(crossover, size))
        .otherwise(size)
        .cast("int")
    )


def build_model_features(windows: DataFrame) -> DataFrame:
    """Build each window's lower-cased ``tokens``, including special tokens, and an ``owned`` mask over its context words."""
    cls_token = F.array(F.lit("[CLS]"))
    sep_token = F.array(F.lit("[SEP]"))
    tokens = F.concat(
        cls_token,
        "question_tokens",
        sep_token,
        F.transform("words", lambda word: F.lower(word)),
        sep_token,
    )
    owned_mask = F.concat(
        F.array_repeat(F.lit(False), F.col("owned_from")),
        F.array_repeat(F.lit(True), F.col("owned_to") - F.col("owned_from")),
        F.array_repeat(F.lit(False), F.size("words") - F.col("owned_to")),
    )
    word_count = F.size("words").alias("word_count")
    return windows.select(
        "question_id",
        "window_no",
        "subset",
        "first_word",
        word_count,
        tokens.alias("tokens"),
        owned_mask.alias("owned"),
    )


def locate_answers(questions: DataFrame) -> DataFrame:
    """Map each question's first answer to the context word indices ``answer_from`` and ``answer_to``.

    If the answer fails validation, ``problem`` holds the reason.
    """
    answer = F.get("answers", 0)
    char_start = F.col("answer_start").cast("bigint")
    in_bounds = (char_start >= 0) & (
        char_start + F.length(answer) <= F.length("context")
    )

    def last_word_index(prefix_length: Column) -> Column:
        return F.when(
            in_bounds,
            F.size(split_words(F.left("context", prefix_length.cast("int")))) - 1,
        )

    start_word = F.col("answer_from")
    end_word = F.col("answer_to")
    span_words = F.slice(
        split_words(F.col("context")), start_word + 1, end_word - start_word + 1
    )
    error_reason = (
        F.when(F.col("is_impossible"), None)
        .when(answer.isNull(), "it has no answer")
        .when(F.size(split_words(answer)) == 0, "the answer is blank")
        .when(start_word.isNull(), "the answer lies outside the context")
        .when(start_word < 0, "the answer starts before the first word")
        .when(
            ~F.contains(
                F.array_join(span_words, " "), F.array_join(split_words(answer), " ")
            ),
            "the answer isn't at its offset",
        )
    )
    located = questions.withColumns(
        {
            "answer_from": last_word_index(char_start + 1),
            "answer_to": last_word_index(char_start + F.length(answer)),
        }
    )
    return located.select(
        "question_id",
        "question",
        "context",
        start_word,
        end_word,
        error_reason.alias("problem"),
    )


def find_dropped_questions(located: DataFrame) -> DataFrame:
    return located.filter(F.col("problem").isNotNull()).select(
        "question_id", F.col("problem").alias("reason")
    )


def build_training_windows(
    located: DataFrame, layout: WindowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Split valid questions into windows labelled with the answer's start and end positions.

    Both positions are 0 if the window doesn't contain the whole answer.
    """
    start_word, end_word = (
        F.col(name) - F.col("first_word") for name in ("answer_from", "answer_to")
    )
    has_answer = F.coalesce(
        (start_word >= 0) & (end_word < F.size("words")), F.lit(False)
    )
    return split_into_windows(
        located.filter(F.col("problem").isNull()), layout
    ).withColumns(
        {
            "has_answer": has_answer,
            "start_position": F.when(
                has_answer, start_word + context_offset()
            ).otherwise(0),
            "end_position": F.when(has_answer, end_word + context_offset()).otherwise(
                0
            ),
        }
    )
