"""Reader models for scoring windows, and training for a linear reader.

A *reader* is any picklable callable that takes a batch of windows and the sequence length. The batch is two
Arrow list arrays holding each window's question tokens and lower-cased context words. The reader returns an
array of shape (windows, 2, sequence length) with the start and end logits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.answering.windows import DEFAULT_LAYOUT, WindowLayout, context_offset
from modelyard.functions.arrow_udfs import batch_udf, from_matrix, sliced_udf
from modelyard.operators.scoring import LinearModel, broadcast_model
from modelyard.operators.training import fit_classifier
from modelyard.plans.staging import stage

Reader = Callable[[pa.ListArray, pa.ListArray, int], np.ndarray]

WINDOWS_PER_CALL = 256
# A word's features cover the word itself and NEIGHBOUR_RADIUS words on each side. Each of these has one
# binary flag per slot: whether it matches the question's last word, second-to-last word, and so on.
# The final slot covers all earlier question words.
NEIGHBOUR_RADIUS = 3
QUESTION_SLOTS = 8
NUM_FEATURES = (2 * NEIGHBOUR_RADIUS + 1) * QUESTION_SLOTS
_SPAN_BOUNDARIES = ("start", "end")


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    tokens = pc.split_pattern(texts, " ")
    return pc.if_else(pc.equal(texts, ""), pa.scalar([], tokens.type), tokens)


def _split_into_batches(
    questions: pa.Array, contexts: pa.Array
) -> list[tuple[pa.Array, pa.Array]]:
    batch_slices = (
        slice(start, start + WINDOWS_PER_CALL)
        for start in range(0, len(questions), WINDOWS_PER_CALL)
    )
    return [
        (_split_tokens(questions[batch]), _split_tokens(contexts[batch]))
        for batch in batch_slices
    ]


def _window_text_columns() -> tuple[Column, Column]:
    # One string per window is much faster to transfer to Python than an array of several hundred strings.
    return F.array_join("question_tokens", " "), F.lower(F.array_join("words", " "))


def with_logits(
    windows: DataFrame, reader: Reader, layout: WindowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add the reader's ``start_logits`` and ``end_logits`` to each window.

    Python workers hold the logits of only one batch in memory at a time.
    """
    broadcast_reader = broadcast_model(reader)
    seq_length = layout.length

    def predict_batch(questions: pa.Array, contexts: pa.Array) -> pa.Array:
        starts, ends = np.asarray(
            broadcast_reader.value(
                _split_tokens(questions), _split_tokens(contexts), seq_length
            )
        ).swapaxes(0, 1)
        return pa.StructArray.from_arrays(
            [from_matrix(starts), from_matrix(ends)], ["start_logits", "end_logits"]
        )

    logits_udf = sliced_udf(
        predict_batch,
        "struct<start_logits: array<double>, end_logits: array<double>>",
        WINDOWS_PER_CALL,
    )
    return windows.withColumn("logits", logits_udf(*_window_text_columns())).select(
        *windows.columns, "logits.*"
    )


def _element_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    lengths = lists.value_lengths().to_numpy()
    parent_indices = np.repeat(np.arange(len(lists)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def _neighbour_matches(questions: pa.ListArray, contexts: pa.ListArray) -> np.ndarray:
    """Return a bitmask of matching question slots for each context word and each of its neighbours."""
    (question_rows, question_pos), (context_rows, _) = _element_indices(
        questions
    ), _element_indices(contexts)
    words = pa.concat_arrays(
        [questions.flatten(), contexts.flatten()]
    ).dictionary_encode()
    normalised_ids = (
        pc.replace_substring_regex(words.dictionary, "[[:punct:]]", "")
        .dictionary_encode()
        .indices
    )
    keys = (
        np.concatenate([question_rows, context_rows]) << 32
        | normalised_ids.take(words.indices).to_numpy()
    )
    question_keys, inverse_indices = np.unique(
        keys[: len(question_rows)], return_inverse=True
    )

    distance_from_end = (
        questions.value_lengths().to_numpy()[question_rows] - 1 - question_pos
    )
    slot_masks = np.zeros(len(question_keys) + 1, np.int64)
    np.bitwise_or.at(
        slot_masks,
        inverse_indices,
        1 << np.minimum(distance_from_end, QUESTION_SLOTS - 1),
    )
    # Zero-pad between windows so that neighbour lookups don't cross window boundaries.
    padded_indices = np.arange(len(context_rows)) + NEIGHBOUR_RADIUS * (
        context_rows + 1
    )
    padded = np.zeros(
        len(context_rows) + NEIGHBOUR_RADIUS * (len(contexts) + 1), np.uint8
    )
    padded[padded_indices] = slot_masks[
        pc.index_in(keys[len(question_rows) :], pa.array(question_keys))
        .fill_null(-1)
        .to_numpy()
    ]
    return padded[
        padded_indices[:, None] + np.arange(-NEIGHBOUR_RADIUS, NEIGHBOUR_RADIUS + 1)
    ]


def _build_logit_matrix(
    questions: pa.ListArray,
    contexts: pa.ListArray,
    word_logits: np.ndarray,
    seq_length: int,
    first: float,
    others: float,
) -> np.ndarray:
    logits = np.full((len(questions), 2, seq_length), others)
    logits[:, :, 0] = first
    window_idx, word_idx = _element_indices(contexts)
    logits[
        window_idx, :, questions.value_lengths().to_numpy()[window_idx] + 2 + word_idx
    ] = word_logits
    return logits


def neighbour_reader(
    questions: pa.ListArray, contexts: pa.ListArray, seq_length: int
) -> np.ndarray:
    """Score windows with an untrained heuristic that favours spans preceded and followed by question words."""
    is_match = _neighbour_matches(questions, contexts) > 0
    counts = np.stack(
        [
            is_match[:, :NEIGHBOUR_RADIUS].sum(axis=1),
            is_match[:, -NEIGHBOUR_RADIUS:].sum(axis=1),
        ],
        axis=1,
    )
    return _build_logit_matrix(
        questions, contexts, counts, seq_length, first=2.25, others=-1.0
    )


@dataclass(frozen=True)
class TrainedReader:
    """Reader that predicts each word's log odds of being the answer's start and end with a linear model.

    Where abstaining is allowed, it abstains if the best span's mean start and end logit is below ``abstain_below``.
    """

    model: LinearModel
    abstain_below: float = -3.0

    def __call__(
        self, questions: pa.ListArray, contexts: pa.ListArray, seq_length: int
    ) -> np.ndarray:
        features = np.unpackbits(
            _neighbour_matches(questions, contexts), axis=1, bitorder="little"
        )
        return _build_logit_matrix(
            questions,
            contexts,
            self.model(features),
            seq_length,
            first=self.abstain_below,
            others=-1e4,
        )


def _pack_feature_flags(questions: pa.Array, contexts: pa.Array) -> pa.Array:
    """Pack each word's feature flags into one integer, returning a list per window."""

    def pack_batch(question_tokens: pa.ListArray, words: pa.ListArray) -> pa.Array:
        patterns = _neighbour_matches(question_tokens, words) @ (
            1 << QUESTION_SLOTS * np.arange(2 * NEIGHBOUR_RADIUS + 1)
        )
        return pa.ListArray.from_arrays(words.offsets, patterns)

    return pa.concat_arrays(
        [pack_batch(*batch) for batch in _split_into_batches(questions, contexts)]
    )


def count_feature_patterns(training_windows: DataFrame) -> DataFrame:
    """Count context words by feature pattern and start/end label, returning (pattern, start, end, weight).

    Most words share a small number of patterns, and these counts are sufficient statistics for training.
    """
    patterns = batch_udf(_pack_feature_flags, "array<bigint>")(
        *_window_text_columns()
    ).alias("patterns")
    boundaries = {
        name: F.col(f"{name}_position") - context_offset() for name in _SPAN_BOUNDARIES
    }
    words = training_windows.select(
        patterns, *[word_idx.alias(name) for name, word_idx in boundaries.items()]
    ).select(*boundaries, F.posexplode("patterns").alias("word", "pattern"))
    counts = words.groupBy(
        "pattern", *[(F.col("word") == F.col(name)).alias(name) for name in boundaries]
    ).count()
    return counts.select(
        "pattern", *boundaries, F.col("count").cast("double").alias("weight")
    )


def merge_pattern_counts(
    counts: DataFrame, prior_counts: DataFrame, prior_weight: float
) -> DataFrame:
    """Merge in the pattern counts of an earlier corpus, scaled by ``prior_weight``."""
    if prior_weight <= 0:
        raise ValueError("the earlier corpus must have a positive share")
    combined = counts.unionByName(
        prior_counts.withColumn("weight", F.col("weight") * prior_weight)
    )
    return combined.groupBy("pattern", *_SPAN_BOUNDARIES).agg(
        F.sum("weight").alias("weight")
    )


def train_reader(counts: DataFrame) -> LinearModel:
    """Fit two logistic regressions on the pattern counts, one for answer starts and one for answer ends."""
    features = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_FEATURES - 1)),
        lambda bit: F.getbit("pattern", bit).cast("double"),
    )
    examples = stage(
        counts.select(features.alias("features"), "weight", *_SPAN_BOUNDARIES)
    )
    models = [
        fit_classifier(
            examples.withColumnRenamed(name, "label"),
            NUM_FEATURES,
            2,
            penalty=1e-4,
            iterations=15,
        )
        for name in _SPAN_BOUNDARIES
    ]
    coefficients = np.stack(
        [model.matrix[:, 1] - model.matrix[:, 0] for model in models], axis=1
    )
    return LinearModel.from_matrix(coefficients)
