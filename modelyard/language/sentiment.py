"""Fixed-length input encoding and sentence-level scoring for sentiment models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import parse_decimal, floor_divide
from modelyard.functions.arrays import (
    argmax,
    index_to_name,
    name_to_index,
    pad,
    softmax,
)
from modelyard.functions.strings import strip
from modelyard.language.phrases import SENTIMENTS
from modelyard.language.wordpiece import (
    SEQUENCE_LENGTH,
    Vocabulary,
    add_special_tokens,
    truncate_head_and_tail,
    token_ids,
)
from modelyard.operators.scoring import LinearModel, Model, predict_logits

# Sentinel label id for unlabelled examples.
UNLABELLED_ID = 9090
# Inter-annotator agreement levels; each agreement id is the level's 1-based index.
AGREEMENT_LEVELS = (0.5, 0.66, 0.75, 1.0)
SENTENCES_PER_CHUNK = 5


@dataclass(frozen=True)
class TokenSumModel:
    """Bag-of-words model: each row's logits are the bias plus the summed weights of its non-padding tokens."""

    linear: LinearModel

    def __call__(self, input_ids: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(input_ids)
        weights = self.linear.weights[input_ids[rows, columns]]
        return self.linear.bias + np.stack(
            [np.bincount(rows, column, len(input_ids)) for column in weights.T], axis=1
        )


@dataclass(frozen=True)
class SentenceScorer:
    """Pairs a vocabulary with a model that maps zero-padded input ids to one logit per sentiment class."""

    vocabulary: Vocabulary
    model: Model

    @classmethod
    def from_table(
        cls, weights: DataFrame, model: Model | None = None, name: str = "sentiment"
    ) -> SentenceScorer:
        """Load the vocabulary stored under ``name``, using ``model`` if given and the stored weights otherwise."""
        return cls(
            Vocabulary.from_table(weights, name),
            model or TokenSumModel(LinearModel.from_table(weights, name)),
        )

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a ``logits`` column by scoring each row's ``sentence``."""
        input_ids = pad(
            add_special_tokens(self.vocabulary, truncate_head_and_tail(F.col("ids"))),
            SEQUENCE_LENGTH,
        )
        tokenised = df.withColumn("ids", token_ids(self.vocabulary, F.col("sentence")))
        return tokenised.withColumn(
            "logits", predict_logits(self.model, input_ids)
        ).drop("ids")


def _label_id() -> Column:
    return F.when(F.col("label").isNull(), UNLABELLED_ID).otherwise(
        name_to_index(F.col("label"), SENTIMENTS)
    )


def find_unknown_labels(examples: DataFrame) -> DataFrame:
    return examples.filter(_label_id().isNull()).select("path", "line_no", "label")


def build_model_inputs(
    examples: DataFrame, vocabulary: Vocabulary, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build input ids, attention mask and token type ids of exactly ``length``, plus label and agreement ids.

    Examples with an unknown label are dropped; unlabelled examples are kept.
    """

    def validate_length(values: Column) -> Column:
        error = F.raise_error(
            F.format_string(
                f"the input for %s line %s isn't {length} long", "path", "line_no"
            )
        )
        return F.when(F.size(values) == length, values).otherwise(error)

    tokenised = examples.filter(_label_id().isNotNull()).withColumn(
        "ids", token_ids(vocabulary, F.col("text"))
    )
    ids = F.col("ids")
    agreement_id = F.array_position(
        F.lit(list(AGREEMENT_LEVELS)), parse_decimal(strip(F.col("agree")))
    )
    return tokenised.withColumn(
        "ids", add_special_tokens(vocabulary, truncate_head_and_tail(ids, length))
    ).select(
        "path",
        "line_no",
        "phase",
        "guid",
        validate_length(pad(ids, length)).alias("input_ids"),
        validate_length(pad(F.array_repeat(F.lit(1), F.size(ids)), length)).alias(
            "attention_mask"
        ),
        validate_length(F.array_repeat(F.lit(0), length)).alias("token_type_ids"),
        _label_id().alias("label_id"),
        F.coalesce(agreement_id, F.lit(0)).cast("int").alias("agree_id"),
    )


def split_sentences(text: Column) -> Column:
    """Split text into trimmed sentences after each '.', '!' or '?' that is followed by whitespace."""
    return F.array_remove(F.split(strip(text), r"(?<=[.!?])\p{IsWhite_Space}++"), "")


def sentiment_score(probabilities: Column) -> Column:
    """Return the positive probability minus the negative probability."""
    return probabilities[0] - probabilities[1]


def score_sentences(documents: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Explode ``text`` into one row per sentence, with its probabilities, predicted class and score."""
    passthrough_cols = documents.drop("text").columns
    sentences = documents.select(
        *passthrough_cols,
        F.posexplode(split_sentences(F.col("text"))).alias("sentence_no", "sentence"),
    )
    return (
        scorer.with_logits(sentences)
        .withColumn("probabilities", softmax(F.col("logits")))
        .select(
            *passthrough_cols,
            "sentence_no",
            floor_divide(F.col("sentence_no"), SENTENCES_PER_CHUNK)
            .cast("int")
            .alias("chunk_no"),
            "sentence",
            "probabilities",
            index_to_name(argmax(F.col("logits")), SENTIMENTS).alias("prediction"),
            sentiment_score(F.col("probabilities")).alias("sentiment_score"),
        )
    )
