"""Toxicity scoring that is robust to obfuscated spellings.

Texts are first normalised by ``deobfuscation``. The score is a noisy-OR over the words and word stems
of the normalised text: each learnt term has an independent probability of making a text toxic. A toxic
term therefore has the same weight regardless of text length, and non-toxic words never dilute the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    chunked_udf,
    lengths_to_offsets,
    concat_ranges,
)
from modelyard.llm.columns import sanitise_text
from modelyard.llm.deobfuscation import CharacterModel
from modelyard.operators.sampling import sample_exactly
from modelyard.operators.scoring import broadcast_model
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage

MAX_EXAMPLES = 10_000
THRESHOLD = 0.7
_STEM_LENGTHS = (4, 6)
# Pseudo-count added to each term's non-toxic count, which keeps the weights finite and sparse.
_NON_TOXIC_PRIOR = 2.0
# Contribution of a text's other terms when fitting one term. At 1, a toxic term never seen alone gets no weight.
_COMPETING_TERM_SHARE = 0.25
_FIT_ROUNDS, _FIT_DAMPING = 600, 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: a text scores 1 - exp(-evidence), where evidence is ``base`` plus its distinct terms' weights."""

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray
    base: float

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` (doc_id, text) and term weights on ``labels`` (doc_id, toxic as 0 or 1).

        Weights are fitted on a deterministic sample of at most ``max_examples`` labelled documents, for every
        term whose toxic rate exceeds the base rate. Null labels are ignored, and a document with multiple
        labels uses the maximum. If there are no toxic examples, every score is 0.
        """
        character_model = CharacterModel.learn(docs)
        valid_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("toxic")
        )
        sample = sample_exactly(doc_labels, max_examples, ["doc_id"], seed)
        terms_udf = chunked_udf(
            lambda texts: _extract_term_lists(character_model, texts),
            "array<string>",
            CHUNK_BYTES // 2,
        )
        examples = stage(
            docs.select("doc_id", sanitise_text().alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "toxic", terms_udf("text").alias("terms"))
        )
        num_examples, num_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
        if not num_toxic:
            return cls(character_model, pa.array([], pa.string()), np.zeros(0), 0.0)

        doc_terms = examples.select("doc_id", "toxic", F.explode("terms").alias("term"))
        toxic_rate = F.col("in_toxic") / (F.col("in_any") + 1)
        base_rate = (num_toxic + 1) / (num_examples + 2)
        lexicon = (
            doc_terms.groupBy("term")
            .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_any"))
            .filter(toxic_rate > base_rate)
            .toArrow()
            .sort_by("term")
        )
        terms = lexicon["term"].combine_chunks().cast(pa.string())
        term_lookup = docs.sparkSession.createDataFrame(
            pa.table({"term": terms, "number": np.arange(len(terms))})
        )
        toxic_terms = (
            doc_terms.filter(F.col("toxic") == 1)
            .join(broadcast_if_small(term_lookup), "term")
            .select("doc_id", "number")
        )
        non_toxic_counts = np.append(
            lexicon["in_any"].to_numpy() - lexicon["in_toxic"].to_numpy(),
            num_examples - num_toxic,
        )
        weights = _fit_weights(
            toxic_terms.toArrow().sort_by(
                [(name, "ascending") for name in toxic_terms.columns]
            ),
            num_toxic,
            non_toxic_counts,
        )
        keep_mask = weights[:-1] > 1e-6
        return cls(
            character_model,
            terms.filter(keep_mask),
            weights[:-1][keep_mask],
            float(weights[-1]),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, from 0 to 1."""
        model_broadcast = broadcast_model(self)
        return chunked_udf(
            lambda texts: model_broadcast.value._scores(texts),
            "double",
            2 * CHUNK_BYTES,
        )(sanitise_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_indices, term_ids, _ = _extract_term_occurrences(
            self.characters, texts, self.terms
        )
        return pa.array(
            -np.expm1(
                -self.base
                - np.bincount(row_indices, self.weights[term_ids], minlength=len(texts))
            )
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, based only on the full ``text``, and ``predicted``: 1 if score >= ``threshold``, else 0.

    Null or empty text gets the model's base score. Rows are scored independently and all are kept, including
    duplicates. Empty input gives empty output. Existing columns with either name are overwritten.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _extract_term_occurrences(
    character_model: CharacterModel, texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (row index, term id) pairs as two arrays, followed by the vocabulary.

    The vocabulary is ``terms`` if given, otherwise every term in ``texts``. A term is a word with a trailing
    space, or a prefix of that string.
    """
    span_counts, spans = character_model.restore_spans(texts)
    tokens = pc.split_pattern_regex(spans.dictionary, r"[^\pL\pM]+")
    is_word = pc.not_equal(tokens.flatten(), "")
    words = pc.binary_join_element_wise(tokens.flatten().filter(is_word), " ", "")
    candidate_terms = pa.concat_arrays(
        [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
        ]
    )
    terms = candidate_terms.unique() if terms is None else terms
    term_ids = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
    parent_indices = np.tile(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
        1 + len(_STEM_LENGTHS),
    )
    term_ids, parent_indices = term_ids[term_ids >= 0], parent_indices[term_ids >= 0]

    terms_per_span = np.bincount(parent_indices, minlength=len(spans.dictionary))
    span_ids = spans.indices.to_numpy()
    positions = np.flatnonzero((terms_per_span > 0)[span_ids])
    span_ids = span_ids[positions]
    row_indices = lengths_to_offsets(span_counts).searchsorted(positions, "right") - 1
    matched_term_ids = term_ids[parent_indices.argsort(kind="stable")][
        concat_ranges(
            lengths_to_offsets(terms_per_span)[span_ids], terms_per_span[span_ids]
        )
    ]
    pairs = np.sort(
        np.repeat(row_indices, terms_per_span[span_ids]) << 32 | matched_term_ids
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF, terms


def _extract_term_lists(character_model: CharacterModel, texts: pa.Array) -> pa.Array:
    row_indices, term_ids, terms = _extract_term_occurrences(character_model, texts)
    return to_list_array(
        np.bincount(row_indices, minlength=len(texts)), terms.take(term_ids)
    )


def _fit_weights(
    toxic_terms: pa.Table, num_toxic: int, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Fit term weights from the terms of the toxic examples and each term's count in the non-toxic examples.

    The last weight is the intercept (``base``), modelled as a term present in every text. Each weight maximises
    the likelihood given a fraction of the other weights. At convergence its toxic gradient, the sum of
    1 / (exp(evidence) - 1) over its toxic examples, equals its smoothed non-toxic count.
    """
    example_ids = np.append(
        np.unique(toxic_terms["doc_id"].to_numpy(), return_inverse=True)[1],
        np.arange(num_toxic),
    )
    term_ids = np.append(
        toxic_terms["number"].to_numpy(), np.full(num_toxic, len(non_toxic_counts) - 1)
    )
    weights = np.full(len(non_toxic_counts), 1 / len(non_toxic_counts))
    for _ in range(_FIT_ROUNDS):
        term_weights = weights[term_ids]
        evidence = term_weights + _COMPETING_TERM_SHARE * (
            np.bincount(example_ids, term_weights)[example_ids] - term_weights
        )
        toxic_gradient = np.bincount(
            term_ids, 1 / np.expm1(evidence.clip(1e-12, 50)), minlength=len(weights)
        )
        weights = np.maximum(
            weights
            * (toxic_gradient / (non_toxic_counts + _NON_TOXIC_PRIOR)) ** _FIT_DAMPING,
            1e-9,
        )
    return weights
