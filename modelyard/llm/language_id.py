"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has one Bloom filter of its frequent n-grams for each length from 1 to 4. The filters are stored by
slot, one bit per language, so a few lookups return a bitmask of all languages that contain an n-gram. Long n-grams
are the most discriminative, while short ones still provide signal for languages whose long n-grams rarely repeat.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    CHUNK_BYTES,
    chunked_udf,
    chunk_slices,
    get_lengths,
    lengths_to_offsets,
)
from modelyard.llm.columns import unique_column_name, sanitise_text
from modelyard.llm.letters import to_code_points, build_letter_mask, encode_word_ngrams
from modelyard.operators.scoring import broadcast_model
from modelyard.plans.sizing import MAX_BROADCAST_BYTES, collect_bounded
from modelyard.plans.staging import stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256
# Keep only the most frequent n-grams that together cover this fraction of a language's text. In a large corpus
# every n-gram occurs somewhere, so without this cutoff even junk text would get full coverage.
NGRAM_COVERAGE = 0.9
# Drop an n-gram from a language if it is over this many times more frequent in another, e.g. quoted foreign text.
MAX_CONTRAST = 4
_SLOTS_PER_GRAM = 16
_LEAST_SLOT_BITS = 16
_HASH_BITS = 32
# Number of filter slots that a task builds at a time.
_BLOCK_SLOTS = 1 << 18
_NGRAM_HASH_BASE = 0x01000193
# One odd multiplier per Bloom filter hash function.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_FILTER_KEYS = ["lang", "length"]


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Per-language Bloom filters, with languages sorted by descending amount of training text.

    Bit ``n % 8`` of ``masks[length - 1, n // 8, slot]`` belongs to language n. The other two arrays have one row
    per n-gram length and one column per language. ``usual_coverage`` is the expected fraction of an unseen text's
    n-grams that its own language's filter contains.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    usual_coverage: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        *,
        corroborated: bool = False,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> LanguageFilters:
        """Build the filters from the full ``text`` of every row with a ``lang``. Empty input yields no languages.

        To score the training rows themselves, set ``corroborated`` to keep only n-grams that occur in at least two
        distinct texts of a language. This stops a text's label from leaking into its own or its duplicates' scores.

        The filters are sized by their n-gram count, up to ``max_bytes`` in total. Beyond that, every n-gram is
        still inserted and the false positive rate rises, which the scores correct for. Input with more than
        ``MAX_LANGUAGES`` languages is rejected.
        """
        languages, frequent_ngrams = _select_frequent_ngrams(docs, corroborated)
        summary = frequent_ngrams.groupBy(*_FILTER_KEYS).agg(
            F.count("*"), F.sum(F.col("share") * F.col("recurs").cast("int"))
        )
        fill_ratios, expected_coverage = np.zeros((2, MAX_NGRAM_LENGTH, len(languages)))
        required_bits = _LEAST_SLOT_BITS
        num_groups = max(math.ceil(len(languages) / 8), 1)
        for language, length, num_ngrams, recurring_share in summary.collect():
            expected_coverage[length - 1, languages.index(language)] = recurring_share
            required_bits = max(
                required_bits, (num_ngrams * _SLOTS_PER_GRAM).bit_length()
            )
        slot_bits = min(
            required_bits,
            (max_bytes // (num_groups * MAX_NGRAM_LENGTH)).bit_length() - 1,
            _HASH_BITS,
        )

        blocks = (
            frequent_ngrams.select(*_FILTER_KEYS, "gram")
            .mapInArrow(
                partial(_bloom_slot_batches, slot_bits),
                "lang string, length int, block int, slot int",
            )
            .groupBy(*_FILTER_KEYS, "block")
            .applyInArrow(
                lambda slots: _build_filter_block(slots),
                "lang string, length int, block int, bits binary",
            )
        )
        masks = np.zeros((MAX_NGRAM_LENGTH, num_groups, 2**slot_bits), np.uint8)
        for language, length, block, packed in blocks.collect():
            lang_index = languages.index(language)
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            masks[length - 1, lang_index // 8, block * _BLOCK_SLOTS :][
                : len(bits)
            ] |= bits << (lang_index % 8)
            fill_ratios[length - 1, lang_index] += np.count_nonzero(bits) / 2**slot_bits
        return cls(
            languages, masks, fill_ratios ** len(_HASH_MULTIPLIERS), expected_coverage
        )

    @property
    def usual_scores(self) -> np.ndarray:
        """The expected score of an unseen text in each language."""
        return self._weighted(
            self.usual_coverage[:, None] * (1 - self.false_positive_rates[:, None])
        )[0]

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language scores and its letter count."""
        mask_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hit_rates, ngram_counts = [], []
        for mask_groups, (ngrams, counts) in zip(self.masks, _hash_ngrams(texts)):
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            hits = []
            slots = _bloom_slots(ngrams, mask_groups.shape[1].bit_length() - 1)
            for masks in mask_groups:
                match_masks = np.bitwise_and.reduce(
                    [masks.take(probe_slots) for probe_slots in slots]
                )
                histograms = np.bincount(
                    bin_offsets + match_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits.append(histograms @ mask_to_bits)
            hit_rates.append(
                np.hstack(hits)[:, : len(self.languages)]
                / np.maximum(counts, 1)[:, None]
            )
            ngram_counts.append(counts)
        # Correct for false positives: hit_rate - fp_rate = true_coverage * (1 - fp_rate).
        return (
            self._weighted(
                np.array(hit_rates) - self.false_positive_rates[:, None]
            ).clip(0, 1),
            ngram_counts[0],
        )

    def guess(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_languages``."""
        broadcast_filters = broadcast_model(self)
        predict_udf = chunked_udf(
            lambda texts: broadcast_filters.value._decide(texts),
            "lang_pred string, score double",
            CHUNK_BYTES // 8,
        )
        return predict_udf(sanitise_text(text))

    def _weighted(self, excess_hit_rates: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the true coverage over n-gram lengths. A saturated filter gets zero weight.

        The input is true_coverage * (1 - fp_rate), indexed by length, text and language.
        """
        weights = 2.0 ** np.arange(MAX_NGRAM_LENGTH)
        return np.einsum("l,ltn->tn", weights, excess_hit_rates) / np.maximum(
            weights @ (1 - self.false_positive_rates), 1e-9
        )

    def _decide(self, texts: pa.Array) -> pa.Array:
        scores, letter_counts = self.coverage(texts)
        # Round so that the false positive correction for nearly empty filters does not break ties.
        scores = np.column_stack([scores.round(7), np.zeros(len(texts))])
        best_indices = np.where(
            letter_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram coverage of ``text``, and that coverage as ``score``.

    Coverage is a weighted mean over n-gram lengths, with the weight doubling at each length. Texts are never
    truncated. A text that is null or has no letters gets ``und`` with score 0, as does every text if the filters
    contain no languages. Ties go to the language with more training text. Rows are scored independently and all
    are preserved, including duplicates. Empty input yields empty output. Existing columns with either name are
    overwritten.
    """
    prediction_col = unique_column_name(docs, "guess")
    fields = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(prediction_col, filters.guess())
        .withColumns(fields)
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    least_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows that ``identify_languages`` assigns to one of ``languages`` (default: all trained).

    A text must score above ``least_score`` times its language's expected score, which can be low for languages
    with large alphabets.
    """
    prediction_col = unique_column_name(docs, "guess")
    expected_scores = dict(zip(filters.languages, filters.usual_scores.tolist()))
    selected = [
        name for name in expected_scores if languages is None or name in languages
    ]
    thresholds = F.map_from_arrays(
        F.lit(selected),
        F.lit([least_score * expected_scores[name] for name in selected]),
    )
    threshold = F.try_element_at(
        thresholds.cast("map<string, double>"), F.col(prediction_col).lang_pred
    )
    return (
        docs.withColumn(prediction_col, filters.guess())
        .filter(F.col(prediction_col).score > threshold)
        .drop(prediction_col)
    )


def _select_frequent_ngrams(
    docs: DataFrame, corroborated: bool
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages by descending letter count, and their n-grams as (lang, length, gram, share, recurs)."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    partial_counts = labelled.withColumn("digest", F.hash("text")).mapInArrow(
        _count_ngrams,
        "lang string, length int, gram bigint, times bigint, least bigint, greatest bigint",
    )
    in_multiple_texts = (F.min("least") < F.max("greatest")).alias("recurs")
    counts = stage(
        partial_counts.groupBy(*_FILTER_KEYS, "gram").agg(
            F.sum("times").alias("times"), in_multiple_texts
        )
    )

    histogram = counts.groupBy(*_FILTER_KEYS, "times").agg(F.sum("times").alias("mass"))
    filter_window = Window.partitionBy(*_FILTER_KEYS)
    preceding_mass = F.sum("mass").over(filter_window.orderBy(F.desc("times"))) - F.col(
        "mass"
    )
    cutoffs = (
        histogram.withColumns(
            {
                "total": F.sum("mass").over(filter_window),
                "more_frequent": preceding_mass,
            }
        )
        .filter(F.col("more_frequent") < NGRAM_COVERAGE * F.col("total"))
        .groupBy(*_FILTER_KEYS, "total")
        .agg(F.min("times").alias("least_times"))
    )
    cutoffs = collect_bounded(
        cutoffs, MAX_LANGUAGES * MAX_NGRAM_LENGTH, "the list of the languages' filters"
    )
    letter_totals = cutoffs.filter(pc.field("length") == 1).sort_by(
        [("total", "descending"), ("lang", "ascending")]
    )

    share = F.col("share")
    frequent_ngrams = (
        counts.join(
            F.broadcast(docs.sparkSession.createDataFrame(cutoffs)), _FILTER_KEYS
        )
        .withColumn("share", F.col("times") / F.col("total"))
        .withColumn(
            "top_share", F.max(share).over(Window.partitionBy("length", "gram"))
        )
        .filter(
            (F.col("times") >= F.col("least_times"))
            & (share * MAX_CONTRAST >= F.col("top_share"))
        )
        .filter(F.col("recurs") | F.lit(not corroborated))
    )
    return tuple(letter_totals["lang"].to_pylist()), stage(
        frequent_ngrams.select(*_FILTER_KEYS, "gram", "share", "recurs")
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashed n-grams of all texts and the n-gram count per text.

    For lengths of 2 and up, words are padded with a boundary symbol on both sides. A padded word that is still
    shorter than the length counts as a single n-gram.
    """
    code_points, text_lengths = to_code_points(texts)
    is_letter = build_letter_mask(code_points).take(code_points)
    starts = lengths_to_offsets(text_lengths)[:-1]
    symbols = code_points * is_letter
    follows_letter = np.roll(is_letter, 1)
    is_fourgram_end = follows_letter & (np.roll(is_letter, 2) | ~is_letter)
    for length, mask in enumerate(
        (is_letter, is_letter | follows_letter, follows_letter, is_fourgram_end), 1
    ):
        yield encode_word_ngrams(symbols, length, _NGRAM_HASH_BASE)[
            mask
        ], np.add.reduceat(mask, starts, dtype=np.int64)


def _bloom_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        (ngrams * multiplier) >> np.uint32(_HASH_BITS - slot_bits)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's count per chunk, with the min and max digest of the texts that contain it."""
    for batch in batches:
        for language in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(
                get_lengths(lang_batch["text"]), CHUNK_BYTES // 4
            ):
                digests = lang_batch["digest"][chunk].to_numpy().view(np.uint32)
                for length, (ngrams, counts) in enumerate(
                    _hash_ngrams(lang_batch["text"][chunk]), 1
                ):
                    pairs = np.column_stack(
                        [np.repeat(digests, counts), ngrams]
                    ).astype("<u4", copy=False)
                    pairs.view("<u8").sort(axis=0)
                    starts = np.flatnonzero(
                        np.append(True, pairs[1:, 1] != pairs[:-1, 1])[: len(pairs)]
                    )
                    run_lengths = np.diff(starts, append=len(pairs))
                    (min_digest, ngram), max_digest = (
                        pairs[starts].astype(np.int64).T,
                        pairs[starts + run_lengths - 1, 0],
                    )
                    key_columns = {
                        "lang": pa.repeat(language, len(ngram)),
                        "length": np.full(len(ngram), length, np.int32),
                    }
                    yield pa.record_batch(
                        key_columns
                        | {
                            "gram": ngram,
                            "times": run_lengths,
                            "least": min_digest,
                            "greatest": max_digest.astype(np.int64),
                        }
                    )


def _bloom_slot_batches(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe_slots in _bloom_slots(
            batch["gram"].to_numpy().astype(np.uint32), slot_bits
        ):
            blocks, slots = (
                part.astype(np.int32) for part in np.divmod(probe_slots, _BLOCK_SLOTS)
            )
            yield pa.record_batch(
                {name: batch[name] for name in _FILTER_KEYS}
                | {"block": blocks, "slot": slots}
            )


def _build_filter_block(slots: pa.Table) -> pa.Table:
    bits = np.packbits(np.bincount(slots["slot"].to_numpy()) > 0)
    return slots.select([*_FILTER_KEYS, "block"])[:1].append_column(
        "bits", [[bits.tobytes()]]
    )
