from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import jobs
from modelyard.llm.language_id import (
    MAX_CONTRAST,
    NGRAM_COVERAGE,
    LanguageFilters,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal


def make_synthetic_text(rng: random.Random, lang_index: int, num_words: int) -> str:
    """Generate random words from a six-letter alphabet unique to the given synthetic language."""
    alphabet = [chr(0x4E00 + 6 * lang_index + offset) for offset in range(6)]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def char_ngrams(text: str, n: int) -> list[str]:
    words = [
        word if n == 1 else f" {word} "
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    return [
        word[start : start + n]
        for word in words
        for start in range(max(len(word) - n + 1, 1))
    ]


def exact_scores(
    train_rows: list[tuple[str, str]], texts: list[str], corroborated: bool = False
) -> dict:
    """Score the texts for each language using exact n-gram sets instead of probabilistic filters."""
    scores = {lang: np.zeros(len(texts)) for _, lang in train_rows}
    for n in (1, 2, 3, 4):
        term_freqs, doc_freqs = ({lang: Counter() for lang in scores} for _ in range(2))
        for (text, lang), copies in Counter(train_rows).items():
            term_freqs[lang].update(char_ngrams(text, n) * copies)
            doc_freqs[lang].update(set(char_ngrams(text, n)))
        totals, text_ngrams = {lang: term_freqs[lang].total() for lang in scores}, [
            char_ngrams(text, n) for text in texts
        ]
        for lang, counts in term_freqs.items():
            counts_desc = np.sort(list(counts.values()))[::-1]
            min_count = counts_desc[
                counts_desc.cumsum() - counts_desc < NGRAM_COVERAGE * totals[lang]
            ][-1]
            profile = {
                ngram
                for ngram, count in counts.items()
                if count >= min_count and doc_freqs[lang][ngram] > corroborated
                if count / totals[lang] * MAX_CONTRAST
                >= max(term_freqs[other][ngram] / totals[other] for other in term_freqs)
            }
            hit_rates = [
                sum(ngram in profile for ngram in ngrams) / max(len(ngrams), 1)
                for ngrams in text_ngrams
            ]
            scores[lang] += 2 ** (n - 1) / 15 * np.array(hit_rates)
    return scores


@pytest.mark.parametrize("corroborated", [False, True])
def test_filter_scores_approximate_exact_scores(spark, corpus, corroborated):
    rows = [
        row
        for row in corpus.rows("documents")
        if row["lang"] and 300 < len(row["text"] or "") < 3000
    ]
    train_rows = [(row["text"], row["lang"]) for row in rows[:200]]
    texts = [row["text"] for row in rows[150:250]]
    docs = table(spark, "documents", [(None, *row) for row in train_rows])
    filters = LanguageFilters.learn(docs, corroborated=corroborated)
    expected = exact_scores(train_rows, texts, corroborated)
    errors = np.abs(
        filters.coverage(pa.array(texts))[0].T
        - [expected[lang] for lang in filters.languages]
    )
    assert errors.max() < 0.03 and errors.mean() < 0.001


def test_drops_labelled_and_unlabelled_gibberish(spark, corpus):
    # Synthetic data: texts of random letters. Half are labelled as English, and some of those are duplicated.
    rng = random.Random(0)
    gibberish = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(150))
        for _ in range(100)
    ]
    clean_rows = [
        (1, row["text"], row["lang"])
        for row in corpus.rows("documents")
        if row["lang"] and row["text"]
    ]
    noise_rows = [(0, text, "en") for text in gibberish[:50] + gibberish[:5]] + [
        (0, text, None) for text in gibberish[50:]
    ]
    docs = table(spark, "documents", clean_rows + noise_rows)
    counts_by_id = dict(
        filter_by_language(docs, LanguageFilters.learn(docs, corroborated=True))
        .groupBy("doc_id")
        .count()
        .take(2)
    )
    assert 0 not in counts_by_id and counts_by_id[1] >= 0.998 * len(clean_rows)


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, corpus, new_dataset
):
    docs = corpus.rows("documents")
    held_out_ids = {
        row["doc_id"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out_ids else row
        for row in docs
    ]
    dataset = new_dataset().add("documents", masked_rows)
    result = {
        row.doc_id: row
        for row in jobs.document_languages(spark, dataset.path).collect()
    }
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out_ids
    for row in docs:
        prediction = result[row["doc_id"]]
        assert (prediction.lang_pred != "und") == any(
            map(str.isalpha, row["text"] or "")
        )
        assert prediction.lang_pred != "hidden" and 0 <= prediction.score <= 1
    eval_rows = [
        row
        for row in docs
        if row["doc_id"] in held_out_ids and row["lang"] and row["text"]
    ]
    assert (
        np.mean([result[row["doc_id"]].lang_pred == row["lang"] for row in eval_rows])
        >= 0.97
    )


def test_distinguishes_many_languages_and_corrects_for_false_positives(spark):
    rng = random.Random(0)
    rows = [(i, make_synthetic_text(rng, i, 4000), f"l{i:02}") for i in range(11)]
    filters = LanguageFilters.learn(table(spark, "documents", rows), max_bytes=2**15)
    assert (
        filters.masks.nbytes == 2**15 and filters.false_positive_rates[-1].min() > 0.2
    )
    scores, _ = filters.coverage(
        pa.array([make_synthetic_text(rng, i, 2000) for i in range(11)])
    )
    assert np.abs(scores - np.eye(11)).max() < 0.25
    assert np.abs(scores - np.eye(11)).mean() < 0.04


@pytest.mark.parametrize(
    ("documents", "max_bytes", "corroborated"),
    [(200, 2**26, False), (200, 2**18, False), (3000, 2**26, True)],
)
def test_keeps_long_tailed_language_regardless_of_ngram_cardinality(
    spark, documents, max_bytes, corroborated
):
    # Synthetic data: texts without spaces, 1,000 n-grams each, drawn from 3,500 Zipf-distributed letters.
    weights = 1 / np.arange(1, 3501)
    letters = np.random.default_rng(0).choice(
        3500, (documents + 200, 1001), p=weights / weights.sum()
    )
    texts = [
        (0x4E00 + row).astype("<u4").tobytes().decode("utf-32-le") for row in letters
    ]
    rows = [
        (doc_id, text, "zh" if doc_id < documents else None)
        for doc_id, text in enumerate(texts)
    ]
    unknown_text = "".join(random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω", k=1000))
    docs = table(
        spark,
        "documents",
        [
            *rows,
            (-1, "the house", "en"),
            (-1, "the houses", "en"),
            (-2, unknown_text, None),
        ],
    )
    filters = LanguageFilters.learn(
        docs, corroborated=corroborated, max_bytes=max_bytes
    )
    retained_ids = {
        row.doc_id
        for row in filter_by_language(docs, filters).select("doc_id").collect()
    }
    assert (
        retained_ids == set(range(-1, len(rows))) and filters.masks.nbytes <= max_bytes
    )
    assert (filters.false_positive_rates.max() < 0.035) == (max_bytes == 2**26)


def test_handles_edge_case_rows(spark):
    train_rows = [
        (1, "the inn " * 3, "en"),
        (2, "das glas", "de"),
        (3, None, "fr"),
        (4, "la casa", None),
    ]
    filters = LanguageFilters.learn(
        with_conflicting_columns(table(spark, "documents", train_rows))
    )
    cases = [
        (None, "und", 0.0),
        ("", "und", 0.0),
        ("12 ?!", "und", 0.0),
        ("x", "en", 0.0),
        ("das the", "en", 0.5),
    ]
    cases += [("DAS GLAS", "de", 1.0)] * 2 + [
        ("the " * 100_000 + "das " * 300_000, "de", 0.75)
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text, _, _ in cases])
    )
    assert_rows_equal(
        identify_languages(docs, filters).select("text", "lang_pred", "score"), cases
    )
    assert_rows_equal(
        filter_by_language(docs, filters, languages=["en"]),
        docs.filter("text = 'das the'"),
    )


def test_score_threshold_is_relative_to_typical_language_score(spark):
    train_df = table(spark, "documents", [(1, "das glas", "de"), (2, "glas das", "de")])
    docs = table(spark, "documents", [(1, "DAS GLAS"), (2, "the das das das")])
    assert_rows_equal(
        filter_by_language(docs, LanguageFilters.learn(train_df), least_score=0.8),
        docs.filter("doc_id = 1"),
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = table(spark, "documents", [])
    filters = LanguageFilters.learn(empty_df)
    assert identify_languages(empty_df, filters).collect() == []
    assert (
        identify_languages(table(spark, "documents", [(1, "text")]), filters)
        .first()
        .lang_pred
        == "und"
    )
