from __future__ import annotations

import math
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.llm import deobfuscation, jobs
from modelyard.llm.deobfuscation import CharacterModel
from modelyard.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "loser"]
BENIGN_WORDS = "you are a good kind friend and i see the little garden is full of trees it looks well in summer".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(600)]
    texts = [
        (doc_id, " ".join(rng.choices(BENIGN_WORDS, k=20) + rng.sample(INSULTS, toxic)))
        for doc_id, _, toxic in labels
    ]
    edge_case_labels = [(0, None, 0), (1, None, None), (None, None, 1), (9999, None, 1)]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [*texts, texts[0], (None, None)])
    )
    return ToxicityModel.learn(
        docs_df, table(spark, "labels", labels + edge_case_labels)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot!"),
        ("a $tup!d l0s3r", "a stupid loser"),
        ("you are s t u p i d.", "you are stupid."),
        ("i.d.i.o.t", "idiot"),
        ("you are stu pid", "you are stupid"),
        ("id iot", "idiot"),
        ("i diot", "idiot"),
        ("1 diot", "idiot"),
        ("you are 5 tupid", "you are stupid"),
        ("see 4 trees and 1 garden", "see 4 trees and 1 garden"),
        ("little l0s 3r", "little loser"),
        ("a l o s e r", "a loser"),
        ("stuuuuupiiid looooser", "stupid loser"),
        ("l 0 s 3 r", "loser"),
        ("id\u200biot", "idiot"),
        (
            "Good  trees,\nin 2024 it looks well-kept (full)",
            "good trees, in 2024 it looks well-kept (full)",
        ),
        ("", ""),
    ],
)
def test_restore_reverses_obfuscation_and_preserves_plain_text(model, written, meant):
    assert model.characters.restore(pa.array([written])).to_pylist() == [meant]


def test_restore_reverses_obfuscation_at_any_offset_in_long_span(model):
    prefixes = [
        "garden," * n_long + "you," * n_short
        for n_long in range(20)
        for n_short in range(4)
    ]
    restored = model.characters.restore(
        pa.array([f"{prefix}s.t.u.p.1.d" for prefix in prefixes])
    )
    assert restored.to_pylist() == [f"{prefix}stupid" for prefix in prefixes]


def test_span_splitting_does_not_change_results(model, monkeypatch):
    # Synthetic data: words with randomly inserted spaces, symbols and repeated letters.
    rng = random.Random(2)
    clean_texts = [
        " ".join(rng.choices(BENIGN_WORDS + INSULTS, k=rng.randrange(12)))
        for _ in range(2000)
    ]
    texts = pa.array(
        "".join(c + rng.choice([""] * 30 + [" "] * 8 + [c, "1", "."]) for c in text)
        for text in clean_texts
    )
    split_result = model.characters.restore(texts)
    monkeypatch.setattr(
        CharacterModel, "_may_join", lambda _, pieces: np.ones(len(pieces) - 1, bool)
    )
    assert split_result.to_pylist() == model.characters.restore(texts).to_pylist()


def test_restore_collapses_a_million_repeated_letters(model):
    assert model.characters.restore(
        pa.array([f"you l{'o' * 10**6}ser"])
    ).to_pylist() == ["you loser"]


@pytest.mark.parametrize("longest_in_step", [0, 6, 100])
def test_viterbi_finds_minimum_cost_path(monkeypatch, longest_in_step):
    monkeypatch.setattr(deobfuscation, "_LONGEST_IN_STEP", longest_in_step)
    rng = np.random.default_rng(0)
    model = CharacterModel(rng.integers(0, 200, 32**4).astype(np.int16))
    symbols = rng.integers(0, 4, (4, 60))
    costs = rng.integers(0, 150, (4, 60))
    costs[1:][rng.random((3, 60)) < 0.4] = -1
    starts = np.array([0, 1, 7, 14, 20, 27, 33, 40, 46, 53])
    stops = np.append(starts[1:], 60)

    def path_cost(start: int, arcs: tuple) -> int:
        total = context = 0
        for pos, arc in enumerate(arcs, start):
            total += costs[arc, pos]
            if arc != 3:
                ngram = context * 32 + symbols[arc, pos]
                total = total + int(model.costs[ngram])
                context = ngram % 32**3 if symbols[arc, pos] else 0
        return total

    best_arcs = model.best_arcs(symbols, costs, starts, stops)
    for start, stop in zip(starts, stops):
        paths = product(
            *(np.flatnonzero(costs[:, pos] >= 0) for pos in range(start, stop))
        )
        assert path_cost(start, best_arcs[start:stop]) == min(
            path_cost(start, path) for path in paths
        )


def test_flags_obfuscated_insults_at_any_offset_but_not_edge_case_rows(spark, model):
    long_text = " ".join(random.Random(1).choices(BENIGN_WORDS, k=200_000))
    toxic_texts = ["you 1d10t", "you 1d10t", "S T U P I D", f"{long_text} l0000ser"]
    rows = [(1, text) for text in toxic_texts] + [
        (None, text) for text in [*EDGE_CASE_TEXTS, long_text, "x1" * 50_000]
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(table(spark, "documents", rows)), model
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "predicted", "score between 0 and 1"),
        [(n, n or 0, True) for n, _ in rows],
    )


@pytest.mark.parametrize(("sightings", "least_score"), [(10, 0.45), (30, THRESHOLD)])
def test_learns_co_occurring_insult_but_not_word_seen_once(
    spark, sightings, least_score
):
    toxic_texts = (
        ["you idiot"] * 30 + ["you stupid idiot"] * sightings + ["you gardener"]
    )
    texts = toxic_texts + ["you friend"] * 100
    labels_df = table(
        spark,
        "labels",
        [
            (doc_id, None, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(texts))
        ],
    )
    model = ToxicityModel.learn(
        table(spark, "documents", list(enumerate(texts))), labels_df
    )
    scored_df = score_toxicity(
        table(spark, "documents", [(1, "idiot"), (2, "stupid"), (3, "gardener")]), model
    )
    scores = {row.text: row.score for row in scored_df.collect()}
    assert (
        scores["gardener"] < THRESHOLD <= scores["idiot"]
        and scores["stupid"] >= least_score
    )


def test_score_is_noisy_or_of_restored_words_and_stems(spark, model):
    rng = random.Random(3)
    weights = dict(zip(model.terms.to_pylist(), model.weights))
    texts = [
        " ".join(
            rng.choices([*BENIGN_WORDS, *INSULTS, "idiots", "l0s3r", "stupor"], k=5)
        )
        for _ in range(200)
    ]
    expected = []
    for text, restored in zip(
        texts, model.characters.restore(pa.array(texts)).to_pylist()
    ):
        terms = {
            f"{word} "[:length] for word in restored.split() for length in (4, 6, None)
        }
        expected.append(
            (
                text,
                1
                - math.exp(-model.base)
                * math.prod(math.exp(-weights.get(t, 0)) for t in terms),
            )
        )
    scored_df = score_toxicity(table(spark, "documents", list(enumerate(texts))), model)
    assert_rows_equal(scored_df.select("text", "score"), expected)


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(1000)]
    texts = [
        " ".join([*rng.choices(BENIGN_WORDS, k=8), *(insults * 6)[n : n + 1]])
        for n in range(10_000)
    ]
    labels_df = table(
        spark,
        "labels",
        [(doc_id, None, int(doc_id < 6000)) for doc_id in range(10_000)],
    )
    model = ToxicityModel.learn(
        table(spark, "documents", list(enumerate(texts))), labels_df
    )
    unseen_df = table(
        spark,
        "documents",
        [(doc_id, f"you {insult}") for doc_id, insult in enumerate(insults)],
    )
    assert score_toxicity(unseen_df, model).filter("predicted = 1").count() == 1000


def test_empty_training_set_gives_zero_scores(spark):
    empty_df = table(spark, "documents", [])
    model = ToxicityModel.learn(empty_df, table(spark, "labels", []))
    assert score_toxicity(empty_df, model).count() == 0
    assert (
        score_toxicity(table(spark, "documents", [(1, "idiot")]), model).first().score
        == 0
    )


def test_job_is_accurate_on_held_out_documents(spark, large):
    # Exclude low-quality documents labelled toxic: some contain no toxic words, so the model cannot detect them.
    labels = pq.read_table(f"{large}/labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if row["quality"] or not row["toxic"]
    }
    result = jobs.document_toxicity(spark, large).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    label_pred_pairs = np.array(
        [
            (ground_truth[row.doc_id], row.predicted)
            for row in result
            if row.held_out and row.doc_id in ground_truth
        ]
    )
    assert label_pred_pairs[label_pred_pairs[:, 0] == 1, 1].mean() >= 0.88
    assert label_pred_pairs[label_pred_pairs[:, 0] == 0, 1].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, new_dataset):
    def flip_held_out_label(row: dict) -> dict:
        return (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )

    flipped_data = new_dataset().add("documents", corpus.table("documents"))
    flipped_data.add("labels", [*map(flip_held_out_label, corpus.rows("labels"))])
    assert_rows_equal(
        jobs.document_toxicity(spark, flipped_data.path),
        jobs.document_toxicity(spark, corpus.path),
    )
