from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import jobs, sql
from modelyard.llm.cliques import find_cliques, is_near_pivot, majority_shingles
from modelyard.llm.components import connected_components
from modelyard.llm.count_tree import CountTree
from modelyard.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_link_counts,
    jaccard_links,
)
from modelyard.llm.shingles import BANDS, JaccardThreshold, shingle_sets
from modelyard.plans.sizing import join_few, without_few
from modelyard.sources.tables import create_literal_df
from tests.llm.corpus import (
    random_words,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def make_near_duplicates(
    rng: random.Random, count: int, length: int, max_edits: int
) -> list[str]:
    """Generate texts by lightly editing earlier ones, so that many pairs fall near the similarity threshold."""
    variants = [random_words(rng, length)]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng, rng.randint(len(words) < 2, 2)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_job_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, corpus.path),
        corpus.sql(sql.DOCUMENT_COMPONENTS),
    )


def test_job_counts_links_between_already_connected_documents(spark, new_dataset):
    words = random_words(random.Random(5), 110)
    texts = [" ".join(words[start : start + 100]) for start in (0, 0, 1, 2, 7)] + [
        "on its own"
    ]
    dataset = new_dataset().add(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    result = jobs.near_duplicate_documents(spark, dataset.path).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows_equal(
        result, [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 0, 4), (4, 0, 1), (5, 5, 0)]
    )


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.9), (5, 0.8)])
def test_finds_all_links_when_groups_span_multiple_shards(spark, width, similarity):
    rng = random.Random(width)
    boilerplate = random_words(rng, 60)
    texts = (
        make_near_duplicates(rng, 500, 122, 4)
        + make_near_duplicates(rng, 60, 30, 1)
        + ["the same text again"] * 100
    )
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randint(1, 40)))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    sets = [reference_shingles(text, width) for text in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], similarity)
    ]
    expected = reference_connected_components(range(len(sets)), links)
    assert 20 < len(set(expected.values())) < 500

    docs = table(spark, "documents", list(enumerate(texts)))
    components_df = jaccard_components(
        docs, width=width, similarity=similarity, shard_shingles=20_000
    )
    assert_rows_equal(
        components_df,
        [(doc_id, len(sets[doc_id]), root) for doc_id, root in expected.items()],
    )

    degrees = Counter(chain.from_iterable(links))
    counts_df = jaccard_link_counts(
        docs, width=width, similarity=similarity, shard_shingles=20_000
    )
    assert_rows_equal(counts_df, [(doc_id, degrees[doc_id]) for doc_id in expected])

    links_df = jaccard_links(
        docs, width=width, similarity=similarity, shard_shingles=20_000
    )
    assert_rows_equal(
        links_df,
        [
            (doc_id, len(sets[doc_id]), root, degrees[doc_id])
            for doc_id, root in expected.items()
        ],
    )


def replace_random_words(rng: random.Random, words: list[str], num_edits: int) -> str:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def test_links_within_between_and_outside_cliques_match_brute_force(spark, monkeypatch):
    rng, cliques = random.Random(6), []
    words = random_words(rng, 210)
    originals = [words[:200], words[6:206], random_words(rng, 150)]
    texts = [
        replace_random_words(rng, original, edits)
        for original in originals
        for edits in [1] * 170 + [2, 3, 5] * 10
    ]
    rows = list(enumerate(rng.sample(texts + texts[::9], len(texts) + len(texts[::9]))))
    rows += rows[:20]
    sets = [reference_shingles(text, 3) for _, text in rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(sets[a], sets[b], 0.9)
    ]
    roots = reference_connected_components(
        {doc_id for doc_id, _ in rows}, [(rows[a][0], rows[b][0]) for a, b in links]
    )
    degrees = Counter(chain.from_iterable(links))

    def spy_find_cliques(*args):
        cliques.append(find_cliques(*args))
        return cliques[-1]

    monkeypatch.setattr("modelyard.llm.jaccard_join.find_cliques", spy_find_cliques)
    result = jaccard_links(
        table(spark, "documents", rows), width=3, similarity=0.9, shard_shingles=40_000
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(sets[i]), roots[doc_id], degrees[i])
            for i, (doc_id, _) in enumerate(rows)
        ],
    )
    assert cliques[0].count() >= 150


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_sets_near_same_pivot_are_pairwise_similar(similarity):
    rng = random.Random(7)
    threshold = JaccardThreshold.at_least(similarity)
    words = random_words(rng, 160)
    texts = [
        replace_random_words(
            rng, words[: rng.randint(150, 160)], rng.randint(0, 4) ** 2
        )
        for _ in range(120)
    ]
    sets = shingle_sets(pa.array(texts), 3)
    near_pivot = [
        reference_shingles(text, 3)
        for text, s in zip(texts, sets)
        if is_near_pivot(s, majority_shingles(sets), threshold)
    ]
    assert 10 < len(near_pivot) < len(texts)
    assert all(
        is_similar(left, right, similarity)
        for left, right in combinations(near_pivot, 2)
    )


def test_finds_components_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(
        "modelyard.llm.jaccard_join.join_few", partial(join_few, max_bytes=0)
    )
    words = random_words(random.Random(4), 200)
    docs = table(
        spark,
        "documents",
        list(enumerate(map(" ".join, [words[:100], words[1:100], words[100:]]))),
    )
    assert_rows_equal(jaccard_components(docs), [(0, 96, 0), (1, 95, 0), (2, 96, 2)])


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 0.97])
def test_cell_overlap_of_similar_sets_exceeds_spare_cell_count(similarity):
    rng = np.random.default_rng(0)
    threshold = JaccardThreshold.at_least(similarity)
    for overlap in [*range(1, 140), 250, 255, 256, 1000, 1023, 1024]:
        max_differences = threshold.most_differences(overlap)
        for num_left_only in {0, max_differences // 2} if max_differences else ():
            hashes = rng.integers(0, 2**64, overlap + max_differences, np.uint64)
            left = np.sort(hashes[: num_left_only + overlap])
            right = np.sort(hashes[num_left_only:])
            band = len(left).bit_length()
            common_cells = np.intersect1d(threshold.cells(left), threshold.cells(right))
            assert np.count_nonzero(
                common_cells % BANDS == band
            ) > threshold.spare_cells(band)


def test_count_tree_finds_all_similar_sets_and_prunes_most_others():
    rng = random.Random(1)
    texts = [
        text
        for _ in range(60)
        for text in make_near_duplicates(rng, 6, rng.randint(5, 400), 4)
    ]
    sets = shingle_sets(pa.array(texts), 3)
    reference_sets = [reference_shingles(text, 3) for text in texts]
    tree = CountTree(sets, JaccardThreshold.at_least(0.9))
    full_mask = np.ones(len(sets), bool)
    for probe, reference_probe in zip(sets[::3], reference_sets[::3]):
        expected = [
            i
            for i, candidate in enumerate(reference_sets)
            if is_similar(reference_probe, candidate, 0.9)
        ]
        assert sorted(tree.similar(probe, full_mask)) == expected
        assert len(tree.candidates(probe, full_mask)) <= 6


def test_links_pairs_exactly_at_threshold_and_handles_edge_cases(spark):
    words = random_words(random.Random(2), 13)
    text_9, text_10, text_11 = (
        " ".join(words[: num_shingles + 2]) for num_shingles in (9, 10, 11)
    )
    rows = [
        (3, text_9),
        (2, text_10.upper()),
        (4, None),
        (5, ""),
        (6, " "),
        (None, text_9),
        (7, "x y"),
        (7, "x y"),
    ]
    rows += [(8, "X  y"), (9, "É"), (10, "é"), (11, text_11.replace(words[0], "other"))]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    expected = [
        (3, 9, 2),
        (2, 10, 2),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (None, 9, None),
        (7, 1, 7),
        (7, 1, 7),
    ]
    expected += [(8, 1, 7), (9, 1, 9), (10, 1, 10), (11, 11, 11)]
    assert_rows_equal(jaccard_components(docs, width=3, similarity=0.9), expected)
    degrees = {2: 1, 3: 1, 7: 2, 8: 2}
    assert_rows_equal(
        jaccard_link_counts(docs, width=3, similarity=0.9),
        [(n, degrees.get(n, 0)) for n, _ in rows],
    )
    assert_rows_equal(
        jaccard_links(docs, width=3, similarity=0.9),
        [(*row, degrees.get(row[0], 0)) for row in expected],
    )


def test_deduplication_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [(2, "same"), (1, "same"), (3, None)])
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id != 2"))
    assert drop_near_duplicates(table(spark, "documents", [])).count() == 0
    assert jaccard_link_counts(table(spark, "documents", [])).count() == 0
    assert jaccard_links(table(spark, "documents", [])).count() == 0


def test_deduplicates_when_duplicates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(
        "modelyard.llm.jaccard_join.without_few", partial(without_few, max_bytes=0)
    )
    docs = with_conflicting_columns(
        table(spark, "documents", [(2, "same"), (1, "same"), (3, None), (None, "same")])
    )
    assert_rows_equal(
        drop_near_duplicates(docs), docs.filter("doc_id is distinct from 2")
    )


def test_connected_components_of_long_path_and_large_star_graphs(
    spark, many_partitions
):
    path_nodes = random.Random(3).sample(range(-500, 500), 1000)
    links = [
        *zip(path_nodes, path_nodes[1:]),
        *((9000, leaf) for leaf in range(2000, 5000)),
        (7, 7),
        (None, 1500),
    ]
    result = connected_components(
        create_literal_df(spark, links, "one bigint, other bigint")
    )
    assert_rows_equal(
        result,
        [(n, -500) for n in range(-499, 500)]
        + [(n, 2000) for n in [*range(2001, 5000), 9000]],
    )
