from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import jobs, sql, top_k, top_k_scan
from modelyard.llm.embedding_duplicates import HyperplaneLSH, embedding_components
from modelyard.llm.top_k import top_inner_products
from modelyard.llm.top_k_scan import NO_SCORE, TopKScan
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [1.0, math.nan]),
    (-4, [math.inf, 1.0]),
]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.normal(scale=0.25, size=(300, 32))
    chain = rng.normal(size=32) + np.cumsum(
        rng.normal(scale=0.22, size=(60, 32)), axis=0
    )
    vectors = rng.permutation(
        np.vstack(
            [cluster, chain, rng.normal(size=(300, 32)), np.tile(cluster[0], (50, 1))]
        )
    )
    vectors = vectors.astype(np.float32)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = table(spark, "embeddings", list(enumerate(vectors.tolist())))
    result = embedding_components(embeddings_df, recall=1 - 1e-7, block_rows=64)
    assert_rows_equal(
        result,
        [
            (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_near_duplicate_job_finds_pairs_just_above_threshold_and_none_below(
    spark, new_dataset
):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = np.tile([0.9501, 0.9499], 500)[:, None]
    vectors = np.vstack(
        [base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    dataset = new_dataset().add(
        "embeddings",
        [{"vec_id": n, "embedding": v} for n, v in enumerate(vectors.tolist())],
    )
    link_counts = np.array(
        [
            row.n_links
            for row in sorted(
                jobs.near_duplicate_embeddings(spark, dataset.path).collect()
            )
        ]
    )
    assert (
        link_counts[0::2].mean() >= 0.99
        and link_counts.max() == 1
        and not link_counts[1::2].any()
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_lsh_meets_target_recall_at_any_size(vectors):
    lsh = HyperplaneLSH.sized_for(vectors, 0.95, 0.999, 0)
    assert 1 - (1 - (1 - math.acos(0.95) / math.pi) ** lsh.bits) ** lsh.tables >= 0.999
    assert vectors / 2**lsh.bits <= 256


def test_components_handle_edge_case_vectors(spark):
    isolated = [
        *INVALID_EMBEDDINGS,
        (1, [0.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows = [
        *isolated,
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (6, [3e38, 0.0]),
        (6, None),
        (7, [1.0, -0.0]),
    ]
    result = embedding_components(
        with_conflicting_columns(table(spark, "embeddings", rows))
    )
    assert_rows_equal(
        result,
        [(n, 0, n, True) for n, _ in isolated] + [(n, 2, 5, n == 5) for n in (5, 6, 7)],
    )


def test_search_job_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        jobs.nearest_embeddings(spark, corpus.path), corpus.sql(sql.TOP_INNER_PRODUCTS)
    )


def test_multi_block_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.abs(rng.normal(size=(900, 12)))
        * rng.lognormal(size=(900, 1))
        * 0.7 ** np.arange(12)
    )
    vectors[::3], vectors[10], vectors[20] = vectors[0] * 4, 0, -1
    vectors = vectors.astype(np.float32)
    quantized = np.floor(4 * vectors.astype(float)).astype(np.int64)
    expected = []
    for query_id in range(0, 900, 10):
        scores = (quantized @ quantized[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    df = table(spark, "embeddings", list(enumerate(vectors.tolist())))
    assert_rows_equal(
        top_inner_products(
            df.filter("vec_id % 10 = 0"), df, k=7, scale=4, block_values=32 * 200
        ),
        expected,
    )


def reference_top_k(vectors: list[list[int]], query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (
            sum(x * y for x, y in zip(vectors[query_id], candidate))
            for candidate in vectors
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def make_embeddings_df(spark, vectors: list[list[int]]):
    return table(
        spark,
        "embeddings",
        [(vec_id, [*map(float, vector)]) for vec_id, vector in enumerate(vectors)],
    )


def test_queries_are_broadcast_in_bounded_batches_and_pruned_between_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    batch_sizes = []
    original_search = top_k._searched
    vectors = (9 * rng.normal(size=(1000, 6)) * rng.lognormal(size=(1000, 1))).astype(
        int
    )
    vectors[1::3], vectors[20] = vectors[1], 0
    monkeypatch.setattr(
        top_k,
        "_searched",
        lambda *args: batch_sizes.append(len(args[2])) or original_search(*args),
    )
    embeddings_df = make_embeddings_df(spark, vectors.tolist())
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result = top_inner_products(
        queries_df, embeddings_df, k=3, scale=1, block_values=320, broadcast_values=600
    )
    assert_rows_equal(result, reference_top_k(vectors.tolist(), range(0, 1000, 10), 3))
    assert (
        batch_sizes[:3] == [40, 40, 20]
        and len(batch_sizes) == 5
        and sum(batch_sizes[3:]) < 20
    )


def test_high_dimensional_outliers_are_not_truncated(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (60, 4)).tolist()
    vectors[0], vectors[7], vectors[9] = (
        [1] * 200_000,
        [0] * 199_999 + [500],
        [-9] * 4 + [2] * 70_000,
    )
    df = make_embeddings_df(spark, vectors)
    assert_rows_equal(
        top_inner_products(df, df, k=2, scale=1), reference_top_k(vectors, range(60), 2)
    )


def test_score_bounds_prune_most_exact_inner_products(monkeypatch):
    quantized = np.floor(
        64 * l2_normalize(np.random.default_rng(3).normal(size=(8000, 64)))
    ).astype(np.int64)
    candidates = pa.table(
        {
            "id": np.arange(8000),
            "vector": list(quantized),
            "norm": np.linalg.norm(quantized, axis=1),
        }
    )
    product_counts = []
    original_products = top_k_scan._products
    monkeypatch.setattr(
        top_k_scan,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    queries = (
        candidates[:50]
        .append_column("last_score", [[NO_SCORE] * 50])
        .append_column("last_id", [[0] * 50])
    )
    sorted_batches = candidates.sort_by([("norm", "descending")]).to_batches()
    assert (
        sum(
            map(
                len,
                TopKScan.fitted(5, quantized.astype(float)).search(
                    queries, sorted_batches
                ),
            )
        )
        == 250
    )
    assert sum(product_counts) < 0.05 * 50 * 8000


def test_search_handles_edge_case_vectors(spark):
    rows = [
        *INVALID_EMBEDDINGS,
        (None, [1.0]),
        (0, [3e38]),
        (1, [1.0, -0.1]),
        (1, [1.0, -0.1]),
        (2, [2.0]),
        (3, []),
    ]
    embeddings_df = with_conflicting_columns(table(spark, "embeddings", rows))
    expected = [
        (1, 1, 2, 8),
        (1, 2, 3, 0),
        (2, 1, 1, 8),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    no_overflow_df = embeddings_df.filter("vec_id is distinct from 0")
    assert_rows_equal(
        top_inner_products(no_overflow_df, no_overflow_df, k=20, scale=2), expected
    )
    with pytest.raises(Exception, match="overflows a long"):
        top_inner_products(embeddings_df, embeddings_df, k=20, scale=2).collect()


def test_search_supports_large_norms_when_top_scores_do_not_overflow(spark):
    vectors = {
        1: [2**60, 1, 0],
        2: [3, 1, 0],
        3: [1, 2, 0],
        4: [0, 5, 2**100],
        5: [-(2**40), 0, 0],
        6: [0, 0, 0],
    }
    expected = []
    for query_id, query_vector in vectors.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(query_vector, vectors[n])), n)
            for n in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:2], 1)
        ]
    df = table(
        spark,
        "embeddings",
        [(vec_id, [*map(float, vector)]) for vec_id, vector in vectors.items()],
    )
    assert (
        sorted(map(tuple, top_inner_products(df, df, k=2, scale=1).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, "embeddings", [])
    single_row_df = table(spark, "embeddings", [(1, [1.0])])
    assert embedding_components(empty_df).collect() == []
    assert top_inner_products(empty_df, single_row_df, k=1, scale=1).collect() == []
    assert top_inner_products(single_row_df, empty_df, k=1, scale=1).collect() == []
