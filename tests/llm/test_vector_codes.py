from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from modelyard.llm import jobs
from modelyard.llm.limbs import (
    DISTANCE_OVERFLOW,
    exact_inner_products,
    split_limbs,
    squared_distances,
)
from modelyard.llm.sql import PRODUCT_CODES
from modelyard.llm.vector_codes import (
    MAX_WIDTH,
    Codebooks,
    compress_vectors,
    reconstruct_vector,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal


def reference_product_quantization(
    vectors: list[list[float]],
    n_subspaces: int,
    n_centroids: int,
    n_iterations: int,
    scale: int,
) -> tuple[list, list]:
    """Return the codebooks and each vector's code and error, computed with arbitrary-precision integers."""
    subvectors = np.array(
        [[math.floor(scale * x) for x in vector] for vector in vectors], object
    )
    subvectors = subvectors.reshape(len(vectors), n_subspaces, -1).transpose(1, 0, 2)
    codebooks = subvectors[:, :n_centroids].copy()
    for remaining in reversed(range(n_iterations + 1)):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace in range(n_subspaces if remaining else 0):
            for cluster in set(codes[subspace]):
                members = subvectors[subspace, codes[subspace] == cluster]
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    return codebooks.tolist(), list(
        zip(map(bytes, codes.T.tolist()), distances.min(axis=2).sum(axis=0))
    )


@pytest.mark.parametrize(
    ("bits", "width"), [(10, 16), (24, 16), (29, 16), (40, 3), (62, 1000)]
)
def test_limb_products_match_arbitrary_precision_arithmetic(bits, width):
    left, right = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits, (2, 9, width)
    )
    left[0], left[1], right[0], right[1] = (
        2**bits - 1,
        -(2**bits),
        2**bits - 1,
        -(2**bits),
    )
    expected = (left.astype(object) @ right.astype(object).T + 2**63) % 2**64 - 2**63
    assert exact_inner_products(left, right).tolist() == expected.tolist()
    assert all(np.abs(limb).max() <= 2**20 for limb in split_limbs(left, 20))


def test_distances_are_exact_beyond_double_precision_and_saturate_on_overflow():
    points = np.array(
        [
            [2**61, 7],
            [2**61 + 1, 7],
            [-(2**62), 7],
            [0, 0],
            [3_037_000_499, 0],
            [2**32, 0],
        ]
    )
    expected = ((points.astype(object)[:, None] - points.astype(object)) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances(points, points).tolist()
        == np.minimum(expected, int(DISTANCE_OVERFLOW)).tolist()
    )


def test_job_matches_reference_sql(spark, corpus, new_dataset):
    first = corpus.rows("embeddings")[0]["embedding"]
    edge_cases = [
        None,
        [None, *first[1:]],
        [math.nan] * 64,
        [*first[1:], math.inf],
        first,
        first,
        [0.0] * 64,
        [-1e-9] * 64,
    ]
    data = new_dataset().add_given("embeddings")
    data.add(
        "embeddings",
        [
            {"vec_id": -1 - i, "embedding": vector}
            for i, vector in enumerate(edge_cases)
        ],
    )
    assert_rows_equal(jobs.embedding_codes(spark, data.path), data.sql(PRODUCT_CODES))


@pytest.mark.parametrize(
    ("spread", "offset", "partitions"),
    [(3, 0, 1), (3, 0, 7), (2**18, 0, 3), (40, 2**23, 3)],
)
def test_codes_match_brute_force_with_ties_and_beyond_double_precision(
    spark, spread, offset, partitions
):
    vectors = (
        np.random.default_rng(0).integers(-spread, spread, (90, 6)) + float(offset)
    ).tolist()
    df = table(spark, "embeddings", list(enumerate(vectors))).repartition(partitions)
    codebooks = Codebooks.learn(df, parts=3, entries=20, rounds=3, scale=1024)
    expected_entries, expected_codes = reference_product_quantization(
        vectors, 3, 20, 3, 1024
    )
    assert codebooks.entries.tolist() == expected_entries
    assert_rows_equal(
        compress_vectors(df, codebooks).select("vec_id", "code", "error"),
        [(n, *c) for n, c in enumerate(expected_codes)],
    )


def test_compress_and_reconstruct_handle_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0, 3.0]),
        (1, [1.0, 2.0, 3.0]),
        (1, [5.0]),
        (2, []),
        (None, [-4.0, 0.0, 3.0]),
    ]
    df = table(
        spark,
        "embeddings",
        [*valid_rows, (0, None), (0, [None, 1.0]), (0, [math.nan] * 9)],
    )
    df = with_conflicting_columns(df).selectExpr(
        "*", "1 AS code", "2 AS ERROR", "3 AS coded"
    )
    codebooks = Codebooks.learn(df, parts=2, scale=1)
    assert_rows_equal(
        compress_vectors(df, codebooks).select(
            "vec_id", "code", "error", "coded", reconstruct_vector(codebooks)
        ),
        [
            *[(1, b"\0\0", 0, 3, [1.5, 2.5, 3.5, 0.5])] * 2,
            (1, b"\2\2", 0, 3, [5.5, 0.5, 0.5, 0.5]),
            (2, b"\3\2", 0, 3, [0.5] * 4),
            (None, b"\4\0", 0, 3, [-3.5, 0.5, 3.5, 0.5]),
        ],
    )


def test_compress_returns_no_rows_without_valid_vectors(spark):
    null_df = table(spark, "embeddings", [(1, None)])
    assert compress_vectors(null_df, Codebooks.learn(null_df)).collect() == []


def test_rejects_vectors_that_are_too_wide_or_overflow(spark):
    codebooks = Codebooks.learn(
        table(spark, "embeddings", [(1, [0.0, 0.0])]), parts=2, rounds=0, scale=1
    )
    error_cases = {
        "3 components": [0.0] * 3,
        "squared distance": [1e10],
        "vector's error": [3e9] * 2,
        "scaled": [1e30],
    }
    for message, vector in error_cases.items():
        with pytest.raises(PythonException, match=message):
            compress_vectors(
                table(spark, "embeddings", [(1, vector)]), codebooks
            ).collect()
    with pytest.raises(ValueError, match="components"):
        Codebooks.learn(table(spark, "embeddings", [(1, [0.0] * (MAX_WIDTH + 1))]))


def test_saved_codebooks_reproduce_codes(spark, corpus, new_dataset, output):
    full_df = jobs.embedding_codes(spark, corpus.path, rounds=1, save_to=output).drop(
        "label_error"
    )
    subset = new_dataset().add(
        "embeddings",
        [row for row in corpus.rows("embeddings") if row["vec_id"] % 7 == 3],
    )
    encoded_df = jobs.embedding_codes(spark, subset.path, load_from=output).drop(
        "label_error"
    )
    assert_rows_equal(encoded_df, full_df.filter("vec_id % 7 = 3"))


def test_empty_codebooks_can_be_saved_and_loaded(spark, output):
    codebooks = Codebooks.learn(table(spark, "embeddings", []))
    assert (
        Codebooks.load(spark, codebooks.save(spark, output)).entries.shape
        == codebooks.entries.shape
    )
