from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from modelyard.llm import jobs
from modelyard.llm.bidiagonal import truncated_svd, squared_singular_values
from modelyard.llm.whitening import MAX_WIDTH, WhiteningModel, identity_error, whiten
from modelyard.sources.tables import create_literal_df
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal


def make_matrix_with_singular_values(values: list[float]) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(0).standard_normal((2, len(values), len(values)))
    ).Q
    return left * values @ right


def assert_svd_matches_lapack(matrix: np.ndarray) -> int:
    """Check the singular values against LAPACK and the vectors for orthonormality, and return the computed rank."""
    values, vectors = truncated_svd(matrix, len(matrix))
    rank = vectors.shape[1]
    np.testing.assert_allclose(
        values, np.linalg.svdvals(matrix), atol=1e-13 * values[0]
    )
    for basis in (vectors, matrix @ vectors / values[:rank]):
        np.testing.assert_allclose(basis.T @ basis, np.eye(rank), atol=1e-6)
    return rank


def reference_whitening(
    train_vectors: np.ndarray, vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened integer vectors and explained variance ratios, using LAPACK's SVD of the exactly centred rows."""
    count = len(train_vectors)
    sums = train_vectors.sum(axis=0)
    _, singular_values, components = np.linalg.svd(
        (count * train_vectors - sums) / count, full_matrices=False
    )
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    coordinates = (
        (count * vectors - sums)
        / count
        @ components.T
        / singular_values
        * math.sqrt(count)
    )
    return (
        coordinates[:, :n_components],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


@pytest.mark.parametrize(
    ("matrix", "rank"),
    [
        (np.random.default_rng(0).standard_normal((120, 120)), 120),
        (make_matrix_with_singular_values(list(np.logspace(0, -9, 40))), 40),
        (make_matrix_with_singular_values([1] * 64), 64),
        (
            make_matrix_with_singular_values(
                [5] * 10 + [1 + 1e-7, 1 + 1e-10, 1 + 1e-13, 1, 1] + [0] * 9
            ),
            15,
        ),
        (np.diag([3.0, 0, 3, 1, 0, 3]), 4),
        (np.eye(30, k=1) * 1e200, 29),
        (np.diag(np.abs(np.arange(-20.0, 21)) + 1) + np.eye(41, k=1), 41),
        (np.ones((9, 9)) * 1e-200, 1),
        (np.zeros((3, 3)), 0),
        (np.array([[-2.0]]), 1),
    ],
    ids=[
        "random",
        "graded",
        "equal",
        "clusters",
        "diagonal",
        "shift",
        "pairs",
        "flat",
        "zero",
        "single",
    ],
)
def test_svd_matches_lapack(matrix, rank):
    assert assert_svd_matches_lapack(matrix) == rank


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.integers(1, 9).flatmap(
        lambda size: arrays(np.int8, (size, size), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_arbitrary_zeros_and_ties(matrix):
    assert assert_svd_matches_lapack(matrix.astype(float)) == np.linalg.matrix_rank(
        matrix
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** -np.random.default_rng(0).permutation(np.arange(0, 60, 6))
    squares = squared_singular_values(diagonal, diagonal[1:] * 0.7)
    assert squares[-1] < 1e-100 and np.log(squares).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_job_matches_brute_force_and_fits_on_deduplicated_vectors(
    spark, corpus, new_dataset
):
    rows = corpus.rows("embeddings")
    rows += [{"vec_id": -1 - i, "embedding": rows[0]["embedding"]} for i in range(300)]
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [-math.inf] * 64]
    data = new_dataset().add("embeddings", rows)
    data.add(
        "embeddings",
        [
            {"vec_id": 10**9 + i, "embedding": vector}
            for i, vector in enumerate(invalid_vectors)
        ],
    )

    vectors = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    distinct_vectors = np.unique(vectors, axis=0)
    coordinates, explained = reference_whitening(distinct_vectors, vectors, 16)
    deviations = (
        (len(distinct_vectors) * vectors - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)
    expected = [
        (
            row["vec_id"],
            component + 1,
            len(distinct_vectors),
            deviation,
            whitened[component],
            explained[component],
            0.0,
        )
        for row, deviation, whitened in zip(rows, deviations, coordinates)
        for component in range(16)
    ]
    assert_rows_equal(
        jobs.whitened_embeddings(spark, data.path), expected, absolute=1e-10
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 64), (23, 3)])
def test_recovers_low_variance_components_when_covariance_is_ill_conditioned(
    spark, partitions, fan_in
):
    rng = np.random.default_rng(0)
    vectors = (
        10**12
        + rng.integers(-(10**9), 10**9, (1500, 1))
        + rng.integers(-9, 9, (1500, 5)) * np.arange(1, 6)
    )
    df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), "vec_id int, embedding array<bigint>"
    )
    model = WhiteningModel.fit(df.repartition(partitions), 5, fan_in=fan_in)
    coordinates, explained = reference_whitening(vectors, vectors, 5)
    assert explained[-1] < 1e-16 and identity_error(df, model) < 1e-6
    np.testing.assert_allclose(model.explained, explained, rtol=1e-6)
    assert_rows_equal(
        whiten(df, model).select("vec_id", "whitened"),
        enumerate(coordinates),
        absolute=1e-5,
    )


def test_handles_edge_case_rows_and_equal_variance_components(spark):
    valid_rows = [
        (1, [2.0, 0.0, 0.0]),
        (1, [-2.0]),
        (None, [0.0, 2.0]),
        (2, [0.0, -2.0]),
        *[(3, [])] * 4,
    ]
    df = table(
        spark, "embeddings", [*valid_rows, (4, None), (5, [None]), (6, [math.inf] * 7)]
    )
    df = with_conflicting_columns(df).selectExpr(
        "*", "1 AS whitened", "2 AS pos", "3 AS factor"
    )
    model = WhiteningModel.fit(df, 16)
    assert (
        model.explained == pytest.approx([0.5, 0.5])
        and identity_error(df, model) < 1e-12
    )
    norms_df = whiten(df, model).selectExpr("vec_id", "hypot(whitened[0], whitened[1])")
    assert_rows_equal(
        norms_df, [(vec_id, 2.0 if vector else 0.0) for vec_id, vector in valid_rows]
    )
    assert identity_error(df.filter("size(embedding) > 0"), model) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_has_no_components(spark, rows):
    embeddings_df = table(spark, "embeddings", rows)
    model = WhiteningModel.fit(embeddings_df, 2)
    assert [row.whitened for row in whiten(embeddings_df, model).collect()] == [
        [] for _, v in rows if v is not None
    ]
    assert identity_error(embeddings_df, model) == 0


def test_fit_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ValueError, match="dimensions"):
        WhiteningModel.fit(
            table(spark, "embeddings", [(1, [0.0] * (MAX_WIDTH + 1))]), 2
        )


def test_saved_model_reproduces_projection_and_reports_drift(
    spark, corpus, new_dataset, output
):
    full_df = jobs.whitened_embeddings(spark, corpus.path, save_to=output)
    subset = new_dataset().add(
        "embeddings",
        [row for row in corpus.rows("embeddings") if row["vec_id"] % 7 == 3],
    )
    whitened_df = jobs.whitened_embeddings(spark, subset.path, load_from=output)
    assert_rows_equal(
        whitened_df.drop("identity_error"),
        full_df.filter("vec_id % 7 = 3").drop("identity_error"),
    )
    assert (
        full_df.first().identity_error < 1e-10
        and whitened_df.first().identity_error > 0.01
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.1, 0.7])]])
def test_model_without_components_can_be_saved_and_loaded(spark, output, rows):
    model = WhiteningModel.fit(table(spark, "embeddings", rows), 2)
    loaded = WhiteningModel.load(spark, model.save(spark, output))
    assert (loaded.centre, loaded.directions.shape) == (
        model.centre,
        model.directions.shape,
    )
