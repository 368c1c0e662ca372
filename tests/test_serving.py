from __future__ import annotations

import numpy as np
import pytest

from modelyard.serving import jobs, sql
from modelyard.serving.drift import OutlierDetector, compute_moments
from modelyard.sources.tables import create_literal_df
from tests import odd_rows
from tests.pictures import center_crop_features
from tests.plain_requests import (
    run_drift_tests,
    parse_requests,
    split_reference_and_batches,
    expected_sentiment_response,
)
from tests.support import assert_rows_equal, parse_json_object, softmax, to_tuples, utc
from tests.texts import ReferenceSentimentModel


@pytest.fixture(scope="module")
def data(new_dataset):
    dataset = new_dataset().add_given(
        "serving_requests", "experiments", "model_weights"
    )
    return dataset.add("serving_requests", odd_rows.serving_requests()).add(
        "experiments", odd_rows.experiments()
    )


def test_payloads_are_validated_strictly(spark, data):
    def validate_payload(row: dict) -> tuple:
        content = row["content"]
        if content is None:
            return (
                "bad_json" if parse_json_object(row["body"]) is None else "bad_shape",
                None,
                None,
            )
        return (
            ("ok", len(content), sum(map(len, content)))
            if row["task"] in ("flowers", "pets")
            else ("ok", 1, len(content))
        )

    assert_rows_equal(
        jobs.request_payloads(spark, data.path),
        [
            (row["request_id"], row["task"], *validate_payload(row))
            for row in parse_requests(data)
        ],
    )


def test_digit_request_scoring_matches_reference(spark, data):
    bias, weights = data.weights("digits")
    expected = []
    for row in parse_requests(data, "digits"):
        probs = (
            None
            if row["content"] is None
            else softmax(
                bias + (row["content"] % 256 / 255 - 0.1307) / 0.3081 @ weights
            )
        )
        expected.append(
            (row["request_id"], None, None)
            if probs is None
            else (row["request_id"], probs.argmax(), probs.max())
        )
    assert_rows_equal(jobs.digit_request_scoring(spark, data.path), expected)


def test_pet_request_scoring_matches_reference(spark, data):
    bias, weights = data.weights("pets")
    expected = []
    for row in parse_requests(data, "pets"):
        for image_index, features in enumerate(
            map(center_crop_features, row["content"] or [None])
        ):
            p_dog = None if features is None else softmax(bias + features @ weights)[0]
            expected.append(
                (
                    row["request_id"],
                    image_index,
                    "???" if p_dog is None else "dog" if p_dog >= 0.5 else "cat",
                    p_dog,
                )
            )
    assert_rows_equal(jobs.pet_request_scoring(spark, data.path), expected)


def test_request_scoring_uses_custom_models(spark, data):
    digits_df = jobs.digit_request_scoring(
        spark, data.path, lambda pixels: np.zeros((len(pixels), 10))
    )
    assert set(to_tuples(digits_df.drop("request_id"))) == {(0, 0.1), (None, None)}
    pets_df = jobs.pet_request_scoring(
        spark, data.path, lambda images: np.zeros((len(images), 2))
    )
    assert set(to_tuples(pets_df.select("reply", "p_dog"))) == {
        ("dog", 0.5),
        ("???", None),
    }


def test_sentiment_responses_use_last_chunk(spark, data):
    model = ReferenceSentimentModel(data)
    expected = [
        (row["request_id"], *expected_sentiment_response(model, row["content"]))
        for row in parse_requests(data, "sentiment")
    ]
    assert_rows_equal(jobs.sentiment_replies(spark, data.path), expected)


@pytest.mark.usefixtures("many_partitions")
def test_version_lookup_matches_sql(spark, data):
    assert_rows_equal(
        jobs.request_version_lookup(spark, data.path), data.sql(sql.SERVING_VERSIONS)
    )


@pytest.mark.usefixtures("many_partitions")
def test_drift_results_match_full_distribution_comparison(spark, data):
    reference, batches = split_reference_and_batches(data)
    expected = [
        (*key, feature, *result)
        for key, batch in batches.items()
        for feature, result in enumerate(run_drift_tests(reference, batch))
    ]
    drift_df = jobs.request_drift_batches(spark, data.path)
    assert_rows_equal(drift_df, expected)
    assert_rows_equal(drift_df, data.sql(sql.DRIFT_TESTS))


def test_drift_results_are_empty_without_reference_data(spark, data):
    assert jobs.request_drift_batches(
        spark, data.path, reference_end=utc(2000, 1, 1)
    ).isEmpty()


@pytest.mark.parametrize(
    "last_feature",
    [lambda row: 0.1, lambda row: 0.3 * row[0] - row[1]],
    ids=["constant", "dependent"],
)
def test_outlier_detector_is_none_for_singular_covariance(spark, last_feature):
    rows = [
        ([*row, last_feature(row)],)
        for row in np.random.default_rng(0).normal(5, 1, (200, 3)).tolist()
    ]
    assert (
        OutlierDetector.from_moments(
            compute_moments(
                create_literal_df(spark, rows, "features array<double>").repartition(3)
            )
        )
        is None
    )
