from __future__ import annotations

import math

import pytest

from modelyard.evaluation import jobs, sql
from tests.support import assert_rows_equal


def make_output_rows(
    experiment_id: int, epoch: int, examples: list[tuple], spacing: int = 1
) -> list[dict]:
    return [
        {
            "experiment_id": experiment_id,
            "epoch": epoch,
            "example_no": (index - 20) * spacing,
            "logits": logits,
            "label": label,
        }
        for index, (logits, label) in enumerate(examples)
    ]


INVALID_EXAMPLES = [
    ([1, 2], 0),
    ([1, 2, 3, 4], 0),
    ([], 0),
    ([1, None, 0], 0),
    ([math.inf, 0, 0], 0),
    ([math.nan, 0, 0], 1),
    ([1, 2, 3], -1),
]
MIXED_EXAMPLES = [([n % 5, n % 3, n % 7], n % 4 % 3) for n in range(300)]


@pytest.fixture(scope="module")
def data(new_dataset):
    rows = [
        *make_output_rows(
            -1,
            0,
            [([1, 1, 1], 0), ([0, 0, 0], 1), ([3e38, -3e38, 0], 1), *INVALID_EXAMPLES],
        )
        * 2,
        *make_output_rows(-1, 1, INVALID_EXAMPLES),
        *make_output_rows(-1, 2, MIXED_EXAMPLES, spacing=5000),
        *make_output_rows(-1, 3, MIXED_EXAMPLES),
    ]
    return new_dataset().add_given("eval_logits").add("eval_logits", rows)


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.classification_report, sql.CLASSIFICATION_REPORT),
        (jobs.validation_accuracy, sql.VALIDATION_ACCURACY),
        (jobs.validation_loss, sql.VALIDATION_LOSS),
        (jobs.validation_by_agreement, sql.VALIDATION_BY_AGREEMENT),
        (jobs.best_epochs, sql.BEST_EPOCHS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data, job, query):
    assert_rows_equal(job(spark, data.path), data.sql(query))


def test_precision_is_nan_for_class_with_no_predictions(spark, data):
    report_df = jobs.classification_report(spark, data.path).filter(
        "experiment_id = -1 AND epoch = 0"
    )
    expected = [
        ("positive", 1 / 3, 1.0, 0.5),
        ("negative", math.nan, 0.0, math.nan),
        ("neutral", math.nan, math.nan, math.nan),
    ]
    assert_rows_equal(
        report_df.select("class_name", "precision", "recall", "f1"), expected
    )
