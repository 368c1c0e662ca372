"""Unoptimized reference implementations of serving request log processing for tests."""

from __future__ import annotations

import base64
import math
import re

import numpy as np

from tests.support import Dataset, group_by_key, is_number, parse_json_object, utc
from tests.texts import ReferenceSentimentModel, split_sentences


def _is_numeric_matrix(rows, width: int) -> bool:
    return isinstance(rows, list) and all(
        isinstance(row, list) and len(row) == width and all(map(is_number, row))
        for row in rows
    )


def parse_request_body(task: str, body: dict | None):
    instances = (body or {}).get("instances")
    data_field = (body or {}).get("data")
    array = data_field.get("ndarray") if isinstance(data_field, dict) else None
    if task == "flowers" and instances and _is_numeric_matrix(instances, 4):
        return instances
    if (
        task == "digits"
        and _is_numeric_matrix(array, 28)
        and len(array) == 28
        and not (np.array(array) % 1).any()
    ):
        return np.array(array).ravel()
    if (
        task == "sentiment"
        and isinstance(array, list)
        and array
        and isinstance(array[0], str)
    ):
        return array[0]
    if task == "pets" and instances and isinstance(instances, list):
        encoded_images = [
            item.get("data") if isinstance(item, dict) else None for item in instances
        ]
        if all(
            isinstance(encoded, str)
            and re.fullmatch("(.{4})*", encoded)
            and re.fullmatch("[A-Za-z0-9+/]*=?=?", encoded)
            for encoded in encoded_images
        ):
            return list(map(base64.b64decode, encoded_images))
    return None


def parse_requests(data: Dataset, task: str | None = None) -> list[dict]:
    """Return requests deduplicated by ``request_id``, in arrival order, with the parsed body as ``content``."""
    requests_by_id = {
        row["request_id"]: row
        for row in data.rows("serving_requests")
        if task in (None, row["task"])
    }
    sorted_requests = sorted(
        requests_by_id.values(), key=lambda row: (row["received_at"], row["request_id"])
    )
    return [
        row
        | {"content": parse_request_body(row["task"], parse_json_object(row["body"]))}
        for row in sorted_requests
    ]


def expected_sentiment_response(
    model: ReferenceSentimentModel, text: str | None
) -> tuple:
    sentences = split_sentences(text)
    if not sentences:
        return False, "???", None, None
    last_chunk = sentences[(len(sentences) - 1) // 5 * 5 :]
    scores = [model.probabilities(sentence) for sentence in last_chunk]
    return (
        True,
        last_chunk[0],
        [int(p.argmax()) for p in scores],
        scores[0][0] - scores[0][1],
    )


def split_reference_and_batches(data: Dataset) -> tuple[np.ndarray, dict]:
    rows_by_period = group_by_key(
        (r for r in parse_requests(data, "flowers") if r["content"]),
        lambda r: r["received_at"] < utc(2025, 3, 8),
    )
    rows_by_model = group_by_key(rows_by_period[False], lambda row: row["model_name"])
    batches = {
        (model, n): rows[4 * n : 4 * n + 4]
        for model, rows in rows_by_model.items()
        for n in range(len(rows) // 4)
    }
    return np.concatenate([row["content"] for row in rows_by_period[True]]), batches


def run_drift_tests(
    reference: np.ndarray, batch: list[dict]
) -> list[tuple[int, float, bool]]:
    """Run a two-sample Kolmogorov-Smirnov test per feature and return (sample size, KS statistic, drift flag) tuples."""
    instances = np.concatenate([row["content"] for row in batch])
    results = []
    n, m = len(instances), len(reference)
    for batch_values, ref_values in zip(instances.T, reference.T):
        points = np.union1d(batch_values, ref_values)
        ks_statistic = np.abs(
            np.sort(batch_values).searchsorted(points, "right") / n
            - np.sort(ref_values).searchsorted(points, "right") / m
        ).max()
        results.append(
            (
                n,
                float(ks_statistic),
                bool(ks_statistic > 1.593 * math.sqrt((n + m) / (n * m))),
            )
        )
    return results
