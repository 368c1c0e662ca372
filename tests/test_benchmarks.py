from __future__ import annotations

import json
import re

import pytest

from modelyard.monitoring import jobs
from tests.support import (
    assert_rows_equal,
    group_by_key,
    is_number,
    read_json_lines,
    parse_json_object,
    write_files,
)


def make_benchmark_json(**statistics) -> str:
    return json.dumps({"scope": {"test": {"metric": statistics}}})


# Synthetic documents, some deliberately malformed.
EDGE_CASE_OBJECTS = {
    "bench/odd/reference.json": make_benchmark_json(mean=100, zero=0),
    "bench/odd/edge/result.json": make_benchmark_json(mean=110, zero=0.0),
    "bench/odd/over/result.json": make_benchmark_json(mean=89.9, zero=1e-30),
    "bench/odd/typed/result.json": make_benchmark_json(
        mean="100", zero=False, deep={"er": 1}, extra=1
    ),
    "bench/odd/cut/result.json": make_benchmark_json(mean=100)[:-1],
    "bench/odd/a/b/result.json": make_benchmark_json(mean=1),
    "bench/odd/repeated.json": (
        '{"node_gpus": "8", "cluster_gpus": 2.5, "a": {"b": {"c": {"d": 1}}}, "a": {"b": {"c": {"e": 2, "e": 3}}}}'
    ),
    "bench/odd/list.json": "[1]",
    "bench/odd/trailing.json": make_benchmark_json(mean=1) + "}",
}


@pytest.fixture(scope="module")
def data(new_dataset):
    return new_dataset().add_given("bucket_objects").add_objects(EDGE_CASE_OBJECTS)


def flatten_statistics(node, prefix=()) -> dict:
    if len(prefix) == 4:
        return {prefix: float(node)} if is_number(node) else {}
    children = node.items() if isinstance(node, dict) else ()
    return {
        path: value
        for name, child in children
        for path, value in flatten_statistics(child, (*prefix, name)).items()
    }


def test_flatten_extracts_all_numeric_values_at_depth_four(spark, data, output):
    documents = {
        key: parse_json_object(content)
        for key, content in data.objects().items()
        if key.startswith("bench/")
    }
    expected = [
        (
            key,
            *path,
            value,
            key.split("/")[1],
            *[
                doc[field] if type(doc.get(field)) is int else None
                for field in ("cluster_gpus", "node_gpus")
            ],
        )
        for key, doc in documents.items()
        for path, value in flatten_statistics(doc).items()
    ]
    assert_rows_equal(jobs.bench_results_flatten(spark, data.path, output), expected)
    assert {row["object_key"] for row in read_json_lines(f"{output}/unreadable")} == {
        key for key, doc in documents.items() if doc is None
    }


def test_runs_are_validated_against_site_reference(spark, data, output):
    objects, expected = data.objects(), []
    for key, content in objects.items():
        if match := re.fullmatch(r"bench/([^/]+)/([^/]+)/result\.json", key):
            reference = flatten_statistics(
                parse_json_object(objects.get(f"bench/{match[1]}/reference.json"))
            )
            measured = flatten_statistics(parse_json_object(content))
            rows = [
                (*path, reference.get(path), measured.get(path))
                for path in reference | measured
            ]
            statuses = [
                (
                    "MISSING"
                    if None in (a, b)
                    else "OK" if abs(b - a) <= 0.1 * abs(a) else "DEVIATION"
                )
                for *_, a, b in rows
            ]
            verdict = "PASS" if set(statuses) == {"OK"} else "FAIL"
            expected += [
                (*match.groups(), *row, status, verdict)
                for row, status in zip(rows, statuses)
            ]
    assert_rows_equal(jobs.bench_validation(spark, data.path, output), expected)

    reports = {
        (row["site"], row["run"]): row["report"].split("\n")
        for row in read_json_lines(f"{output}/reports")
    }
    rows_by_run = group_by_key(expected, lambda row: row[:2])
    assert {run: (len(lines) - 1, lines[-1]) for run, lines in reports.items()} == {
        run: (len(run_rows), run_rows[0][-1]) for run, run_rows in rows_by_run.items()
    }


def test_files_are_validated_with_custom_tolerance(spark, tmp_path):
    means = {"wanted.json": 100, "runs/a b.json": 120, "runs/c.json": 130}
    root = write_files(
        tmp_path,
        {name: make_benchmark_json(mean=mean).encode() for name, mean in means.items()},
    )
    files = f"{root}/wanted.json", f"{root}/runs"
    verdicts_df = jobs.bench_validation(
        spark, "unused", deviation=0.25, files=files
    ).select("run", "verdict")
    assert_rows_equal(
        verdicts_df,
        [(f"file:{root}/runs/a b.json", "PASS"), (f"file:{root}/runs/c.json", "FAIL")],
    )
