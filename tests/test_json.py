"""Tests that JSON is parsed strictly and completely, regardless of size or session config. All payloads are synthetic."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F
from modelyard.answering.questions import (
    parse_files,
    read_questions,
    find_unreadable_files,
)
from modelyard.functions import json_values
from modelyard.monitoring.jobs import bench_results_flatten
from modelyard.serving.jobs import digit_request_scoring, request_payloads
from modelyard.sources.tables import create_literal_df, read_table
from tests.support import assert_rows_equal, parse_json_object, utc


def make_requests(task: str, *bodies: str) -> list[dict]:
    fields = {"task": task, "model_name": "m", "received_at": utc(2025, 3, 1)}
    return [
        fields | {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]


def test_parse_object_accepts_only_a_single_valid_object(spark):
    texts = [
        "{}",
        ' {"a": [1, {"b": "}"}]}\n',
        "[1]",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    texts += [
        '{"a": tru, "b": 1}',
        '{"a": "\\q"}',
        '{"a": "cut',
        '{"a": 1,}',
        '{},"end of the document"',
        "",
        None,
    ]
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    assert_rows_equal(
        df.select("text", json_values.parse_object(F.col("text")).isNotNull()),
        [(text, parse_json_object(text) is not None) for text in texts],
    )


def test_typed_accessors_return_null_on_type_mismatch(spark):
    strings = ["1", "true", "null", "NaN", '{"b": 1}', "[1]", "'", '\\"😀\n', ""]
    values = [*strings, 1, -2.5, 1e22, 2.0, True, False, None, {"b": "1"}, [1, None]]
    df = create_literal_df(
        spark, [(json.dumps({"in": {"a": value}}),) for value in values], "text string"
    )
    value_col = json_values.at(json_values.parse_object(F.col("text")), "$.in.a")
    scalar_cols = [
        getattr(json_values, f"{type_name}_at")(value_col)
        for type_name in ("string", "number", "integer", "boolean")
    ]
    collection_cols = F.array_size(json_values.list_at(value_col)), F.map_keys(
        json_values.members_at(value_col)
    )

    def build_expected_row(value) -> tuple:
        value_type = type(value)
        number = float(value) if value_type in (int, float) else None
        scalars = (
            value if value_type is str else None,
            number,
            value if value_type is int else None,
            value if value_type is bool else None,
        )
        return (
            True,
            *scalars,
            len(value) if value_type is list else None,
            list(value) if value_type is dict else None,
        )

    result_df = df.select(value_col.isNotNull(), *scalar_cols, *collection_cols).toDF(
        *"abcdefg"
    )
    assert_rows_equal(result_df, map(build_expected_row, values))


def test_duplicate_keys_use_last_value_without_changing_session_config(
    spark, new_dataset
):
    document = (
        '{"a": 0, "node_gpus": 1, "node_gpus": 8, "a": {"b": {"c": {"d": 1, "d": 2}}}}'
    )
    data = new_dataset().add_objects({"bench/site/run.json": document})
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert_rows_equal(
        bench_results_flatten(session, data.path).select("value", "node_gpus"),
        [(2.0, 8)],
    )
    assert session.conf.getAll == original_conf


def test_accepts_request_with_very_large_image(spark, new_dataset):
    body = json.dumps(
        {"instances": [{"data": base64.b64encode(bytes(15_300_000)).decode()}]}
    )
    data = new_dataset().add("serving_requests", make_requests("pets", body, body[:-1]))
    assert_rows_equal(
        request_payloads(spark, data.path).select("status", "size"),
        [("ok", 15_300_000), ("bad_json", None)],
    )


@pytest.mark.parametrize("pixel", [255, 77])
def test_out_of_range_pixels_wrap_without_precision_loss(spark, new_dataset, pixel):
    values = [pixel, 2**60 + pixel, pixel - 2**70, 10**50 + pixel]
    bodies = [
        json.dumps({"data": {"ndarray": [[value] * 14 + [0] * 14] * 28}})
        for value in values
    ]
    data = (
        new_dataset()
        .add_given("model_weights")
        .add("serving_requests", make_requests("digits", *bodies))
    )
    (response,) = (
        digit_request_scoring(spark, data.path).drop("request_id").distinct().collect()
    )
    assert response.prediction is not None


DEEPLY_NESTED_JSON = '[{"}": 1, "a":' * 3000 + '"]"' + "}]" * 3000
# Valid JSON members at and beyond the parser's nesting depth and key length limits, plus deliberately malformed variants.
DEEPLY_NESTED_MEMBERS = [
    f'"x": {"[" * depth}{"]" * depth}' for depth in (998, 999, 1000, 1001, 100_000)
]
DEEPLY_NESTED_MEMBERS += [
    f'"{letter * size}" : ["{letter * size}"]'
    for letter in ("n", "😀")
    for size in (50_000, 50_001)
]
DEEPLY_NESTED_MEMBERS += [
    f'"x": [{DEEPLY_NESTED_JSON}, {DEEPLY_NESTED_JSON}], "{"n" * 60_000}": {DEEPLY_NESTED_JSON}'
]
MALFORMED_MEMBERS = [
    f'"x": {DEEPLY_NESTED_JSON[:-1]}',
    '"x": ' + DEEPLY_NESTED_JSON.replace('"]"', "tru"),
    f'"x": ["{"n" * 60_000}": 1]',
]
MALFORMED_MEMBERS += [
    f'"x": {DEEPLY_NESTED_JSON}}}, {{"y": 1',
    f'"x": {DEEPLY_NESTED_JSON}}}, "z": {{"y": 1',
]


def test_deeply_nested_or_long_extra_members_are_accepted_unless_malformed(
    spark, new_dataset
):
    bodies = [
        f' {{{member}, "instances": [[1, 2, 3, 4]]}}\n'
        for member in DEEPLY_NESTED_MEMBERS + MALFORMED_MEMBERS
    ]
    data = new_dataset().add("serving_requests", make_requests("flowers", *bodies))
    expected = ["ok"] * len(DEEPLY_NESTED_MEMBERS) + ["bad_json"] * len(
        MALFORMED_MEMBERS
    )
    assert_rows_equal(
        request_payloads(spark, data.path).select("request_id", "status"),
        enumerate(expected),
    )


def test_large_files_are_split_across_partitions_and_yield_same_questions(
    spark, new_dataset, many_partitions
):
    edge_cases = [
        "{}",
        '{"data": 1}',
        '{"data": [null]}',
        '{"data": []} x',
        '{"data": [tru], "data": []}',
        "null",
        "",
    ]
    data = new_dataset().add_given("bucket_objects")
    data.add_objects(
        {f"qa/odd{index}/dev-v1.1.json": text for index, text in enumerate(edge_cases)}
    )
    objects_df = read_table(spark, data.path, "bucket_objects")
    unsplit_df = parse_files(objects_df)
    split_df = parse_files(objects_df, large_bytes=0)
    assert_rows_equal(read_questions(split_df), read_questions(unsplit_df).toArrow())
    invalid_keys = [
        (key,)
        for key, text in data.objects().items()
        if key.startswith("qa/") and parse_json_object(text) is None
    ]
    for parsed_df in (unsplit_df, split_df):
        assert_rows_equal(
            find_unreadable_files(parsed_df).select("object_key"), invalid_keys
        )
    partition_counts_df = (
        split_df.select("object_key", F.spark_partition_id())
        .distinct()
        .groupBy("object_key")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] > 1
