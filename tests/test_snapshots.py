from __future__ import annotations

import hashlib
import io
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.versioning import jobs
from modelyard.versioning.snapshots import FolderTable
from modelyard.vision.annotations import CLASS_NAMES
from modelyard.vision.detector_runs import DetectorRunStore, UnknownRunError
from modelyard.vision.jobs import snapshot_class_history, snapshot_detector_continue
from tests.pictures import decode_png
from tests.support import (
    assert_rows_equal,
    group_by_key,
    read_json_lines,
    utc,
    write_files,
)
from tests.test_detection import make_annotation_xml, evaluate, read_targets, xml_object
from tests.test_versioning import add, make_remove_action, replay_log


def parquet(**columns: list) -> bytes:
    pq.write_table(pa.table(columns), sink := io.BytesIO())
    return sink.getvalue()


def make_delta_log_file(version: int, *actions: str) -> dict[str, bytes]:
    return {f"_delta_log/{version:020d}.json": "\n".join(actions).encode()}


# A synthetic table whose latest version contains a deliberately truncated file.
EDGE_CASE_TABLE = {
    "a": parquet(extra=[1, 2], image=[b"x", None], key=["k", "k"]),
    "deep/b": parquet(other=list(range(300))),
    "none": parquet(key=[]),
    "cut": parquet(key=["k"])[:-3],
    **make_delta_log_file(0, add("a"), add("none")),
    **make_delta_log_file(1, make_remove_action("a"), add("deep/b")),
    **make_delta_log_file(2, add("cut")),
}
# A synthetic table in which missing and corrupt files are added and removed, before it is emptied and then restored.
REPAIRED_TABLE = {
    "pets [1] 5%": parquet(
        annotations=[make_annotation_xml(xml_object("dog"), xml_object("cat"))] * 2
        + ["", None]
    ),
    "numbered": parquet(key=[1, 2], annotations=[3, 4]),
    "no bytes": b"",
    **make_delta_log_file(0, add("pets [1] 5%"), add("pets [1] 5%"), add("numbered")),
    **make_delta_log_file(1, add("gone"), add("no bytes")),
    **make_delta_log_file(2, make_remove_action("gone")),
    **make_delta_log_file(
        3,
        make_remove_action("no bytes"),
        make_remove_action("numbered"),
        make_remove_action("pets [1] 5%"),
        add("gone"),
        make_remove_action("gone"),
    ),
    **make_delta_log_file(4, add("pets [1] 5%")),
}


@pytest.fixture(scope="module")
def data(new_dataset):
    rows = [
        {
            "object_key": f"tables/{table}/{name}",
            "content": content,
            "modified_at": utc(2025, 1, 1),
        }
        for table, files in (("odd", EDGE_CASE_TABLE), ("mended", REPAIRED_TABLE))
        for name, content in files.items()
    ]
    return (
        new_dataset()
        .add_given("table_objects", "bucket_objects")
        .add("table_objects", rows)
    )


@pytest.fixture(scope="module")
def objects(data) -> dict[str, bytes]:
    return dict(
        sorted(
            (row["object_key"], row["content"]) for row in data.rows("table_objects")
        )
    )


@pytest.fixture(scope="module")
def readable(objects) -> dict[str, list]:
    """Return the active file paths for each readable version of each table."""
    histories = {}
    for key, content in objects.items():
        if log_match := re.fullmatch(r"tables/([^/]+)/_delta_log/(\d{20})\.json", key):
            history = histories.setdefault(log_match[1], [])
            active_files = replay_log(
                content.decode().split("\n"), history[-1] if history else {}, 0
            )
            history += (
                [active_files]
                if active_files is not None and int(log_match[2]) == len(history)
                else []
            )
    return histories


@pytest.fixture(scope="module")
def snapshots(objects, readable) -> dict[tuple, list | None]:
    """Read each readable version independently and return its (image, targets) rows, or None if it is rejected."""

    @cache
    def read_file_examples(key: str) -> list[tuple]:
        rows = pq.ParquetFile(io.BytesIO(objects[key])).read().to_pylist()
        return [
            (row.get("image"), read_targets(str(row.get("annotations")).encode()))
            for row in rows
        ]

    def read_snapshot_examples(table: str, paths) -> list | None:
        try:
            return [
                example
                for path in paths
                for example in read_file_examples(f"tables/{table}/{path}")
            ]
        except (KeyError, pa.ArrowInvalid):
            return None

    return {
        (name, version): read_snapshot_examples(name, active_files)
        for name, history in readable.items()
        for version, active_files in enumerate(history)
    }


def class_counts(snapshots: dict) -> list[tuple]:
    rows = []
    for snapshot, examples in snapshots.items():
        if examples is not None:
            label_counts = Counter(
                label for _, targets in examples for label, _ in targets or ()
            )
            totals = len(examples), sum(targets is None for _, targets in examples)
            rows += [
                (*snapshot, name, label, label_counts[label], *totals)
                for label, name in enumerate(CLASS_NAMES)
            ]
    return rows


def test_reads_rows_from_active_files_of_complete_snapshots(
    spark, data, objects, readable, output
):
    def read_expected_rows(table: str, path: str) -> list[tuple]:
        records = (
            pq.ParquetFile(io.BytesIO(objects[f"tables/{table}/{path}"]))
            .read()
            .to_pylist()
        )
        images = [record.get("image") for record in records]
        digests = [
            (
                (None, None)
                if image is None
                else (len(image), hashlib.md5(image).hexdigest())
            )
            for image in images
        ]
        text_fields = [
            [record.get(name) and str(record[name]) for name in ("key", "annotations")]
            for record in records
        ]
        return [
            (path, row_no, key, *digests[row_no], annotations)
            for row_no, (key, annotations) in enumerate(text_fields)
        ]

    expected, rejected_snapshots = [], set()
    for table, history in readable.items():
        for version in {0, len(history) - 1} if history else ():
            try:
                expected += [
                    (table, version, *row)
                    for path in history[version]
                    for row in read_expected_rows(table, path)
                ]
            except (KeyError, pa.ArrowInvalid):
                rejected_snapshots.add((table, version))
    assert_rows_equal(jobs.table_snapshot_rows(spark, data.path, output), expected)
    reasons = {
        (row["table_name"], row["version"]): row["reason"]
        for row in read_json_lines(f"{output}/refused")
    }
    assert (
        reasons.keys() == rejected_snapshots
        and reasons["odd", 2] == "cut isn't a complete Parquet file"
    )


def test_reads_requested_version_from_directory(spark, tmp_path):
    root = write_files(tmp_path / "odd", EDGE_CASE_TABLE)
    summary_df = jobs.table_snapshot_rows(spark, "unused", version=1, files=root)
    assert_rows_equal(
        summary_df,
        [("odd", 1, "deep/b", row_no, None, None, None, None) for row_no in range(300)],
    )
    table = FolderTable(spark, root)
    snapshot_df = table.read_snapshots(table.logs.snapshot(0)).rows
    assert_rows_equal(
        snapshot_df.select("key", "image", "annotations"),
        [("k", b"x", None), ("k", None, None)],
    )


def test_valid_file_scan_is_split_and_column_pruned_without_python_udfs(
    spark, tmp_path, capsys
):
    image_table = pa.table(
        {"key": [str(row_no) for row_no in range(4000)], "image": [b"picture"] * 4000}
    )
    pq.write_table(image_table, sink := io.BytesIO(), row_group_size=500)
    table = FolderTable(
        spark,
        write_files(
            tmp_path / "t",
            {"large": sink.getvalue(), **make_delta_log_file(0, add("large"))},
        ),
    )

    def explain_and_add_partition_id(df):
        df.explain("formatted")
        return df.selectExpr("*", "spark_partition_id() AS task")

    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = table.read_snapshots(
            table.logs.snapshot(), explain_and_add_partition_id, ["key"]
        ).rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.row_no, int(row.key)) for row in rows) == [
        (row_no, row_no) for row_no in range(4000)
    ]
    plan = capsys.readouterr().out
    assert (
        len({row.task for row in rows}) > 2
        and "ReadSchema: struct<key:string," in plan
        and "Arrow" not in plan
    )


def test_counts_classes_in_every_version(spark, data, snapshots, output):
    assert_rows_equal(
        snapshot_class_history(spark, data.path, output), class_counts(snapshots)
    )
    reasons = {
        (row["table_name"], row["version"]): row["reason"]
        for row in read_json_lines(f"{output}/refused")
    }
    assert reasons.keys() == {
        snapshot for snapshot, examples in snapshots.items() if examples is None
    }
    assert (
        reasons["mended", 1]
        == "of its live files, 1 are missing and 1 aren't complete Parquet"
    )
    assert {
        "table_name": "mended",
        "path": "gone",
        "problem": "is missing",
    } in read_json_lines(f"{output}/faulty_files")


@pytest.mark.parametrize("version", [None, 3])
def test_directory_source_matches_object_source_class_counts_and_rejections(
    spark, snapshots, tmp_path, version
):
    counts_df = snapshot_class_history(
        spark,
        "",
        version=version,
        files=write_files(tmp_path / "mended", REPAIRED_TABLE),
    )
    assert_rows_equal(
        counts_df,
        [
            row
            for row in class_counts(snapshots)
            if row[0] == "mended" and version in (None, row[1])
        ],
    )


def test_resumes_training_from_saved_detector_and_evaluates_both_runs(
    spark, data, readable, snapshots, output
):
    runs = group_by_key(
        snapshot_detector_continue(spark, data.path, output).collect(),
        lambda row: row.run_no,
    )
    bucket = data.objects()
    for run_no, rows in runs.items():
        versions = [
            (table, 0 if run_no == 1 else len(history) - 1)
            for table, history in readable.items()
            if history
        ]
        examples = [
            example for snapshot in versions for example in snapshots[snapshot] or ()
        ]
        num_valid = sum(
            targets is not None and decode_png(image) is not None
            for image, targets in examples
        )
        boxes, targets = {}, {}
        for row in rows:
            corners, labels, scores = row.prediction
            assert scores == sorted(scores, reverse=True) and all(
                0 <= score <= 1 for score in scores
            )
            detections = zip(
                np.reshape(corners, (-1, 4)), map(int, labels), scores, strict=True
            )
            boxes[run_no, row.key] = [
                (index, *detection) for index, detection in enumerate(detections)
            ]
            targets[row.key] = read_targets(
                bucket[row.key.replace("JPEGImages", "Annotations")[:-3] + "xml"]
            )
        class_metrics = evaluate(boxes, targets)[1]
        actual_metrics = [(row.train_photos, row.targets, row.mean_ap) for row in rows]
        assert_rows_equal(
            actual_metrics,
            [(num_valid, len(targets[row.key]), class_metrics[0][-1]) for row in rows],
        )
        assert sum(row.true_positives for row in rows) == round(
            sum(row[6] * row[3] for row in class_metrics)
        )
        assert rows[0].mean_ap == pytest.approx(
            max(
                row["mean_ap"]
                for row in read_json_lines(
                    f"{output}/runs/{('first', 'continued')[run_no - 1]}/checkpoints"
                )
            )
        )
    assert runs.keys() == {1, 2} and runs[2][0].mean_ap >= 0.5

    # The 'odd' table has no valid training images, so the next run keeps its initial weights.
    resumed_df = snapshot_detector_continue(
        spark, data.path, output, "odd", start_from="continued", run_name="third"
    )
    assert_rows_equal(
        resumed_df.select("key", "prediction"),
        [(row.key, row.prediction) for row in runs[2]] * 2,
    )
    third_run = DetectorRunStore(spark, f"{output}/runs").load("third")
    assert (third_run.train_photos, third_run.started_from) == (0, "continued")
    assert [
        row["version"] for row in read_json_lines(f"{output}/runs/third/refused")
    ] == [2]
    assert "the picture is unreadable" in {
        row["reason"] for row in read_json_lines(f"{output}/runs/first/left_out")
    }
    with pytest.raises(UnknownRunError, match="no run 'fourth'"):
        snapshot_detector_continue(spark, data.path, output, start_from="fourth")
