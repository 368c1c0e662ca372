from __future__ import annotations

import json
import re
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.sources.versioned import VersionedTable
from modelyard.versioning import jobs, sql
from modelyard.versioning.table_logs import UnreadableVersionError, read_snapshot
from tests import odd_rows
from tests.support import (
    assert_rows_equal,
    group_by_key,
    read_json_lines,
    parse_json_object,
    to_tuples,
    write_files,
)


def add(path: str, size: int | None = None) -> str:
    return json.dumps(
        {"add": {"path": path} | ({} if size is None else {"size": size})}
    )


def make_remove_action(path: str) -> str:
    return json.dumps({"remove": {"path": path, "size": 999}})


# Synthetic transaction logs, most of which become unreadable at some version.
EDGE_CASE_LOGS = {
    "churn": {
        0: [add("a", 1), add("b"), add("a", 5)],
        1: [
            make_remove_action("a"),
            "",
            add("a", 7),
            add("c", 2),
            make_remove_action("c"),
        ],
        2: [],
        3: [make_remove_action("a"), make_remove_action("b")],
    },
    "gap": {0: [add("a", 1)], 2: [add("b", 1)], 70_000: [make_remove_action("a")]},
    "headless": {1: [add("a", 1)]},
    "twice": {
        0: [add("a", 1)],
        1: [make_remove_action("a"), make_remove_action("a")],
        2: [add("b", 1)],
    },
    "garbled": {
        0: [add("a", 1) + "\r", '{"commitInfo": {"add": {"path": "x"}}}'],
        1: ["[1]"],
    },
    "pathless": {0: [add("a", 1)], 1: ['{"add": {"size": 1}}']},
}


@pytest.fixture(scope="module")
def data(new_dataset):
    logs = {
        f"tables/{table}/_delta_log/{version:020d}.json": "\n".join(lines)
        for table, versions in EDGE_CASE_LOGS.items()
        for version, lines in versions.items()
    }
    dataset = (
        new_dataset()
        .add_given("repo_files", "bucket_objects")
        .add("repo_files", odd_rows.repo_files())
    )
    return dataset.add_objects(logs | {"tables/gap/_delta_log/1.json": add("x")})


def replay_log(lines: list[str], active_files: dict, version: int) -> dict | None:
    active_files = dict(active_files)
    for action in map(parse_json_object, filter(None, lines)):
        if action is None or any(
            "path" not in action[action_type]
            for action_type in ("add", "remove")
            if action_type in action
        ):
            return None
        if "add" in action:
            active_files[action["add"]["path"]] = (action["add"].get("size"), version)
        if (
            "remove" in action
            and active_files.pop(action["remove"]["path"], None) is None
        ):
            return None
    return active_files


@pytest.fixture(scope="module")
def snapshots(data) -> dict:
    """Map each (table, version) to its active files, or to None if that version is unreadable."""
    result = {}
    for key, content in data.objects().items():
        if match := re.fullmatch(r"tables/([^/]+)/_delta_log/(\d{20})\.json", key):
            table, version = match[1], int(match[2])
            previous_files = result.get((table, version - 1)) if version else {}
            result[table, version] = (
                None
                if previous_files is None
                else replay_log(content.decode().split("\n"), previous_files, version)
            )
    return result


def test_history_matches_sequential_replay(spark, data, snapshots):
    expected = [
        (
            (*key, False, None, None)
            if active_files is None
            else (
                *key,
                True,
                len(active_files),
                sum(size or 0 for size, _ in active_files.values()),
            )
        )
        for key, active_files in snapshots.items()
    ]
    assert_rows_equal(jobs.table_log_history(spark, data.path), expected)


def test_snapshot_uses_latest_readable_version(spark, data, snapshots):
    latest_snapshots = {
        table: (version, active_files)
        for (table, version), active_files in snapshots.items()
        if active_files is not None
    }
    expected = [
        (table, path, version, *entry)
        for table, (version, active_files) in latest_snapshots.items()
        for path, entry in active_files.items()
    ]
    assert_rows_equal(jobs.table_log_snapshot(spark, data.path), expected)


@pytest.mark.parametrize(
    ("table", "version", "reason"),
    [
        ("twice", 2, "version 1: removes a, which isn't live"),
        ("gap", 2, "earlier version is missing"),
        ("gap", 1, "its log is missing"),
    ],
)
def test_unreadable_version_raises_with_reason(spark, data, table, version, reason):
    with pytest.raises(UnreadableVersionError, match=reason):
        jobs.table_log_snapshot(spark, data.path, table, version)


def test_read_snapshot_supports_time_travel(spark, tmp_path):
    for name in ("a", "b c"):
        pq.write_table(pa.table({"name": [name]}), tmp_path / name)
    logs = [add("a"), make_remove_action("a") + "\n" + add("b%20c")]
    root = write_files(
        tmp_path,
        {
            f"_delta_log/{version:020d}.json": text.encode()
            for version, text in enumerate(logs)
        },
    )
    assert to_tuples(read_snapshot(spark, root, 0)) == [("a",)]
    assert to_tuples(read_snapshot(spark, root)) == [("b c",)]


def test_changed_files_match_reference_sql(spark, data):
    assert_rows_equal(
        jobs.commit_changed_files(spark, data.path), data.sql(sql.CHANGED_FILES)
    )


@pytest.mark.usefixtures("many_partitions")
def test_training_sets_have_exact_split_sizes_and_include_file_contents(
    spark, data, output
):
    rows = to_tuples(jobs.commit_training_sets(spark, data.path, output))
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in to_tuples(data.sql(sql.CHANGED_FILES))
    )
    for commit_rows in group_by_key(rows, lambda row: row[:2]).values():
        train_size = round(Fraction(81 * len(commit_rows), 100))
        assert all(
            row[3:6] == (int("dog" not in row[2]), len(commit_rows), train_size)
            for row in commit_rows
        )
        assert sorted(row[6] for row in commit_rows) == ["train"] * train_size + [
            "val"
        ] * (len(commit_rows) - train_size)

    contents = {
        (row["repo"], row["commit_no"], row["path"]): row["content"]
        for row in data.rows("repo_files")
    }
    written_df = (
        VersionedTable(spark, f"{output}/training_sets")
        .read()
        .select("repo", "commit_no", "path", "content")
    )
    assert_rows_equal(written_df, [(*row[:3], contents[row[:3]]) for row in rows])


def test_fingerprints_match_if_and_only_if_data_matches(spark, data):
    files_by_commit = {
        commit: frozenset(
            (r["path"], r["content"] or b"")
            for r in rows
            if r["file_type"] == "FILE" and r["path"].startswith("/images/")
        )
        for commit, rows in group_by_key(
            data.rows("repo_files"), lambda row: (row["repo"], row["commit_no"])
        ).items()
    }
    rows = to_tuples(jobs.dataset_fingerprint(spark, data.path))
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (*commit, len(files), sum(len(content) for _, content in files))
            for commit, files in files_by_commit.items()
        ],
    )
    assert all(re.fullmatch(r"[0-9a-f]{32}\.dir", row[4]) for row in rows)
    assert (
        len({(files_by_commit[row[:2]], row[4]) for row in rows})
        == len(set(files_by_commit.values()))
        == len({row[4] for row in rows})
        < len(rows)
    )


def test_log_with_overflowing_version_is_quarantined(spark, new_dataset, output):
    keys = [
        f"tables/t/_delta_log/{version:020d}.json" for version in (0, 2**63 - 1, 2**63)
    ]
    data = new_dataset().add_objects(dict.fromkeys(keys, add("a", 1)))
    history_df = jobs.table_log_history(spark, data.path, output)
    assert_rows_equal(
        history_df, [("t", 0, True, 1, 1), ("t", 2**63 - 1, False, None, None)]
    )
    assert [
        row["object_key"] for row in read_json_lines(f"{output}/set_aside")
    ] == keys[2:]
    assert_rows_equal(jobs.table_log_snapshot(spark, data.path), [("t", "a", 0, 1, 0)])
