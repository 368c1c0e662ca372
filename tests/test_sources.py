from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from modelyard.plans.sizing import broadcast_if_small, collect_bounded, join_few
from modelyard.plans.staging import get_shared_folder
from modelyard.sources.batched import BatchTable
from modelyard.sources.exports import get_latest_export_path, write_json
from modelyard.sources.files import read_lines, read_objects
from modelyard.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, to_tuples, write_files


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_every_version_stays_readable(spark, output):
    table = VersionedTable(spark, output)
    assert table.latest_version() is None
    versions = [
        table.append(spark.range(2)),
        table.append_absent(spark.range(4), ["id"]),
        table.overwrite(spark.range(0)),
    ]
    assert versions == [0, 1, 2]
    assert [ids(table.read(version)) for version in versions] == [
        [0, 1],
        [0, 1, 2, 3],
        [],
    ]
    with pytest.raises(LookupError, match="no version 3"):
        table.read(3)


def test_partially_failed_write_is_not_committed(spark, output):
    table = VersionedTable(spark, output)
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.read_or_create(lambda: failing_df)
    assert ids(table.read_or_create(lambda: spark.range(1))) == [0]
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df)
    assert (table.latest_version(), ids(table.read())) == (0, [0])


def test_batch_write_is_idempotent(spark, output):
    table = BatchTable(spark, output)
    for batch_id in (0, 0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [0, 1]


def test_batch_upsert_writes_only_changed_keys(spark, output):
    table = BatchTable(spark, output)
    for batch_id, batch_df in enumerate(
        [spark.range(6), spark.range(4, 8, 3), spark.range(0)]
    ):
        table.write(batch_df.withColumn("value", F.lit(batch_id)), batch_id)
    assert_rows_equal(
        table.current(["id"]), [(n, int(n in (4, 7))) for n in (0, 1, 2, 3, 4, 5, 7)]
    )
    assert ids(table.read_batch(1)) == [4, 7]


def test_append_rejects_schema_mismatch(spark, output):
    table = VersionedTable(spark, output)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).select(F.col("id").cast("string")))


def test_export_can_be_retried_after_failure_without_overwriting_files(spark, tmp_path):
    root = write_files(tmp_path, {"keep.txt": b"x"})
    first_export_path = write_json(spark.range(1), root)
    with pytest.raises(Exception, match="is not true"):
        write_json(
            spark.range(0, 100, numPartitions=4).filter(
                F.assert_true(F.col("id") < 99).isNull()
            ),
            root,
        )
    assert get_latest_export_path(spark, root) == first_export_path
    assert write_json(spark.range(2), root) == get_latest_export_path(spark, root)
    assert [
        ids(spark.read.json(path))
        for path in (first_export_path, get_latest_export_path(spark, root))
    ] == [[0], [0, 1]]
    assert (tmp_path / "keep.txt").read_bytes() == b"x"


@pytest.mark.parametrize("mounted_scheme", ["file:", "another:"])
def test_read_objects_handles_empty_files_and_special_characters(
    spark, tmp_path, monkeypatch, mounted_scheme
):
    monkeypatch.setattr("modelyard.sources.files._MOUNTED_SCHEME", mounted_scheme)
    contents = {"a/b c+%20.jpg": b"x", "a/d e+%20.jpg": b"", "f.txt": b"y"}
    root = write_files(tmp_path / "my bucket", contents)
    assert dict(to_tuples(read_objects(spark, root))) == contents
    assert_rows_equal(
        read_objects(spark, f"{root}/", pattern="[!a-e]*.{t?t,jpg}", key_prefix="k/"),
        [("k/f.txt", b"y")],
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    root = write_files(
        tmp_path,
        {name: "".join(f"{n}\n" for n in range(2000)).encode() for name in ("a", "b")},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_lines(spark, root)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(lines_df.drop("path"), [(n, str(n)) for n in range(2000)] * 2)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "numbers")


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_join_side_only_within_size_limit(spark, capsys, max_bytes, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(1000).join(
        broadcast_if_small(session.range(100), max_bytes), "id"
    )
    joined_df.explain()
    assert join in capsys.readouterr().out and joined_df.count() == 100


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_semi_join_filters_unmatched_rows_before_shuffle_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(10_000).withColumn("payload", F.col("id").cast("string"))
    joined_df = join_few(df, session.range(0, 20_000, 100), ["id"], max_bytes=0)
    joined_df.explain()
    shuffle_after_filter_pattern = r"(?s)SortMergeJoin.*Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi.*Range"
    assert re.search(shuffle_after_filter_pattern, capsys.readouterr().out)
    assert ids(joined_df) == list(range(0, 10_000, 100))
