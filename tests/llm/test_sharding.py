from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.sharding import (
    append_shards,
    assign_shards,
    jump_hash,
    get_moved_rows,
    read_shards,
    write_shards,
)
from modelyard.llm.sql import JUMP_SHARDS
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal, group_by_key


def reference_jump_hash(key: int, num_shards: int) -> tuple[int, int]:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard, next_shard


def reference_shard(key: int, num_shards: int) -> int:
    return reference_jump_hash(key, num_shards)[0]


def load_via_index(export_dir: Path) -> list[tuple]:
    """Read (doc_id, shard, slot) tuples via the shard index, as a non-Spark data loader would."""
    return [
        (doc_id, entry["shard"], slot)
        for entry in pq.read_table(export_dir / "index").to_pylist()
        for data_dir in [export_dir.with_name(entry["export"] or export_dir.name)]
        for ids in [
            pq.read_table(data_dir / f"rows/shard={entry['shard']}" / entry["file"])[
                "doc_id"
            ]
        ]
        for slot, doc_id in enumerate(
            ids[: entry["rows"]].to_pylist(), entry["first_slot"]
        )
    ]


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 2000),
        [0, 1, -1, 2**63 - 1, -(2**63)],
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_shard(key, shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.arange(170_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert np.bincount(after) == pytest.approx(10_000, rel=0.03)
    assert set(after[before != after]) == {16}


def test_job_matches_reference_sql_and_writes_texts_to_shard_files(
    spark, corpus, output, many_partitions
):
    shards_df = jobs.document_shards(spark, corpus.path, output)
    assert_rows_equal(shards_df.drop("text_crc32"), corpus.sql(JUMP_SHARDS))
    checksums = [
        (row["doc_id"], zlib.crc32((row["text"] or "").encode()))
        for row in corpus.rows("documents")
    ]
    assert_rows_equal(shards_df.select("doc_id", "text_crc32"), checksums)

    (export_dir,) = Path(output, "shards").glob("v*")
    assert_rows_equal(
        shards_df.select("doc_id", "shard", "slot"), load_via_index(export_dir)
    )


def test_append_matches_full_rebuild_and_writes_only_moved_rows(
    spark, corpus, output, many_partitions
):
    jobs.document_shards(spark, corpus.path, output, 5)
    jobs.document_shards(spark, "unused", output, 15, append=True)
    resharded_df = jobs.document_shards(spark, "unused", output, 16, append=True)
    assert_rows_equal(resharded_df.drop("text_crc32"), corpus.sql(JUMP_SHARDS))

    _, previous_dir, latest_dir = sorted(Path(output, "shards").glob("v*"))
    before = load_via_index(previous_dir)
    after = load_via_index(latest_dir)
    assert_rows_equal(resharded_df.select("doc_id", "shard", "slot"), after)
    moved_rows = set(after) - set(before)
    assert {shard for _, shard, _ in moved_rows} == {15} and pq.read_table(
        latest_dir / "rows"
    ).num_rows == len(moved_rows)


def test_string_keys_are_hashed_and_resharding_moves_rows_only_to_new_shards(spark):
    keys = [f"page-{i}" for i in range(300)]
    docs = table(spark, "documents", [(None, None), *[(None, key) for key in keys]])
    shard_by_key = {
        key: reference_shard(xxhash.xxh64_intdigest(key.encode(), seed=42), 7)
        for key in keys
    }
    assert_rows_equal(
        assign_shards(docs, 7, key="text").select("text", "shard"),
        [(None, 0), *shard_by_key.items()],
    )
    moved_df = get_moved_rows(docs, 5, 7, key="text").select("text", "shard")
    assert_rows_equal(
        moved_df, [(key, shard) for key, shard in shard_by_key.items() if shard >= 5]
    )


@pytest.mark.parametrize("first_shards", [4, 1])
def test_edge_case_rows_round_trip_and_hot_key_is_split_across_files(
    spark, output, many_partitions, first_shards
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, None),
        (None, "x" * 3_000_000),
        *[(77, "again")] * 3000,
    ]
    docs = with_conflicting_columns(table(spark, "documents", edge_case_rows))
    conflicting_columns = (
        "file",
        "First_Slot",
        "rows",
        "least",
        "_metadata",
        "Next_Shard",
        "export",
        "count",
    )
    docs = docs.withColumns({name: F.lit("clash") for name in conflicting_columns})
    initial_dir = write_shards(
        docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}),
        output,
        first_shards,
    )
    export_dir = append_shards(spark, initial_dir, 4)
    stored_df = read_shards(spark, export_dir)
    assert_rows_equal(stored_df.drop("shard", "slot"), docs)
    for shard, shard_rows in group_by_key(
        stored_df.orderBy("slot").collect(), lambda row: row.shard
    ).items():
        ids = [row.doc_id for row in shard_rows]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert ids == sorted(
            ids,
            key=lambda doc_id: (
                -reference_jump_hash(doc_id or 0, 4)[1],
                doc_id is not None,
                doc_id,
            ),
        )
        assert {reference_shard(doc_id or 0, 4) for doc_id in ids} == {shard}
    assert max(pq.read_table(f"{export_dir}/index")["rows"].to_pylist()) < 1500


def test_handles_empty_input_and_rejects_invalid_shard_counts(spark, output):
    empty_df = table(spark, "documents", [])
    export_dir = write_shards(empty_df, output, 4)
    assert (
        read_shards(spark, export_dir).collect()
        == read_shards(spark, append_shards(spark, export_dir, 5)).collect()
        == []
    )
    with pytest.raises(ValueError, match="only be appended"):
        append_shards(spark, export_dir, 3)
    with pytest.raises(ValueError, match="positive"):
        assign_shards(empty_df, 0)
