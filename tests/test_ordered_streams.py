"""Tests for slicing and state management: an ordered job's cost scales with its new rows, not its full history."""

from __future__ import annotations

import time
from collections import Counter
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from modelyard.monitoring.sql import ON_TIME_ENDPOINT_RATES
from modelyard.sources.tables import create_literal_df
from modelyard.streaming.commits import CommitRunsJob
from modelyard.streaming.jobs import api_rate_stream
from modelyard.streaming.ordered import Slice, Slicer
from modelyard.streaming.state import StatefulQuery, reduce_by_key
from tests.support import assert_rows_equal, to_tuples


@pytest.mark.parametrize(("mixed", "rewritten"), [(0, 0), (4, 400), (8, 800)])
def test_slicer_stages_only_rows_from_overlapping_files_and_writes_each_once(
    spark, tmp_path, output, mixed, rewritten
):
    positions = np.random.default_rng(0).permutation(800) // 2
    table_dir = tmp_path / "odd [name] 100%"
    positions[100 * mixed :].sort()
    table_dir.mkdir()
    for file_index, rows in enumerate(np.split(positions, 8)):
        pq.write_table(pa.table({"at": rows}), table_dir / f"{file_index}.parquet")
    source_df = spark.read.parquet(f"{tmp_path}/odd*")
    slicer = Slicer(spark, output, source_df.schema, "at", slice_bytes=1)
    slices = list(slicer.cut(slicer.positions(source_df), 0))

    slice_positions = [
        sorted(row.at for row in batch.rows.collect()) for batch in slices
    ]
    assert sum(slice_positions, []) == sorted(positions) and all(
        80 <= len(rows) <= 120 for rows in slice_positions
    )
    assert all(
        batch.reached < rows[0] and batch.reach == rows[-1]
        for batch, rows in zip(slices, slice_positions)
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in Path(output).rglob("part-*"))
        == rewritten
    )
    assert (
        max(
            Counter(
                file for batch in slices for file in batch.rows.inputFiles()
            ).values()
        )
        <= 3
    )


def test_state_updates_are_idempotent_per_slice_and_survive_query_restart(
    spark, output
):
    def add_totals(state: dict, update: dict) -> dict:
        return {"total": state["total"] + update["total"]}

    query = StatefulQuery(spark, output, reduce_by_key(["key"], add_totals))
    results = []
    for slice_number, should_stop in ((0, False), (1, False), (1, True), (2, True)):
        updates_df = create_literal_df(
            spark,
            [("a", 2**60 + slice_number), (f"new {slice_number}", 1)],
            "key string, total bigint",
        )
        results.append(to_tuples(query.ask(updates_df, slice_number)))
        if should_stop:
            query.stop()
    assert results == [[], [("a", 2**60)], [("a", 2**60)], [("a", 2**61 + 1)]]


def test_deleted_file_restored_in_later_slice_counts_as_added(spark, output):
    schema = "repo string, commit_no int, commit_id string, path string, file_type string, content binary"
    with closing(CommitRunsJob(spark, output)) as job:
        for commit_no, paths in enumerate(
            [["/dog", "/cat"], ["/cat"], ["/dog", "/cat"]]
        ):
            listing = [("r", commit_no, "id", path, "FILE", b"x") for path in paths]
            job.process(Slice(commit_no, create_literal_df(spark, listing, schema)))
    ledger_df = job.ledger.read().select("commit_no", "dogs", "cats", "run_no")
    assert_rows_equal(ledger_df, [(0, 1, 1, 1), (1, 0, 0, None), (2, 1, 0, 2)])
