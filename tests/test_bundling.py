"""Tests for pre-aggregating metric samples within a single task, using synthetic data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from modelyard.monitoring import series


@pytest.mark.parametrize("buffer_bytes", [1 << 20, series._BUFFER_BYTES])
def test_preaggregation_releases_input_batches_and_preserves_all_points(
    monkeypatch, buffer_bytes
):
    monkeypatch.setattr(series, "_BUFFER_BYTES", buffer_bytes)
    keys = pa.array(
        [
            b"\xff".join([b"job", b"%d" % node, b"metric", b"label", b"x" * 200])
            for node in range(500)
        ]
    )
    allocated_bytes = []

    def generate_scrape_batches():
        for second in range(60):
            nodes = np.random.default_rng(second).permutation(len(keys))
            micros = np.full(len(keys), second * series.SECOND)
            batch = pa.record_batch(
                {
                    "key": keys.take(nodes),
                    "micros": micros,
                    "value": nodes + second / 64,
                }
            )
            # Round-trip through Arrow IPC so all columns are views of one message buffer, as in a Python worker.
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)
            allocated_bytes.append(pa.total_allocated_bytes())

    rows = [
        row
        for batch in series._preaggregate_batches(generate_scrape_batches())
        for row in batch.to_pylist()
    ]
    points = sorted(
        (int(row["instance"]), *point.values())
        for row in rows
        for point in row["points"]
    )
    assert points == [
        (node, second * series.SECOND, node + second / 64)
        for node in range(500)
        for second in range(60)
    ]
    assert max(allocated_bytes) - allocated_bytes[0] < 4 * keys.nbytes
