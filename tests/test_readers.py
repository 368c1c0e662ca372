"""Tests for scoring many windows in a single task, using synthetic questions."""

from __future__ import annotations

import weakref

import numpy as np
from pyspark.sql import functions as F

from modelyard.answering.readers import WINDOWS_PER_CALL, with_logits


def test_logits_are_released_between_calls_and_align_with_their_windows(spark):
    logit_refs = []

    def fake_reader(questions, contexts, positions):
        """Return the window's token as start logits and the number of earlier results still in memory as end logits."""
        logits = np.empty((len(questions), 2, positions))
        logits[:, 0] = contexts.flatten().cast("double").to_numpy()[:, None]
        logits[:, 1] = sum(ref() is not None for ref in logit_refs)
        logit_refs.append(weakref.ref(logits))
        return logits

    num_windows = 20 * WINDOWS_PER_CALL + 1
    tokens = F.array(F.col("id").cast("string"))
    windows_df = spark.range(num_windows, numPartitions=1).withColumns(
        {"question_tokens": tokens, "words": tokens}
    )
    rows = (
        with_logits(windows_df, fake_reader)
        .select("id", F.col("start_logits")[0], F.col("end_logits")[0])
        .collect()
    )
    assert [row[:2] for row in rows] == [
        (window_id, window_id) for window_id in range(num_windows)
    ]
    assert max(row[2] for row in rows) <= 1
