"""Tests for the query plan properties that jobs need in order to scale, beyond correct results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from modelyard.operators.ordering import (
    running_count,
    running_max,
    with_running_aggregates,
)
from modelyard.plans.sizing import broadcast_if_small, without_few
from modelyard.plans.staging import stage, stage_with_total
from tests.support import to_tuples


def test_forward_and_backward_running_aggregates_shuffle_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = stage(
        session.range(100).withColumns(
            {"key": F.col("id") % 2, "payload": F.col("id").cast("string")}
        )
    )
    ranked_df = with_running_aggregates(
        df, ["key"], "id", keep_blocks=True, rank=running_count()
    )
    with_running_aggregates(
        ranked_df, ["key"], "id", backwards=True, last=running_max(F.col("rank"))
    ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*payload", capsys.readouterr().out)) == 1
    )


def test_stage_with_total_counts_each_row_once(spark):
    numbers_df = spark.range(1000)
    # A sort scans its input twice, and adaptive query execution eliminates a join that turns out to be empty.
    empty_join_df = numbers_df.join(
        numbers_df.filter(F.xxhash64("id") == 0).distinct(), "id"
    )
    for df, count in [
        (numbers_df.orderBy(F.desc("id")), 1000),
        (empty_join_df, 0),
        (numbers_df.limit(0), 0),
    ]:
        staged_df, total = stage_with_total(df, F.sum("id"))
        assert (staged_df.count(), total) == (count, sum(range(count)))


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(200_000, True), (100_000, False)]
)
def test_broadcast_if_small_stages_and_measures_in_one_job(
    spark, capsys, max_bytes, is_broadcast
):
    df = spark.range(100).select(
        "id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("list")
    )
    context = spark.sparkContext
    job_group = f"measuring {max_bytes}"
    context.setLocalProperty("spark.jobGroup.id", job_group)
    join_side_df = broadcast_if_small(df, max_bytes)
    context.setLocalProperty("spark.jobGroup.id", None)
    join_side_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert len(context.statusTracker().getJobIdsForGroup(job_group)) == 1


@pytest.mark.parametrize(
    ("max_bytes", "filter_words"), [(1 << 20, 1 << 21), (0, 1 << 21), (0, 4)]
)
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_bytes, filter_words
):
    monkeypatch.setattr("modelyard.plans.sizing._FILTER_WORDS", filter_words)
    df = spark.range(600).selectExpr(
        "nullif(int(id % 300), 0) AS key", "id AS _word", "id AS _bits"
    )
    unmatched_df = without_few(
        df, spark.range(0, 400, 3).toDF("key"), ["key"], max_bytes
    )
    assert sorted(row["_word"] for row in unmatched_df.collect()) == [
        n for n in range(600) if n % 3 or n % 300 == 0
    ]
