from __future__ import annotations

import math
import re
from collections import Counter
from itertools import cycle

import pytest

from modelyard.llm import jobs
from modelyard.llm.mixing import cyclic_weights, mix_sources, plan_mix
from modelyard.operators.sampling import uniform
from modelyard.sources.tables import create_literal_df
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, group_by_key


def reference_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, size in allocations.items()
                if size > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_job_meets_targets_within_one_document(spark, corpus, many_partitions):
    docs = corpus.rows("documents")
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for row in docs
    }
    by_source = group_by_key(docs, lambda row: row["source"])
    totals = {
        source: sum(word_counts[row["doc_id"]] for row in rows)
        for source, rows in by_source.items()
    }
    targets = reference_targets(totals)

    result = jobs.source_mix(spark, corpus.path).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        word_counts.items()
    )
    for source, rows in group_by_key(result, lambda row: row.source).items():
        rate = targets[source] / totals[source]
        assert all(
            row.source_size == totals[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_copy_counts_follow_systematic_sampling(spark, many_partitions):
    docs = table(
        spark,
        "documents",
        [(doc_id, "w " * (doc_id + 1), None, "s") for doc_id in range(200)],
    )
    offset = docs.select(uniform(7, ["source"])).first()[0]
    expected_copies = Counter(
        math.floor((sample_point - offset) / 1.375) for sample_point in range(1, 276)
    )
    plan = plan_mix(docs, cyclic_weights(docs, (1,)), share=1.375, max_epochs=2, seed=7)
    assert_rows_equal(plan.select("doc_id", "copies"), expected_copies.items())


def test_mix_matches_plan_regardless_of_partitioning(spark, request):
    rows = [
        (doc_id, "w " * (doc_id % 17), None, "hot" if doc_id % 3 else f"s{doc_id % 4}")
        for doc_id in range(900)
    ]
    docs = table(spark, "documents", rows)
    weights = cyclic_weights(docs, (1, 2))
    options = {"share": 0.9, "max_epochs": 3, "seed": 5}
    plan = plan_mix(docs.coalesce(1), weights, **options).collect()
    request.getfixturevalue("many_partitions")
    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs, weights, **options).collect()
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan})
    assert {row.copies for row in plan} == {0, 1, 2, 3}


def test_handles_edge_case_rows(spark):
    upsampled = [
        (1, "a b", "en", None),
        (None, "a b", None, "x"),
        (2, None, None, "x"),
        (3, "w " * 300_000, None, "x"),
    ]
    excluded = [
        (4, "", None, "wordless"),
        (5, "a", None, "unweighted"),
        (6, "a", None, "weightless"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*upsampled, upsampled[0], *excluded])
    )
    weights = [(None, 1.0), ("x", 1.0), ("wordless", 1.0), ("weightless", 0.0)]
    mixed_df = mix_sources(
        docs,
        create_literal_df(spark, weights, "source string, weight double"),
        share=5,
        max_epochs=2,
    )
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df, with_conflicting_columns(table(spark, "documents", upsampled * 2))
    )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, "documents", [])
    assert (
        mix_sources(docs, cyclic_weights(docs, (1,)), share=1, max_epochs=1).count()
        == 0
    )
