from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import bests, ordering
from modelyard.operators.forests import find_roots
from modelyard.operators.joins import join_lookup
from modelyard.operators.quantiles import exact_percentiles
from modelyard.operators.sampling import sample_exactly, split_exactly, uniform
from modelyard.operators.scoring import LinearModel, predict_logits
from modelyard.operators.training import fit_classifier, fit_regression
from modelyard.sources.tables import create_literal_df
from tests.support import assert_rows_equal, group_by_key, to_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(count: int) -> list[tuple]:
    """Return (key, id, value) rows skewed to one hot key, with some null keys and many duplicate and null values."""
    rng = random.Random(count)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), index * 997 - 50_000, rng.choice([None, *range(-5, 6)]))
        for index in range(count)
    ]


def make_df(spark, rows: list[tuple]):
    return create_literal_df(
        spark, rows, "key string, id bigint, value bigint"
    ).repartition(5)


def test_with_positions_adds_row_index_and_group_size(spark):
    rows = make_skewed_rows(600)
    groups = group_by_key(
        sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])),
        lambda row: row[0],
    )
    expected = [
        (*row, position, len(group))
        for group in groups.values()
        for position, row in enumerate(group)
    ]
    assert_rows_equal(
        ordering.with_positions(
            make_df(spark, rows), ["key"], [F.desc("value"), "id"], size="n"
        ).select("key", "id", "value", "position", "n"),
        expected,
    )


def test_hot_key_is_distributed_across_partitions(spark):
    ordered_df = ordering.with_sequence(
        spark.range(20_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert (
        ordered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5000
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_blocks(spark, backwards):
    rows, expected = make_skewed_rows(600), []
    for group in group_by_key(
        sorted(rows, key=lambda row: row[1], reverse=backwards), lambda row: row[0]
    ).values():
        for count, row in enumerate(group):
            preceding_values = [
                other[2] for other in group[:count] if other[2] is not None
            ]
            inclusive_values = (
                preceding_values if row[2] is None else [*preceding_values, row[2]]
            )
            expected.append(
                (
                    *row,
                    count,
                    sum(inclusive_values),
                    max(inclusive_values, default=None),
                    min(preceding_values, default=None),
                )
            )
    value = F.col("value")
    result_df = ordering.with_running_aggregates(
        make_df(spark, rows),
        ["key"],
        "id",
        backwards=backwards,
        count=ordering.running_count(inclusive=False),
        sum=ordering.running_sum(value),
        high=ordering.running_max(value),
        low=ordering.running_min(value, inclusive=False),
    )
    assert_rows_equal(result_df, expected)


def test_as_of_join_matches_latest_event_at_or_before_probe_time(spark):
    probes = [(key, row_id, value) for key, row_id, value in make_skewed_rows(300)]
    events = [
        (key, row_id, value)
        for key, row_id, value in make_skewed_rows(40)
        if key != "b"
    ]
    expected = []
    for key, row_id, probe_time in probes:
        matches = [
            (event_time, payload)
            for event_key, payload, event_time in events
            if event_key == key
            and None not in (event_time, probe_time)
            and event_time <= probe_time
        ]
        expected.append((key, row_id, probe_time, max(matches)[1] if matches else None))
    joined_df = ordering.join_as_of(
        make_df(spark, probes),
        make_df(spark, events).withColumnRenamed("id", "found"),
        ["key"],
        probe_time="value",
        event_time="value",
        value="found",
    )
    assert_rows_equal(joined_df, expected)


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).when(F.col("id") > 1, 0)
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert Counter(row["count"] for row in joined_df.collect()) == {
        27_000: 27_000,
        1: 2999,
        None: 1,
    }
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_exact_percentiles_match_numpy(spark):
    rows = [row for row in make_skewed_rows(500) if row[2] is not None] + [
        ("single", 0, 3)
    ]
    quantiles = {"least": 0.0, "third": 1 / 3, "p90": 0.9, "greatest": 1.0}
    values = {
        key: [float(row[2]) for row in group]
        for key, group in group_by_key(rows, lambda row: row[0]).items()
    }
    expected = [
        (key, len(group), np.mean(group), *np.quantile(group, list(quantiles.values())))
        for key, group in values.items()
    ]
    assert_rows_equal(
        exact_percentiles(
            make_df(spark, rows).groupBy("key", "value").count(), ["key"], quantiles
        ),
        expected,
    )


def test_previous_best_is_correct_across_multiple_aggregation_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(bests, "FAN_OUT", 6)
    rng, rows, expected = random.Random(0), [], []
    for key, count in (("long", 200), ("full", 6), ("single", 1)):
        running_best = None
        for position in range(count):
            rows.append((key, position, float(rng.randrange(30)), rng.random() < 0.7))
            expected.append((*rows[-1], running_best))
            running_best = (
                rows[-1][2]
                if running_best is None
                else (min if rows[-1][3] else max)(running_best, rows[-1][2])
            )
    runs_df = create_literal_df(
        spark, rows, "key string, position bigint, metric double, smaller boolean"
    ).repartition(3)
    assert_rows_equal(
        bests.with_previous_best(
            runs_df,
            ["key"],
            position="position",
            value="metric",
            smaller_is_better="smaller",
            name="best",
        ),
        expected,
    )


def test_find_roots_on_chain_and_star_graphs(spark):
    edges = [
        (0, None),
        *((n, n - 1) for n in range(1, 20)),
        (100, None),
        *((n, 100) for n in range(101, 120)),
        (200, None),
    ]
    expected = [
        (n, n // 100 * 100, n if n < 100 else int(parent is not None))
        for n, parent in edges
    ]
    assert_rows_equal(
        find_roots(create_literal_df(spark, edges, "id bigint, parent bigint")),
        expected,
    )


def test_splits_and_samples_depend_on_seed_but_not_partitioning(spark):
    def collect_split(df, seed: int) -> set:
        return set(
            to_tuples(
                split_exactly(
                    df,
                    ["key"],
                    ["id"],
                    sizes=lambda n: {"x": F.floor(n / 3)},
                    rest="y",
                    seed=seed,
                )
            )
        )

    rows = make_skewed_rows(300)
    original_df = make_df(spark, rows)
    repartitioned_df = make_df(spark, rows[::-1]).repartition(11)
    assert (
        collect_split(original_df, 1)
        == collect_split(repartitioned_df, 1)
        != collect_split(original_df, 2)
    )
    assert set(to_tuples(sample_exactly(original_df, 9, ["id"], 1))) == set(
        to_tuples(sample_exactly(repartitioned_df, 9, ["id"], 1))
    )


def test_random_values_are_uniform_and_independent_across_seeds(spark):
    bucket_counts = Counter(
        to_tuples(
            spark.range(32_000).select(
                *[
                    F.floor(4 * uniform(seed, ["id"])).alias(f"s{seed}")
                    for seed in (1, 2)
                ]
            )
        )
    )
    assert set(bucket_counts) == set(itertools.product(range(4), repeat=2))
    assert all(abs(count - 2000) < 200 for count in bucket_counts.values())


def test_scoring_propagates_nulls_and_is_independent_of_batching(spark):
    rng = np.random.default_rng(0)
    model = LinearModel(rng.normal(size=3), rng.normal(size=(37, 3)))
    features = rng.normal(size=37)
    features_df = create_literal_df(
        spark, [(features.tolist(),)] * 23 + [(None,)] * 9, "features array<double>"
    ).repartition(7)
    (logits,) = set(
        to_tuples(features_df.select(predict_logits(model, F.col("features"))))
    ) - {(None,)}
    assert np.allclose(logits, model.bias + features @ model.weights)


@pytest.mark.parametrize(
    "labels", [[1] * 6, [0, 1] * 3], ids=["one class", "a class missing"]
)
def test_classifier_outputs_logits_for_classes_missing_from_training_data(
    spark, labels
):
    train_df = create_literal_df(
        spark,
        [([float(label), 1.0], label) for label in labels],
        "features array<double>, label int",
    )
    logits = fit_classifier(train_df, 2, 3, penalty=0.01, iterations=10)(
        np.array([[1.0, 1.0]])
    )
    assert logits.shape == (1, 3) and np.isfinite(logits).all() and logits.argmax() == 1


@pytest.mark.parametrize("targets", [[], [4.0], [0.0, 0.0], [4.0, 4.0]])
def test_regression_predicts_mean_with_insufficient_data(spark, targets):
    train_df = create_literal_df(
        spark,
        [([float(n), 1.0], target) for n, target in enumerate(targets)],
        "features array<double>, target double",
    )
    assert fit_regression(train_df, 2)(np.array([[7.0, 1.0]])).item() == pytest.approx(
        max(targets, default=0)
    )
