"""Tests for per-task workload and memory limits, using synthetic data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.plans.sizing import repartition_evenly
from modelyard.plans.staging import stage
from modelyard.sources.tables import create_literal_df
from modelyard.vision import digits, walker_detector, walkers
from tests.pictures import encode_png, make_noise_image


def make_single_partition_df(spark, objects: list[tuple]) -> DataFrame:
    return stage(create_literal_df(spark, objects, "object_key string, content binary"))


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in stage(df).groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("limit", [{"task_rows": 100}, {"task_bytes": 100_000}])
def test_partition_size_stays_bounded_as_row_count_grows(spark, limit):
    for num_rows in (0, 800, 3200):
        df = spark.range(num_rows, numPartitions=1).select(
            F.repeat(F.lit("x"), 1000).alias("text")
        )
        sizes = get_partition_sizes(repartition_evenly(df, **limit))
        assert sum(sizes) == num_rows and max(sizes, default=0) <= 100


def test_digit_decoding_repartitions_single_split_across_all_cores(spark):
    objects = [
        (f"digits/a/train/{n % 10}/{n}.png", encode_png(make_noise_image(n, 28, 28, 1)))
        for n in range(80)
    ]
    assert (
        get_partition_sizes(
            digits.read_examples(make_single_partition_df(spark, objects))
        )
        == [10] * 8
    )


def test_pedestrian_masks_and_training_examples_repartition_single_split_across_all_cores(
    spark,
):
    image = encode_png(make_noise_image(0, 4, 4, 3))
    mask = encode_png(make_noise_image(0, 4, 4, 1) // 128)
    files = {"PNGImages/{}.png": image, "PedMasks/{}_mask.png": mask}
    rows = [
        (f"walkers/a/{path_template.format(n)}", content)
        for path_template, content in files.items()
        for n in range(100, 500)
    ]
    objects_df = make_single_partition_df(spark, rows)
    pairs_df = walkers.split_train_val(walkers.pair_by_position(objects_df))
    masks_df = walkers.read_masks(objects_df)
    for sizes in (
        get_partition_sizes(masks_df),
        get_partition_sizes(
            walker_detector.build_examples(objects_df, pairs_df, masks_df)
        ),
    ):
        assert sum(sizes) == 400 and max(sizes) < 80
