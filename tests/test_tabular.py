from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.sources.versioned import VersionedTable
from modelyard.tabular import jobs, sql, stores
from tests.support import (
    assert_rows_equal,
    get_latest_export_dir,
    to_tuples,
    write_files,
)

EDGE_CASE_DAYS = [
    {"store_id": -7, "day_index": 0, "sales": math.nan, "file_name": "train.csv"},
    {
        "store_id": 2**24 + 1,
        "day_index": 1,
        "x1": 5,
        "sales": 0.1,
        "file_name": "a/b c.csv",
    },
    {"store_id": 3, "day_index": 1, "x2": 5, "file_name": "007"},
    {"store_id": 3, "day_index": 2, "file_name": ""},
]


@pytest.fixture(scope="module")
def data(new_dataset):
    return (
        new_dataset()
        .add_given("store_days", "stores")
        .add("store_days", EDGE_CASE_DAYS * 2)
    )


def test_feature_matrix_matches_sql(spark, data):
    assert_rows_equal(
        jobs.store_feature_matrix(spark, data.path),
        data.sql(sql.FEATURE_MATRIX),
        relative=0,
        absolute=0,
    )


def test_positional_join_audit_matches_sql(spark, data):
    assert_rows_equal(
        jobs.store_positional_join_audit(spark, data.path),
        data.sql(sql.POSITIONAL_MATCHES),
    )


def test_positional_join_uses_row_number_as_join_key(spark):
    days_df, stores_df = stores.generate_synthetic_data(spark, stores=3, days=1)
    days_df = days_df.withColumn("file_name", F.lit(""))
    renumbered_df = stores_df.withColumn("store_id", F.col("store_id") + 10)
    assert_rows_equal(
        stores.build_feature_matrix(days_df, stores.key_by_row_number(renumbered_df)),
        stores.build_feature_matrix(days_df, stores_df),
    )


def write_csv_files(directory, day_header: str, day_row: str) -> tuple[str, ...]:
    contents = {
        "train.csv": f"{day_header}\n{day_row}\n",
        "val.csv": f"{day_header}\n",
        "stores.csv": ",".join(["store_id", *stores.STORE_FEATURES])
        + "\n11"
        + ",8" * 10
        + "\n1"
        + ",9" * 10
        + "\n",
    }
    root = write_files(
        directory, {name: text.encode() for name, text in contents.items()}
    )
    return tuple(f"{root}/{name}" for name in contents)


def test_csv_files_are_joined_by_key(spark, tmp_path):
    csv_paths = write_csv_files(
        tmp_path, ",".join(stores.DAY_COLUMNS), "1,2" + ",3" * 9 + ",,4.5"
    )
    expected = [("train.csv", 1, 2, [1.0, 2.0] + [3.0] * 9 + [0.0] + [9.0] * 10, 4.5)]
    assert_rows_equal(
        jobs.store_feature_matrix(spark, "unused", csv_files=csv_paths), expected
    )


@pytest.mark.parametrize(
    ("columns", "day", "message"),
    [
        (stores.DAY_COLUMNS[::-1], "1" + ",1" * 12, "header does not conform"),
        (stores.DAY_COLUMNS, "one" + ",1" * 12, "MALFORMED"),
    ],
)
def test_rejects_csv_files_with_wrong_columns_or_types(
    spark, tmp_path, columns, day, message
):
    with pytest.raises(Exception, match=message):
        jobs.store_feature_matrix(
            spark, "unused", csv_files=write_csv_files(tmp_path, ",".join(columns), day)
        )


def test_random_split_writes_every_row_once(spark, data, output):
    rows = to_tuples(jobs.store_days_random_split(spark, data.path, output))
    assert abs(
        sum(row[3] == "val" for row in rows) - len(rows) / 10
    ) <= 1.5 * math.sqrt(len(rows))
    exported_df = spark.read.csv(
        get_latest_export_dir(f"{output}/days"),
        header=True,
        schema=f"{stores.DAY_SCHEMA}, subset string",
        enforceSchema=False,
    )
    assert_rows_equal(
        exported_df.drop("subset"), data.table("store_days").drop_columns("file_name")
    )
    assert_rows_equal(
        exported_df.select("store_id", "day_index", "sales", "subset"), rows
    )


def test_regression_outperforms_mean_baseline_on_validation_set(spark, data, output):
    target, prediction = np.array(
        [
            row[2:]
            for row in to_tuples(jobs.store_sales_regression(spark, data.path, output))
        ]
    ).T
    feature_rows = to_tuples(data.sql(sql.FEATURE_MATRIX))
    assert len(target) == sum(row[0] == "val.csv" for row in feature_rows)
    mse = np.mean((prediction - target) ** 2)
    assert mse <= 0.5 * np.mean(
        (np.mean([row[4] for row in feature_rows if row[0] == "train.csv"]) - target)
        ** 2
    )
    assert_rows_equal(VersionedTable(spark, f"{output}/validation").read(), [(mse,)])


def test_synthetic_data_covers_every_store_and_day(spark):
    days_df, stores_df = stores.generate_synthetic_data(spark, stores=7, days=30)
    assert sorted(to_tuples(days_df.select("store_id", "day_index"))) == [
        (store, day) for store in range(7) for day in range(30)
    ]
    features_df = stores.build_feature_matrix(
        days_df.withColumn("file_name", F.lit("train.csv")), stores_df
    )
    assert all(
        0 <= min(features) <= max(features) <= 999 and 0 <= target < 10_000
        for *_, features, target in to_tuples(features_df)
    )


def test_positional_join_audit_uses_row_numbers_from_csv_file(
    spark, new_dataset, tmp_path
):
    dataset = new_dataset().add(
        "store_days",
        [{"store_id": n, "day_index": 0, "file_name": "a"} for n in range(4)],
    )
    stores_path = write_files(
        tmp_path, {"stores.csv": b"store_id,store_x1\n2,5\n1,5\n0,5\n"}
    )
    audit_df = jobs.store_positional_join_audit(spark, dataset.path, stores_path)
    assert_rows_equal(
        audit_df,
        [(0, 1, 2, False), (1, 1, 1, True), (2, 1, 0, False), (3, 1, None, True)],
    )
