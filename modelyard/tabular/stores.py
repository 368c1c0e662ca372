"""Readers and transformations for daily store rows and store features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import floor_divide
from modelyard.operators.ordering import with_positions
from modelyard.operators.sampling import uniform
from modelyard.sources.files import read_strict_csv, read_lines
from modelyard.sources.schemas import (
    DAY_FEATURES,
    DAY_SCHEMA,
    STORE_FEATURES,
    STORE_SCHEMA,
)

FEATURE_COLUMNS = ("store_id", "day_index", *DAY_FEATURES, *STORE_FEATURES)
DAY_COLUMNS = ("store_id", "day_index", *DAY_FEATURES, "sales")
TRAINING_FILE = "train.csv"
VALIDATION_FILE = "val.csv"
VALIDATION_FRACTION = 0.1


def read_csv_files(
    spark: SparkSession, train_path: str, validation_path: str, stores: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily rows and the stores from three CSV paths. A schema mismatch fails the read."""
    train_df, validation_df = (
        read_strict_csv(spark, path, DAY_SCHEMA).withColumn(
            "file_name", F.lit(file_name)
        )
        for path, file_name in (
            (train_path, TRAINING_FILE),
            (validation_path, VALIDATION_FILE),
        )
    )
    return train_df.unionByName(validation_df), read_strict_csv(
        spark, stores, STORE_SCHEMA
    )


def build_feature_matrix(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each daily row's 22 ``features`` and ``target`` as 32-bit floats, replacing nulls and NaNs with 0."""

    def fill_missing(col_name: str) -> Column:
        zero = F.lit(0).cast("float")
        return F.nanvl(F.coalesce(F.col(col_name).cast("float"), zero), zero)

    features = F.array(*map(fill_missing, FEATURE_COLUMNS)).alias("features")
    return days.join(stores, "store_id", "left").select(
        "file_name",
        "store_id",
        "day_index",
        features,
        fill_missing("sales").alias("target"),
    )


def read_store_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Return (store_id, line_no) for each data row of a store CSV file."""
    lines_df = read_lines(spark, path).filter(
        (F.col("line_no") > 0) & (F.col("line") != "")
    )
    return lines_df.select(
        F.from_csv("line", STORE_SCHEMA).store_id.alias("store_id"), "line_no"
    )


def key_by_row_number(stores: DataFrame, order_col: str = "store_id") -> DataFrame:
    """Replace ``store_id`` with the row number by ``order_col``, keeping the original ID as ``store_in_that_row``."""
    numbered_df = with_positions(stores, [], [order_col])
    return numbered_df.withColumnRenamed(
        "store_id", "store_in_that_row"
    ).withColumnRenamed("position", "store_id")


def match_stores_by_position(days: DataFrame, store_lines_df: DataFrame) -> DataFrame:
    """For each store in ``days``, find its match in a positional join to ``store_lines_df`` (store_id, line_no)."""
    positional_df = key_by_row_number(store_lines_df, "line_no")
    known_stores_df = store_lines_df.select(
        "store_id", F.lit(True).alias("listed")
    ).distinct()
    joined_df = (
        days.groupBy("store_id")
        .agg(F.count("*").alias("days"))
        .join(positional_df, "store_id", "left")
        .join(known_stores_df, "store_id", "left")
    )
    matches_key_join = F.col("store_in_that_row").eqNullSafe(
        F.when(F.col("listed"), F.col("store_id"))
    )
    return joined_df.select(
        "store_id",
        "days",
        "store_in_that_row",
        matches_key_join.alias("same_as_by_key"),
    )


def split_train_val(
    days: DataFrame, validation_share: float = VALIDATION_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``subset``: 'val' with the given probability, else 'train', determined by a hash of the whole row."""
    subset = F.when(uniform(seed, DAY_COLUMNS) < validation_share, "val").otherwise(
        "train"
    )
    return days.select(*DAY_COLUMNS, subset.alias("subset"))


def generate_synthetic_data(
    spark: SparkSession, stores: int, days: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Generate random daily rows and stores for load tests, with features from 0 to 999 and sales below 10,000."""

    def random_features(names: tuple[str, ...]) -> list[Column]:
        return [
            (uniform(f"{seed}/{name}", ["id"]) * 1000).cast("int").alias(name)
            for name in names
        ]

    row_id = F.col("id")
    daily_df = spark.range(stores * days).select(
        floor_divide(row_id, days).alias("store_id"),
        (row_id % days).cast("int").alias("day_index"),
        *random_features(DAY_FEATURES),
        (uniform(f"{seed}/sales", ["id"]) * 10_000).alias("sales"),
    )
    return daily_df, spark.range(stores).select(
        row_id.alias("store_id"), *random_features(STORE_FEATURES)
    )
