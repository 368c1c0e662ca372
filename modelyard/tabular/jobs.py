"""Store sales jobs over the ``store_days`` and ``stores`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import is_finite
from modelyard.operators.scoring import LinearModel
from modelyard.operators.training import fit_regression
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.exports import write_delimited, write_parquet
from modelyard.sources.tables import read_table
from modelyard.sources.versioned import VersionedTable
from modelyard.tabular import stores


def _load_feature_matrix(
    spark: SparkSession, data: str, csv_files: tuple[str, str, str] | None = None
) -> DataFrame:
    if csv_files is not None:
        return stores.build_feature_matrix(*stores.read_csv_files(spark, *csv_files))
    return stores.build_feature_matrix(
        read_table(spark, data, "store_days"), read_table(spark, data, "stores")
    )


def store_feature_matrix(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    csv_files: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Join store features to the daily rows and write the feature matrix to ``matrices``, partitioned by source file.

    ``csv_files`` gives the paths of the training, validation and store CSV files to read instead of the tables.
    """
    features_df = _load_feature_matrix(spark, data, csv_files)
    write_parquet(
        features_df,
        f"{resolve_output_folder(spark, output, 'store_matrix')}/matrices",
        folders=["file_name"],
    )
    return features_df


def store_positional_join_audit(
    spark: SparkSession, data: str, store_csv: str | None = None
) -> DataFrame:
    """Report which stores get another store's features when a loader treats the store ID as a row number.

    A positional join is correct only if the IDs are contiguous from 0; the report shows how many daily rows it
    would corrupt. Row numbers come from ``store_csv``. Without that file, the ``stores`` table is audited in ID
    order, since it has no row order of its own.
    """
    if store_csv is None:
        store_lines_df = read_table(spark, data, "stores").select(
            "store_id", F.col("store_id").alias("line_no")
        )
    else:
        store_lines_df = stores.read_store_line_numbers(spark, store_csv)
    return stores.match_stores_by_position(
        read_table(spark, data, "store_days"), store_lines_df
    )


def store_days_random_split(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    validation_share: float = stores.VALIDATION_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Split the daily rows into reproducible random training and validation sets, written as CSV under ``days``."""
    split_df = stores.split_train_val(
        read_table(spark, data, "store_days"), validation_share, seed
    )
    write_delimited(
        split_df,
        f"{resolve_output_folder(spark, output, 'store_split')}/days",
        folders=["subset"],
    )
    return split_df.select("store_id", "day_index", "sales", "subset")


def store_sales_regression(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit a linear regression of daily sales on the 22 features, save it to ``model`` and score the validation rows.

    The validation mean squared error is written to the ``validation`` table.
    """
    output_folder = resolve_output_folder(spark, output, "store_regression")
    features_df = _load_feature_matrix(spark, data)
    train_df = features_df.filter(
        (F.col("file_name") == stores.TRAINING_FILE) & is_finite(F.col("target"))
    )
    model_table = VersionedTable(spark, f"{output_folder}/model")
    model = LinearModel.load(
        model_table,
        "sales",
        fit_regression(train_df, len(stores.FEATURE_COLUMNS)).save(
            model_table, "sales"
        ),
    )

    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.weights[:, 0].tolist())
    )
    prediction = sum(terms, F.lit(model.bias.item())).alias("prediction")
    validation_df = features_df.filter(F.col("file_name") == stores.VALIDATION_FILE)
    predictions_df = stage(
        validation_df.select("store_id", "day_index", "target", prediction)
    )
    mse = F.avg(F.pow(F.col("prediction") - F.col("target"), 2)).alias(
        "mean_squared_error"
    )
    VersionedTable(spark, f"{output_folder}/validation").overwrite(
        predictions_df.agg(mse)
    )
    return predictions_df
