"""Data versioning jobs over the ``repo_files``, ``bucket_objects`` and ``table_objects`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.staging import resolve_output_folder
from modelyard.sources.exports import write_json
from modelyard.sources.tables import read_table
from modelyard.sources.versioned import VersionedTable
from modelyard.versioning import commits
from modelyard.versioning.snapshots import open_tables
from modelyard.versioning.table_logs import (
    TableLogs,
    filter_by_table,
    find_version_overflow_logs,
)


def commit_changed_files(spark: SparkSession, data: str) -> DataFrame:
    """List the files each commit added or modified, which are all that a run for that commit needs to fetch."""
    return commits.find_changed_files(
        commits.compute_digests(read_table(spark, data, "repo_files"))
    )


def commit_training_sets(
    spark: SparkSession, data: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Split each commit's changed files into labelled training and validation sets.

    The sets are written with their file contents to the ``training_sets`` table, sorted to enable data
    skipping when reading a single commit. Commits without changes produce no rows.
    """
    listings_df = read_table(spark, data, "repo_files")
    training_sets_df = commits.build_training_sets(
        commit_changed_files(spark, data), seed
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'commit_training_sets')}/training_sets",
    )
    table.overwrite(
        commits.join_file_contents(training_sets_df, listings_df).sortWithinPartitions(
            *commits.COMMIT_KEY, "subset"
        )
    )
    return table.read().select(*training_sets_df.columns)


def dataset_fingerprint(
    spark: SparkSession, data: str, folder: str = "/images/"
) -> DataFrame:
    """Fingerprint each commit's image folder, so identical dataset versions can be matched across commits and repos."""
    return commits.compute_fingerprints(read_table(spark, data, "repo_files"), folder)


def table_log_snapshot(
    spark: SparkSession, data: str, table: str | None = None, version: int | None = None
) -> DataFrame:
    """List the data files in each logged table's latest readable version, or in the requested table and version."""
    return TableLogs(
        filter_by_table(read_table(spark, data, "bucket_objects", wide=True), table)
    ).snapshot(version)


def table_log_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each logged table's version history, showing its growth and the version at which its log becomes unreadable.

    Log files whose version overflows 64 bits are listed in ``set_aside``.
    """
    overflow_logs_df = find_version_overflow_logs(
        read_table(spark, data, "bucket_objects")
    )
    write_json(
        overflow_logs_df,
        f"{resolve_output_folder(spark, output, 'table_log_history')}/set_aside",
    )
    return (
        TableLogs(read_table(spark, data, "bucket_objects", wide=True))
        .history()
        .drop("reason")
    )


def table_snapshot_rows(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    table: str | None = None,
    version: int | None = None,
    files: str | None = None,
) -> DataFrame:
    """Return the rows of each logged photo table's first and last readable versions, or of the requested version.

    Images are replaced by their size and MD5; other jobs can use ``LoggedTables.read_snapshots`` for the full rows.
    Snapshots with a missing or corrupt data file are listed in ``refused``. ``files`` is the path of a single
    table's folder to read instead of the objects table.
    """

    def replace_image_with_digest(df: DataFrame) -> DataFrame:
        digest_cols = F.length("image").cast("bigint").alias("image_bytes"), F.md5(
            "image"
        ).alias("image_md5")
        return df.select(
            *df.drop("image", "annotations").columns, *digest_cols, "annotations"
        )

    tables = open_tables(spark, data, table, files)
    active_files_df = (
        tables.logs.first_and_last_snapshots()
        if version is None
        else tables.logs.snapshot(version)
    )
    snapshots = tables.read_snapshots(active_files_df, replace_image_with_digest)
    write_json(
        snapshots.refused,
        f"{resolve_output_folder(spark, output, 'table_snapshot_rows')}/refused",
    )
    return snapshots.rows
