"""Versioned file exports for users and downstream tools.

Each export is published atomically as the next numbered subdirectory of its path. Nothing is ever
overwritten, so a job can be rerun with the same output path, including after a failure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.storage import HadoopDirectory


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete export under ``path``."""
    directory = HadoopDirectory(spark, path)
    if not (versions := _list_export_versions(directory)):
        raise LookupError(f"nothing was exported to {path}")
    return f"{directory.path}/{_version_dir_name(max(versions))}"


def write_delimited(
    df: DataFrame, path: str, *, separator: str = ",", folders: Sequence[str] = ()
) -> str:
    """Write CSV or TSV with a header, doubled quotes and untrimmed values, partitioned by the ``folders`` columns."""
    writer = df.write.partitionBy(*folders).options(
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return write_versioned_export(df.sparkSession, path, writer.csv)


def write_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per line, keeping null fields."""
    return write_versioned_export(
        df.sparkSession, path, df.write.option("ignoreNullFields", False).json
    )


def write_parquet(df: DataFrame, path: str, *, folders: Sequence[str] = ()) -> str:
    """Write Parquet, partitioned by the ``folders`` columns."""
    return write_versioned_export(
        df.sparkSession, path, df.write.partitionBy(*folders).parquet
    )


def write_versioned_export(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next export version under ``path`` using ``write_fn`` and return its directory."""
    directory = HadoopDirectory(spark, path)
    version_dir = _version_dir_name(
        max(_list_export_versions(directory), default=-1) + 1
    )
    directory.publish(version_dir, write_fn)
    return f"{directory.path}/{version_dir}"


def _list_export_versions(directory: HadoopDirectory) -> list[int]:
    return [
        int(name[1:]) for name in directory.names() if re.fullmatch(r"v[0-9]{6,}", name)
    ]


def _version_dir_name(version: int) -> str:
    return f"v{version:06d}"
