"""Versioned Parquet tables that support overwrite, append and time travel.

Each write stores plain Parquet in a new directory, then commits a small manifest listing the
directories of the new version. Old versions therefore stay readable, and partial writes are never
visible. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_empty_df


class VersionedTable:
    """A table at ``path`` where every write commits a new version, starting at 0."""

    def __init__(self, spark: SparkSession, path: str, *, compression: str = "snappy"):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests = HadoopDirectory(spark, f"{self.path}/_versions")
        self._compression = compression

    def latest_version(self) -> int | None:
        """Return the latest version, or None before the first write."""
        names = self._manifests.names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=None,
        )

    def exists(self) -> bool:
        return self._manifests.exists(_manifest_name(0))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        manifest = self._manifest(version)
        paths = [f"{self.path}/{data_dir}" for data_dir in manifest["folders"]]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def read_or_create(self, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table as a cache, populating it from ``compute_fn`` if no version has been committed."""
        return self.read() if self.exists() else self.read(self.overwrite(compute_fn()))

    def overwrite(self, df: DataFrame) -> int:
        """Commit a version containing only ``df`` and return its version number."""
        return self._commit(df, df.schema, [])

    def append(self, df: DataFrame) -> int:
        """Commit a version that appends ``df`` without rewriting existing data."""
        if not self.exists():
            return self.overwrite(df)
        manifest = self._manifest(None)
        schema = StructType.fromJson(manifest["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return self._commit(df, schema, manifest["folders"])

    def append_absent(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose keys are not already in the table, so that reruns add no duplicates."""
        return self.append(
            df.join(self.read(), list(keys), "left_anti") if self.exists() else df
        )

    def _manifest(self, version: int | None) -> dict:
        version = self.latest_version() if version is None else version
        if version is None:
            raise LookupError(f"{self.path} holds no table")
        if not self._manifests.exists(_manifest_name(version)):
            raise LookupError(f"{self.path} has no version {version}")
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _commit(
        self, df: DataFrame, schema: StructType, retained_dirs: Sequence[str]
    ) -> int:
        latest = self.latest_version()
        data_dir = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{data_dir}", compression=self._compression)
        version = 0 if latest is None else latest + 1
        manifest = {"schema": schema.jsonValue(), "folders": [*retained_dirs, data_dir]}
        self._manifests.publish_text(_manifest_name(version), json.dumps(manifest))
        return version


def _manifest_name(version: int) -> str:
    return f"{version:020d}.json"
