"""Read snapshots of log-based photo tables whose Parquet files are stored as binary objects or in a folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.operators.joins import join_lookup
from modelyard.plans.sizing import broadcast_if_small, collect_bounded, join_few
from modelyard.plans.staging import stage
from modelyard.sources.files import MAX_SCANNED_FILES, relative_path, scan_files
from modelyard.sources.tables import read_table
from modelyard.versioning.table_logs import TableLogs, filter_by_table, table_objects

SNAPSHOT_KEY = ("table_name", "version")
FILE = ("table_name", "path")
PHOTO_COLUMNS = ("key", "image", "annotations")
IS_MISSING = "is missing"
IS_BROKEN = "isn't a complete Parquet file"
_PHOTO_TYPES = dict(zip(PHOTO_COLUMNS, ("string", "binary", "string")))
_ROWS_PER_BATCH = 256

# A row-wise transform that reduces the photo columns to what a job needs and passes all other columns through.
Reduction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileReadResult:
    """The ``rows`` read from data files, and ``faults`` listing each missing or corrupt file with its ``problem``."""

    rows: DataFrame
    faults: DataFrame


@dataclass(frozen=True)
class SnapshotReadResult:
    """The ``rows`` of complete snapshots, and ``refused`` listing rejected ones as (table_name, version, reason)."""

    rows: DataFrame
    refused: DataFrame


class LoggedTables:
    """Reader for tables stored as objects with keys of the form ``tables/TABLE/PATH``.

    Each data file is a single binary value, so it is decoded within one task.
    """

    def __init__(self, objects: DataFrame):
        self.logs = TableLogs(objects)
        self._objects = objects.select("object_key", "content")

    def read_snapshots(
        self,
        live_files: DataFrame,
        reducer: Reduction = lambda df: df,
        columns: Sequence[str] = PHOTO_COLUMNS,
    ) -> SnapshotReadResult:
        """Read each file listed in ``live_files`` (table_name, version, path) once, using ``read_files``.

        The leading output columns are table_name, version, path and row_no. A snapshot with a missing or corrupt file
        returns no rows.
        """
        result = self.read_files(
            live_files.groupBy(*FILE).agg(F.collect_set("version").alias("versions")),
            reducer,
            columns,
        )
        snapshot_cols = "table_name", F.explode("versions").alias("version")
        reasons = result.faults.select(
            *snapshot_cols, F.concat_ws(" ", "path", "problem").alias("reason")
        )
        rejected = stage(
            reasons.groupBy(*SNAPSHOT_KEY).agg(F.min("reason").alias("reason"))
        )
        rows = result.rows.select(
            *snapshot_cols, *result.rows.drop("table_name", "versions").columns
        )
        return SnapshotReadResult(
            join_lookup(rows, broadcast_if_small(rejected), SNAPSHOT_KEY, "left_anti"),
            rejected,
        )

    def read_files(
        self, files: DataFrame, reducer: Reduction, columns: Sequence[str]
    ) -> FileReadResult:
        """Read the photo ``columns`` from distinct ``files`` (table_name, path), apply ``reducer`` and stage the result.

        Each row also has the columns of ``files`` and its ``row_no`` in the file. Columns missing from a file are null.
        """
        keyed_files = stage(
            files.withColumn("object_key", F.concat_ws("/", F.lit("tables"), *FILE))
        )
        rows = self._rows_of(keyed_files, reducer, columns)
        is_corrupt = F.col("row_no").isNull()
        missing_files = keyed_files.join(
            self._objects, "object_key", "left_anti"
        ).select(*files.columns, F.lit(IS_MISSING))
        corrupt_files = rows.where(is_corrupt).select(
            *files.columns, F.lit(IS_BROKEN).alias("problem")
        )
        return FileReadResult(
            rows.where(~is_corrupt), corrupt_files.union(missing_files)
        )

    def _rows_of(
        self, files: DataFrame, reducer: Reduction, columns: Sequence[str]
    ) -> DataFrame:
        """Read the files that exist and apply ``reducer``. A corrupt file ends with a row whose ``row_no`` is null."""
        return stage(reducer(_read_parquet_objects(self._objects, files, columns)))


class FolderTable(LoggedTables):
    """Reader for a table in a folder, using Spark's Parquet scan for file splitting and column pruning.

    The scan either fails on a corrupt file or silently skips it, so each file's row count is checked against its
    footer. The few files with missing rows or no rows are then decoded as binary objects, which distinguishes corrupt
    files from valid but unusual ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(table_objects(spark, path))
        self._spark, self._path = spark, path.rstrip("/")

    def _rows_of(
        self, files: DataFrame, reducer: Reduction, columns: Sequence[str]
    ) -> DataFrame:
        unverified_files = stage(files.join(self._objects, "object_key", "left_semi"))
        parts = []
        if paths := _collect_column(unverified_files, "path"):
            uris = [quote(f"{self._path}/{path}") for path in paths]
            scan = scan_files(
                self._spark, uris, _photo_schema(columns), ignoreCorruptFiles=True
            )
            path_col = relative_path(self._spark, self._path).alias("path")
            row_no = F.col("_metadata.row_index")
            joined = scan.select(path_col, row_no.alias("row_no"), *columns).join(
                broadcast_if_small(files), "path"
            )
            rows = stage(
                reducer(
                    joined.select(*files.drop("object_key").columns, "row_no", *columns)
                )
            )
            verified_files = broadcast_if_small(
                rows.groupBy("path").count().intersect(scan.groupBy(path_col).count())
            )
            parts.append(join_lookup(rows, verified_files, ["path"], "left_semi"))
            unverified_files = unverified_files.join(
                verified_files, "path", "left_anti"
            )
        if (keys := _collect_column(unverified_files, "object_key")) or not parts:
            parts.append(
                stage(
                    reducer(
                        _read_parquet_objects(
                            self._objects.where(F.col("object_key").isin(keys)),
                            files,
                            columns,
                        )
                    )
                )
            )
        return parts[0] if len(parts) == 1 else DataFrame.union(*parts)


def open_tables(
    spark: SparkSession, data: str, table: str | None = None, folder: str | None = None
) -> LoggedTables:
    """Open the table in ``folder`` if given, else the ``table_objects`` input, optionally filtered to ``table``."""
    if folder is not None:
        return FolderTable(spark, folder)
    return LoggedTables(
        filter_by_table(read_table(spark, data, "table_objects", wide=True), table)
    )


def _collect_column(files: DataFrame, column: str) -> list[str]:
    return collect_bounded(
        files.select(column), MAX_SCANNED_FILES, "the list of data files"
    )[column].to_pylist()


def _photo_schema(columns: Sequence[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{name} {_PHOTO_TYPES[name]}" for name in columns)
    )


def _read_parquet_objects(
    objects: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    file_contents = join_few(objects, files, ["object_key"]).drop("object_key")
    schema = StructType(
        [
            *file_contents.drop("content").schema,
            *StructType.fromDDL("row_no bigint"),
            *_photo_schema(columns),
        ]
    )
    return file_contents.mapInArrow(
        partial(_decode_files, to_arrow_schema(schema), columns), schema
    )


def _decode_files(
    schema: pa.Schema, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        file_metadata: pa.RecordBatch, arrays: dict, num_rows: int
    ) -> pa.RecordBatch:
        arrays = arrays | dict(
            zip(
                file_metadata.column_names,
                file_metadata.take(np.zeros(num_rows, int)).columns,
            )
        )
        return pa.record_batch(
            [
                arrays.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema,
        )

    for batch in batches:
        for index, content in enumerate(batch["content"]):
            file_metadata, offset = batch.drop_columns("content").slice(index, 1), 0
            try:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                available_columns = [
                    name for name in columns if name in parquet_file.schema_arrow.names
                ]
                for rows in parquet_file.iter_batches(
                    _ROWS_PER_BATCH,
                    columns=available_columns or None,
                    use_threads=False,
                ):
                    arrays = {
                        name: rows[name].cast(schema.field(name).type)
                        for name in available_columns
                    }
                    yield build_batch(
                        file_metadata,
                        arrays | {"row_no": np.arange(offset, offset + len(rows))},
                        len(rows),
                    )
                    offset += len(rows)
            except (pa.ArrowException, OSError):
                yield build_batch(file_metadata, {}, 1)
