"""File inventories: directory listings as (object_key, size) tables, built and consumed on the executors.

Spark's built-in file scans keep every file name on the driver. An inventory, like an object store's bucket
inventory report, has no such limit. Executors access the files through ``pyarrow.fs``, which must support the
directory's URI scheme and be able to resolve its own credentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.staging import stage_with_total
from modelyard.sources.storage import HadoopDirectory
from modelyard.sources.tables import create_literal_df

INVENTORY_SCHEMA = "object_key string, size bigint"
# Target bytes fetched per task, and the estimated cost of opening a file expressed in bytes read.
_TASK_BYTES, _OPENING_BYTES = 128 << 20, 64 << 10
_MAX_CONCURRENT_FETCHES = 16


def build_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` breadth-first on the executors, skipping names that start with ``_`` or ``.``."""
    list_dirs = partial(_list_entries, HadoopDirectory(spark, root).qualified_path())
    pending_dirs = create_literal_df(spark, [("",)], "object_key string")
    files_by_level = []
    is_dir = F.col("size").isNull()
    while True:
        listing = pending_dirs.mapInArrow(list_dirs, INVENTORY_SCHEMA)
        entries, num_subdirs = stage_with_total(listing, F.count_if(is_dir))
        files_by_level.append(entries.filter(~is_dir))
        if not num_subdirs:
            return reduce(DataFrame.union, files_by_level)
        pending_dirs = entries.filter(is_dir).repartition(
            min(num_subdirs, spark.sparkContext.defaultParallelism)
        )


def fetch_objects(inventory: DataFrame, root: str) -> DataFrame:
    """Fetch the files in ``inventory`` from ``root`` as (object_key, content). Missing files have null content.

    Filters on the key are applied before fetching, and selecting only keys skips the fetch entirely.
    """
    root_uri = HadoopDirectory(inventory.sparkSession, root).qualified_path()

    def fetch_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fetch = partial(_read_file_bytes, *_resolve_filesystem(root_uri))
        with ThreadPoolExecutor(_MAX_CONCURRENT_FETCHES) as pool:
            for keys in batches:
                for start in range(0, len(keys), _MAX_CONCURRENT_FETCHES):
                    yield pa.array(
                        pool.map(
                            fetch,
                            keys.slice(start, _MAX_CONCURRENT_FETCHES).to_pylist(),
                        ),
                        pa.binary(),
                    )

    total_cost_bytes = (
        inventory.agg(F.sum(F.col("size") + _OPENING_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        total_cost_bytes // _TASK_BYTES,
        inventory.sparkSession.sparkContext.defaultParallelism,
    )
    keys_df = inventory.select("object_key").repartition(num_partitions, "object_key")
    return keys_df.withColumn(
        "content", F.arrow_udf(fetch_contents, "binary")("object_key")
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
    return filesystem, root.rstrip("/")


def _list_entries(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each directory. Subdirectories have a null size and a key with a trailing slash."""
    filesystem, root = _resolve_filesystem(root_uri)
    for dir_key in (
        key for batch in batches for key in batch["object_key"].to_pylist()
    ):
        entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{dir_key}"))
        visible_entries = [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
        keys = [
            dir_key + entry.base_name + ("" if entry.is_file else "/")
            for entry in visible_entries
        ]
        sizes = pa.array([entry.size for entry in visible_entries], pa.int64())
        yield pa.record_batch(
            {"object_key": pa.array(keys, pa.string()), "size": sizes}
        )


def _read_file_bytes(files: fs.FileSystem, root: str, key: str) -> bytes | None:
    try:
        with files.open_input_file(f"{root}/{key}") as file:
            return file.read()
    except FileNotFoundError:
        return None
