"""Read raw files as DataFrames, so that every job can also run directly on a directory or bucket."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.bitmaps import encode_bitmap
from modelyard.functions.strings import file_name, glob_to_regex, whole
from modelyard.operators.ordering import with_positions
from modelyard.sources.inventory import build_inventory
from modelyard.sources.storage import HadoopDirectory, list_input_files
from modelyard.sources.tables import create_empty_df

# The query plan lists every scanned file, so the file count must be capped.
MAX_SCANNED_FILES = 5_000_000
IMAGE_EXTENSIONS = ("bmp", "gif", "jpeg", "jpg", "png")
_MOUNTED_SCHEME = "file:"


def scan_files(
    spark: SparkSession, uris: Sequence[str], schema: StructType, **options: object
) -> DataFrame:
    """Read exactly the Parquet files at ``uris``, which must be encoded as in ``_metadata.file_path``."""
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.load(paths, "parquet", schema, **options)
        if paths
        else create_empty_df(spark, schema)
    )


def relative_path(
    spark: SparkSession, root: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return a scanned file's path relative to ``root``. Filters on it prune files before any are opened."""
    path = F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        r"\A(\w+):///",
        "$1:/",
    )
    return F.substr(
        path, F.lit(len(HadoopDirectory(spark, root).qualified_path().rstrip("/")) + 2)
    )


def read_objects(
    spark: SparkSession,
    root: str,
    *,
    pattern: str = "*",
    key_prefix: str = "",
    decode_pictures: bool = False,
) -> DataFrame:
    """Read the files under ``root`` whose name matches the glob ``pattern`` as (object_key, content).

    The key is ``key_prefix`` plus the path relative to ``root``. Selecting only keys does not read file contents.
    As usual in Spark, files and directories under the root that start with ``_`` or ``.`` are ignored.

    With ``decode_pictures``, files with an image extension are decoded by Spark's image data source, in any format
    the JVM supports, and their content is encoded with ``encode_bitmap``. If there are too many files for a scan
    to list, see ``sources.inventory``.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    key = F.col("object_key")
    path = relative_path(spark, root).alias("object_key")
    files = reader.load(root, "binaryFile").select(path, "content")
    empty_files = _list_empty_files(files, root).withColumn("content", F.lit(b""))
    if decode_pictures:
        is_image = F.lower(F.substring_index(key, ".", -1)).isin(*IMAGE_EXTENSIONS)
        images = reader.load(root, "image").select(path, encode_bitmap(F.col("image")))
        files = files.filter(~is_image).union(images.filter(is_image))
    matching_files = files.union(empty_files).filter(
        file_name(key).rlike(whole(glob_to_regex(pattern)))
    )
    return matching_files.withColumn("object_key", F.concat(F.lit(key_prefix), key))


def _list_empty_files(scan_df: DataFrame, root: str) -> DataFrame:
    """Return the keys of zero-byte files, which Spark's scans skip.

    A mounted directory is listed on the executors. On other file systems only Spark is guaranteed to have
    credentials, so the paths come from the scan's existing file index.
    """
    spark = scan_df.sparkSession
    if HadoopDirectory(spark, root).qualified_path().startswith(_MOUNTED_SCHEME):
        return (
            build_inventory(spark, root).filter(F.col("size") == 0).select("object_key")
        )
    listed_keys = list_input_files(scan_df).select(
        relative_path(spark, root, "uri").alias("object_key")
    )
    return listed_keys.join(scan_df, "object_key", "left_anti")


def read_lines(
    spark: SparkSession, path: str, *, encoding: str = "UTF-8", pattern: str = "*"
) -> DataFrame:
    """Read the text files at or under ``path`` as (path, line_no, line).

    Large files are read in parallel splits. The encoding must use ASCII-compatible line endings.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=pattern)
    is_utf8 = encoding.upper() == "UTF-8"
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        (
            F.make_valid_utf8("value")
            if is_utf8
            else F.decode(F.col("value").cast("binary"), encoding)
        ).alias("line"),
    )
    numbered_lines = with_positions(
        lines, ["path"], ["split_start", "read_order"], position="line_no"
    )
    return numbered_lines.select("path", "line_no", "line")


def read_strict_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header, failing if a column name or value type does not match ``schema``."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
    )
