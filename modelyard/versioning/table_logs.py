"""Reconstruct table snapshots from transaction logs of added and removed files.

A log has one JSON Lines file per version. Replay order matters only within a single data file's
history, so all tables and paths are replayed in parallel. Table sizes per version are then running
sums of each action's deltas.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import let
from modelyard.functions.json_values import at, integer_at, parse_object, string_at
from modelyard.functions.strings import key_matches, path_segment, stem, decode_utf8
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    first_row_per_group,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from modelyard.plans.sizing import collect_bounded
from modelyard.plans.staging import stage
from modelyard.sources.files import MAX_SCANNED_FILES, read_objects

LOG_FOLDER = "_delta_log"


class UnreadableVersionError(LookupError):
    """The requested version doesn't exist, or the log is corrupt at or before that version."""


class TableLogs:
    """Transaction logs, parsed once from objects with keys of the form ``tables/TABLE/_delta_log/VERSION.json``."""

    def __init__(self, objects: DataFrame):
        logs = _select_log_files(objects).select(
            path_segment(F.col("object_key"), 2).alias("table_name"),
            "version",
            "content",
        )
        self._actions = stage(_parse_actions(logs.filter(F.col("version").isNotNull())))

    def history(self) -> DataFrame:
        """Return one row per log file, with the version's size if it is ``readable`` and a ``reason`` otherwise."""
        versions = with_running_aggregates(
            stage(self._changes_per_version()),
            ["table_name"],
            "version",
            logs=running_count(),
            first_fault=running_min(
                F.when(F.col("fault").isNotNull(), F.struct("version", "fault"))
            ),
            live_files=running_sum(F.col("files_gained")),
            live_bytes=running_sum(F.col("bytes_gained")),
        )
        reason = F.coalesce(
            F.when(
                F.col("logs") <= F.col("version"),
                "the log of an earlier version is missing",
            ),
            F.concat(
                F.lit("version "),
                F.col("first_fault.version").cast("string"),
                F.lit(": "),
                "first_fault.fault",
            ),
        )
        size_cols = [
            F.when(reason.isNull(), F.col(name)).alias(name)
            for name in ("live_files", "live_bytes")
        ]
        return versions.select(
            "table_name",
            "version",
            reason.isNull().alias("readable"),
            *size_cols,
            reason.alias("reason"),
        )

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return each table's live files at ``version``, defaulting to its latest readable version.

        An explicit ``version`` must be readable in every table.
        """
        if version is None:
            return self._live_files(F.array)
        _require_readable(self.history(), version)
        return self._live_files(lambda latest: F.array(F.lit(version).cast("bigint")))

    def first_snapshots(self) -> DataFrame:
        """Return the live files at version 0 for each table where that version is readable."""
        return self._live_files(lambda latest: F.array(F.lit(0).cast("bigint")))

    def first_and_last_snapshots(self) -> DataFrame:
        """Return the live files at version 0 and at the latest readable version of each readable table."""
        return self._live_files(
            lambda latest: F.array_distinct(F.array(F.lit(0), latest))
        )

    def file_changes(self) -> DataFrame:
        """Return actions that change whether a path is live, as (table_name, version, path, files_gained of 1 or -1)."""
        return (
            self._changes()
            .filter(F.col("files_gained") != 0)
            .drop("bytes_gained", "fault")
        )

    def _last_readable(self) -> DataFrame:
        """Return the version before each table's first invalid or missing log, or -1 if none is readable."""
        version = F.col("version")
        # To detect gaps, each log also emits the next version and version 0 as candidates that need a valid log.
        candidate_versions = F.array(version, F.try_add(version, F.lit(1)), F.lit(0))
        candidates = self._changes_per_version().select(
            "table_name",
            "fault",
            F.posexplode(candidate_versions).alias("role", "number"),
        )
        has_valid_log = F.bool_or((F.col("role") == 0) & F.col("fault").isNull())
        invalid_versions = (
            candidates.groupBy("table_name", "number")
            .agg(has_valid_log.alias("sound"))
            .filter(~F.col("sound"))
        )
        return invalid_versions.groupBy("table_name").agg(
            (F.min("number") - 1).alias("last")
        )

    def _live_files(self, select_versions: Callable[[Column], Column]) -> DataFrame:
        """Return the live files at the versions ``select_versions`` derives from each table's latest readable one."""
        readable_tables = self._last_readable().filter(F.col("last") >= 0)
        target_versions = readable_tables.select(
            "table_name", F.explode(select_versions(F.col("last"))).alias("wanted")
        )
        actions = join_lookup(
            self._actions.filter(F.col("path").isNotNull()),
            target_versions,
            ["table_name"],
        )
        replayed = actions.filter(F.col("version") <= F.col("wanted"))
        latest_actions = first_row_per_group(
            replayed,
            ["table_name", "path", "wanted"],
            [-F.col("version"), -F.col("action_no")],
        )
        return latest_actions.filter("adds").select(
            "table_name",
            "path",
            F.col("wanted").alias("version"),
            "size",
            F.col("version").alias("added_in"),
        )

    def _changes(self) -> DataFrame:
        state = F.struct("version", "action_no", "adds", "size")
        replayed = with_running_aggregates(
            self._actions.filter(F.col("path").isNotNull()),
            ["table_name", "path"],
            "version",
            ["action_no"],
            before=running_max(state, inclusive=False),
        )
        was_live = F.coalesce("before.adds", F.lit(False))
        return replayed.select(
            "table_name",
            "version",
            "path",
            (F.col("adds").cast("int") - was_live.cast("int")).alias("files_gained"),
            (F.coalesce("size", F.lit(0)) - F.coalesce("before.size", F.lit(0))).alias(
                "bytes_gained"
            ),
            F.when(
                ~F.col("adds") & ~was_live,
                F.format_string("removes %s, which isn't live", "path"),
            ).alias("fault"),
        )

    def _changes_per_version(self) -> DataFrame:
        actions_without_path = self._actions.filter(F.col("path").isNull()).select(
            "table_name", "version", "fault"
        )
        return (
            self._changes()
            .unionByName(actions_without_path, allowMissingColumns=True)
            .groupBy("table_name", "version")
            .agg(
                *[F.sum(name).alias(name) for name in ("files_gained", "bytes_gained")],
                F.min("fault").alias("fault"),
            )
        )


def filter_by_table(objects: DataFrame, table: str | None) -> DataFrame:
    """Return the objects that belong to ``table``, or all objects if it is None."""
    return (
        objects
        if table is None
        else objects.filter(F.col("object_key").startswith(f"tables/{table}/"))
    )


def find_version_overflow_logs(objects: DataFrame) -> DataFrame:
    """Return the log files that are skipped because their version overflows a 64-bit integer."""
    overflow_logs = _select_log_files(objects).filter(F.col("version").isNull())
    return overflow_logs.select(
        "object_key", F.lit("the version is too large").alias("reason")
    )


def table_objects(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the log and data files at ``table_path`` as objects, using the folder name as the table name."""
    root = table_path.rstrip("/")
    prefix = f"tables/{root.rpartition('/')[2]}/"
    logs = read_objects(
        spark, f"{root}/{LOG_FOLDER}", key_prefix=f"{prefix}{LOG_FOLDER}/"
    )
    return logs.unionByName(read_objects(spark, root, key_prefix=prefix))


def read_snapshot(
    spark: SparkSession, table_path: str, version: int | None = None
) -> DataFrame:
    """Read the log-based Parquet table at ``table_path`` as of ``version``, defaulting to the latest readable one."""
    root = table_path.rstrip("/")
    logs = TableLogs(
        read_objects(
            spark, f"{root}/{LOG_FOLDER}", key_prefix=f"tables/table/{LOG_FOLDER}/"
        )
    )
    paths = collect_bounded(
        logs.snapshot(version).select("path"), MAX_SCANNED_FILES, "the snapshot"
    )["path"].to_pylist()
    if not paths:
        raise UnreadableVersionError(f"the snapshot of {root} holds no files")
    return spark.read.parquet(
        *[
            unquote(path) if "://" in path else f"{root}/{unquote(path)}"
            for path in paths
        ]
    )


def _select_log_files(objects: DataFrame) -> DataFrame:
    files = objects.filter(
        key_matches("tables/", rf"[^/]+/{LOG_FOLDER}/[0-9]{{20}}\.json")
    )
    return files.withColumn("version", stem(F.col("object_key")).try_cast("bigint"))


def _action_struct(is_add: Column, path: Column, size: Column, error: Column) -> Column:
    return F.struct(is_add, path, size, error).cast(
        "struct<adds: boolean, path: string, size: bigint, fault: string>"
    )


def _parse_log_line(line: Column) -> Column:
    def parse_action(action_type: str, size: Column) -> Column:
        path = string_at(line, f"$.{action_type}.path")
        error = F.when(path.isNull(), f"'{action_type}' lacks a path")
        return F.when(
            at(line, f"$.{action_type}").isNotNull(),
            _action_struct(F.lit(action_type == "add"), path, size, error),
        )

    null = F.lit(None)
    malformed = F.when(
        line.isNull(),
        _action_struct(null, null, null, F.lit("a line isn't a JSON object")),
    )
    return F.array_compact(
        F.array(
            malformed,
            parse_action("add", integer_at(line, "$.add.size")),
            parse_action("remove", null),
        )
    )


def _parse_actions(logs: DataFrame) -> DataFrame:
    """Return one row per add, remove or malformed line, in log order. A log with none yields one null action."""
    lines = F.array_remove(
        F.split(F.coalesce(decode_utf8(F.col("content")), F.lit("not text")), "\n"), ""
    )
    actions = F.flatten(
        F.transform(lines, lambda line: let(parse_object(line), _parse_log_line))
    )
    exploded = logs.select(
        "table_name",
        "version",
        F.posexplode_outer(actions).alias("action_no", "action"),
    )
    return exploded.select("table_name", "version", "action_no", "action.*")


def _require_readable(history: DataFrame, version: int) -> None:
    is_requested = F.col("version") == version
    reason = F.when(
        F.bool_or(is_requested), F.max(F.when(is_requested, F.col("reason")))
    ).otherwise("its log is missing")
    errors = (
        history.groupBy("table_name")
        .agg(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    first_error = errors.orderBy("table_name").first()
    if first_error is not None:
        raise UnreadableVersionError(
            f"can't read version {version} of {first_error.table_name}: {first_error.reason}"
        )
