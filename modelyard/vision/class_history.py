"""Compute the class distribution of each version of log-based photo tables.

Reading every snapshot would cost O(versions * files), so each data file is counted only once. Its counts are added at
the version that adds the file and subtracted at the version that removes it. Running sums then give snapshot totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.ordering import running_sum, with_running_aggregates
from modelyard.plans.staging import stage
from modelyard.versioning.snapshots import (
    FILE,
    IS_MISSING,
    SNAPSHOT_KEY,
    FileReadResult,
    LoggedTables,
)
from modelyard.vision.annotations import CLASS_NAMES, class_name, with_targets

# Pseudo-labels for the additional counters, numbered after the class labels. _LABELS is the total number of labels.
_PHOTO, _BAD_ANNOTATION, _MISSING_FILE, _BROKEN_FILE, _LABELS = range(
    len(CLASS_NAMES), len(CLASS_NAMES) + 5
)


@dataclass(frozen=True)
class ClassHistory:
    """Class ``counts`` for complete snapshots, rejected snapshots with a reason (``refused``), and ``faulty_files``."""

    counts: DataFrame
    refused: DataFrame
    faulty_files: DataFrame


def compute_class_history(
    tables: LoggedTables, version: int | None = None
) -> ClassHistory:
    """Count objects per class in every readable table version, or only in ``version``, without decoding images."""
    readable_versions = tables.logs.history().filter("readable").select(*SNAPSHOT_KEY)
    if version is None:
        target_versions = stage(readable_versions)
        changes = stage(
            tables.logs.file_changes().join(
                target_versions, list(SNAPSHOT_KEY), "left_semi"
            )
        )
    else:
        target_versions = readable_versions.filter(F.col("version") == version)
        changes = stage(
            tables.logs.snapshot(version).withColumn("files_gained", F.lit(1))
        )

    read_result = tables.read_files(
        changes.select(*FILE).distinct(), _with_labels, ["annotations"]
    )
    delta = (F.col("files_gained") * F.col("count")).alias("gain")
    file_deltas = changes.join(_count_labels_per_file(read_result), list(FILE)).select(
        *SNAPSHOT_KEY, "label", delta
    )
    zero_deltas = target_versions.select(
        *SNAPSHOT_KEY, F.explode(F.sequence(F.lit(0), F.lit(_LABELS - 1))), F.lit(0)
    )
    version_deltas = stage(
        file_deltas.union(zero_deltas)
        .groupBy(*SNAPSHOT_KEY, "label")
        .agg(F.sum("gain").alias("gain"))
    )
    totals = with_running_aggregates(
        version_deltas,
        ["table_name", "label"],
        "version",
        objects=running_sum(F.col("gain")),
    )

    num_missing = _snapshot_label_count(_MISSING_FILE)
    num_corrupt = _snapshot_label_count(_BROKEN_FILE)
    message = F.format_string(
        "of its live files, %d are missing and %d aren't complete Parquet",
        num_missing,
        num_corrupt,
    )
    photo_count_cols = _snapshot_label_count(_PHOTO).alias(
        "photos"
    ), _snapshot_label_count(_BAD_ANNOTATION).alias("bad_annotations")
    rejection_reason = F.when(num_missing + num_corrupt > 0, message).alias("reason")
    validated = stage(
        totals.select(
            *SNAPSHOT_KEY,
            class_name(),
            "label",
            "objects",
            *photo_count_cols,
            rejection_reason,
        )
    )
    counts = validated.filter(
        F.col("reason").isNull() & F.col("class_name").isNotNull()
    ).drop("reason")
    rejected = validated.filter(
        F.col("reason").isNotNull() & (F.col("label") == _PHOTO)
    ).select(*SNAPSHOT_KEY, "reason")
    return ClassHistory(counts, rejected, read_result.faults)


def _with_labels(photos: DataFrame) -> DataFrame:
    """Replace ``annotations`` with ``labels``, the class labels and pseudo-labels to count for each row."""
    labels = F.array_append(
        F.coalesce("targets.label", F.lit([_BAD_ANNOTATION])), _PHOTO
    )
    parsed = with_targets(photos, F.col("annotations"))
    return parsed.withColumn("labels", labels).drop("annotations", "targets", "problem")


def _count_labels_per_file(read_result: FileReadResult) -> DataFrame:
    labels = read_result.rows.select(*FILE, F.explode("labels").alias("label"))
    error_label = F.when(F.col("problem") == IS_MISSING, _MISSING_FILE).otherwise(
        _BROKEN_FILE
    )
    return (
        labels.union(read_result.faults.select(*FILE, error_label))
        .groupBy(*FILE, "label")
        .count()
    )


def _snapshot_label_count(label: int) -> Column:
    return F.max(F.when(F.col("label") == label, F.col("objects"))).over(
        Window.partitionBy(*SNAPSHOT_KEY)
    )
