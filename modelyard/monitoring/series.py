"""Aggregate scraped samples into series rows.

A sample has 16 bytes of timestamp and value but about 200 bytes of names and labels, so the jobs work on
*series rows*: one row per series and hour, (job, instance, metric, labels, hour, points), where
``points`` is a time-ordered array of (micros, value) and a null value is a stale marker. Labels are then
cleaned, shuffled and compared once per hour rather than once per sample, and however long or dense a
series is, a task only needs to hold an hour of it at a time.

Functions that take ``samples`` also accept stored ``SeriesTable`` rows, which skip pre-aggregation and relabelling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import floor_divide
from modelyard.monitoring.labels import DEFAULT_RULES, RelabelRule, label_text, relabel

SECOND = 1_000_000
HOUR = 3600 * SECOND
SOURCE_COLUMNS = ("job", "instance", "metric")
SERIES_SCHEMA = (
    "job string, instance string, metric string, labels map<string, string>, "
    "points array<struct<micros: bigint, value: double>>, hour bigint"
)

_PARTIAL_SERIES_SCHEMA = (
    "job string, instance string, metric string, label_names array<string>, label_values array<string>, "
    "hour bigint, points array<struct<micros: bigint, value: double>>"
)
_BUFFER_BYTES = 64 << 20
# Neither byte can occur in UTF-8, so they are safe delimiters for arbitrary names and values.
_FIELD_MARK, _ITEM_MARK = b"\xff", b"\xfe"


def to_series(
    samples: DataFrame,
    rules: Sequence[RelabelRule] = DEFAULT_RULES,
    lookback_seconds: int = 0,
) -> DataFrame:
    """Relabel samples (job, instance, metric, labels, ts, value) and aggregate them into series rows."""
    return merge_series(to_partial_series(samples, rules), lookback_seconds)


def has_series_schema(samples: DataFrame) -> bool:
    """Return whether the DataFrame holds series rows rather than raw samples."""
    return "points" in samples.columns


def to_partial_series(
    samples: DataFrame, rules: Sequence[RelabelRule] = DEFAULT_RULES
) -> DataFrame:
    """Pre-aggregate samples into partial series rows within each input partition, before any shuffle.

    ``collect_list`` would do the same, but it falls back to sort-based aggregation of the wide rows once a task has
    seen 128 groups. Dictionary-encoding one composite key in Arrow is somewhat cheaper, and deduplicates early.
    """
    if has_series_schema(samples):
        return samples
    field_delimiter = F.lit(_FIELD_MARK).cast("string")
    item_delimiter = F.lit(_ITEM_MARK).cast("string")
    label_names, label_values = (
        F.call_function("array_join", items, item_delimiter, F.lit(""))
        for items in (F.map_keys("labels"), F.map_values("labels"))
    )
    keyed_samples = samples.select(
        F.call_function(
            "concat_ws", field_delimiter, *SOURCE_COLUMNS, label_names, label_values
        )
        .cast("binary")
        .alias("key"),
        F.unix_micros("ts").alias("micros"),
        "value",
    )
    partial_series = keyed_samples.mapInArrow(
        _preaggregate_batches, _PARTIAL_SERIES_SCHEMA
    )
    labels = F.map_from_arrays("label_names", "label_values").alias("labels")
    return relabel(
        partial_series.select(*SOURCE_COLUMNS, labels, "hour", "points"), rules
    )


def merge_series(parts: DataFrame, lookback_seconds: int = 0) -> DataFrame:
    """Merge partial series rows, deduplicating points by timestamp and keeping the largest value.

    Each row also gets the points from the ``lookback_seconds`` before its hour, so that every step
    in the hour can be evaluated without reading another row.
    """
    if lookback_seconds:
        lookback_micros = lookback_seconds * SECOND
        last_hour = floor_divide(
            F.element_at("points", -1).micros + lookback_micros, HOUR
        )
        parts = parts.withColumn("hour", F.explode(F.sequence("hour", last_hour)))
        parts = parts.withColumn(
            "points",
            F.filter(
                "points",
                lambda point: point.micros >= F.col("hour") * HOUR - lookback_micros,
            ),
        )
    merged = parts.groupBy(
        *SOURCE_COLUMNS, F.sort_array(F.map_entries("labels")).alias("labels"), "hour"
    ).agg(F.sort_array(F.flatten(F.collect_list("points"))).alias("points"))
    deduplicated_points = F.filter(
        "points",
        lambda point, i: ~point.micros.eqNullSafe(F.get("points", i + 1).micros),
    )
    return merged.withColumns(
        {"labels": F.map_from_entries("labels"), "points": deduplicated_points}
    )


def to_samples(series: DataFrame) -> DataFrame:
    """Explode series rows built without lookback into samples: (job, instance, metric, labels, label_text, ts, value)."""
    points = with_label_text(series).select(
        *SOURCE_COLUMNS, "labels", "label_text", F.inline("points")
    )
    return points.select(
        *SOURCE_COLUMNS,
        "labels",
        "label_text",
        F.timestamp_micros("micros").alias("ts"),
        "value",
    )


def with_label_text(series: DataFrame) -> DataFrame:
    return series.withColumn("label_text", label_text())


def metric_is(*names: str) -> Column:
    return F.col("metric").isin(*names)


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate samples in chunks of ``_BUFFER_BYTES``. Keys dominate the size, so they are dictionary-encoded."""
    key_to_code, buffer, buffered_bytes = {}, [], 0
    for batch in batches:
        encoded_keys = batch["key"].dictionary_encode()
        codes = np.array(
            [
                key_to_code.setdefault(key, len(key_to_code))
                for key in encoded_keys.dictionary.to_pylist()
            ],
            np.int32,
        )
        # Copy the columns, since a view of any of them would keep the whole batch in memory.
        micros, values = (
            batch[name].to_numpy(zero_copy_only=False).copy()
            for name in ("micros", "value")
        )
        buffer.append((codes[encoded_keys.indices.to_numpy()], micros, values))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _preaggregate_buffer(list(key_to_code), buffer)
            key_to_code, buffer, buffered_bytes = {}, [], 0
    if key_to_code:
        yield _preaggregate_buffer(list(key_to_code), buffer)


def _preaggregate_buffer(
    keys: Sequence[bytes], buffer: Sequence[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    """Group buffered samples by key and hour, deduplicating locally so that duplicates don't inflate the shuffle."""
    codes, micros, values = map(np.concatenate, zip(*buffer))
    sort_order = np.lexsort((micros, codes))
    distinct_indices = _find_run_starts(codes[sort_order], micros[sort_order])
    codes = codes[sort_order[distinct_indices]]
    micros = micros[sort_order[distinct_indices]]
    values = np.fmax.reduceat(values[sort_order], distinct_indices)

    group_starts = _find_run_starts(codes, micros // HOUR)
    points = pa.StructArray.from_arrays(
        [pa.array(micros), pa.array(values, mask=np.isnan(values))], ["micros", "value"]
    )
    key_fields = pc.split_pattern(
        pa.array(keys, pa.binary()).take(codes[group_starts]), _FIELD_MARK
    )
    *source_fields, label_names, label_values = (
        pc.list_element(key_fields, index) for index in range(len(SOURCE_COLUMNS) + 2)
    )
    return pa.record_batch(
        {
            **{
                name: field.cast(pa.string())
                for name, field in zip(SOURCE_COLUMNS, source_fields)
            },
            "label_names": pc.split_pattern(label_names, _ITEM_MARK).cast(
                pa.list_(pa.string())
            ),
            "label_values": pc.split_pattern(label_values, _ITEM_MARK).cast(
                pa.list_(pa.string())
            ),
            "hour": micros[group_starts] // HOUR,
            "points": pa.ListArray.from_arrays(
                np.append(group_starts, len(micros)).astype(np.int32), points
            ),
        }
    )


def _find_run_starts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal (first, second) pairs."""
    return np.flatnonzero(
        np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])]
    )
