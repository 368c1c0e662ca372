"""Keyed state that ordered jobs carry between slices, backed by Spark's state store.

A state function receives all rows for a key in one task, and a query can have only one such function, so a job's
rows don't pass through it. Instead, the job uses batch operators to reduce each slice to one small update per key.
A companion query merges these updates into the state and returns each key's previous state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from modelyard.sources.batched import BatchTable
from modelyard.streaming.microbatch import start_query

EVENT_TIME = "event_time"
_SLICE_COLUMN = "slice"
_POLL_INTERVAL = "200 milliseconds"

StateOperator = Callable[[DataFrame], DataFrame]


class StatefulQuery:
    """A streaming query with one stateful ``operator``. It starts on the first ``ask`` call and runs until stopped.

    The operator must be idempotent, ignoring rows it has already seen. A slice replayed after a failure can then be
    resubmitted: the state changes only once, and the combined output of all attempts equals that of a single one.
    """

    def __init__(self, spark: SparkSession, folder: str, operator: StateOperator):
        self._spark = spark
        self._folder = folder
        self._operator = operator
        self._query: StreamingQuery | None = None
        self._answers: BatchTable | None = None

    def ask(self, rows: DataFrame, slice_number: int) -> DataFrame:
        """Run a slice's rows through the operator and return its output."""
        self._answers = BatchTable(
            self._spark, f"{self._folder}/answers/{slice_number}"
        )
        input_df = rows.withColumn(_SLICE_COLUMN, F.lit(slice_number))
        input_df.write.mode("append").parquet(f"{self._folder}/questions")
        if self._query is None:
            stream_df = self._spark.readStream.schema(input_df.schema).parquet(
                f"{self._folder}/questions"
            )
            writer = (
                self._operator(stream_df)
                .drop(_SLICE_COLUMN)
                .writeStream.foreachBatch(self._record)
            )
            self._query = start_query(
                writer, f"{self._folder}/progress", _POLL_INTERVAL
            )
        self._query.processAllAvailable()
        return self._answers.read()

    def stop(self) -> None:
        query, self._query = self._query, None
        if query is not None:
            query.stop()

    def _record(self, output_df: DataFrame, batch_id: int) -> None:
        if self._answers.holds(batch_id):
            # A replayed batch commits its state only if it executes, so write it to the no-op sink.
            output_df.write.format("noop").mode("append").save()
        else:
            self._answers.write(output_df, batch_id)


def deduplicate_across_slices(rows: DataFrame) -> DataFrame:
    """Return the distinct rows not seen in any earlier slice. For use as a state operator."""
    return rows.drop(_SLICE_COLUMN).dropDuplicates()


def reduce_by_key(
    keys: Sequence[str],
    merge_fn: Callable[[dict, dict], dict],
    watermark_delay: timedelta | None = None,
) -> StateOperator:
    """Build an operator that stores one row per key, takes one update per key and slice, and emits the previous row.

    A key's first update is stored as is, and later ones are stored as ``merge_fn(state, update)``. Both dicts hold
    the non-key columns, which must be non-null numbers, strings or lists of these. With a ``watermark_delay``,
    updates must also have an ``EVENT_TIME`` column, and ``update["watermark"]`` is the query's watermark in
    microseconds, which trails the earlier updates by that delay.
    """

    def operator(updates_df: DataFrame) -> DataFrame:
        output_schema = updates_df.select(
            *keys, *updates_df.drop(*keys, EVENT_TIME).columns
        ).schema
        state_schema = output_schema[len(keys) :]

        def update_state(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            pdf, *_ = pdf_iter
            update = {
                name: _to_python_types(pdf[name].iloc[0]) for name in state_schema.names
            }
            if not state.exists:
                state.update(tuple(update.values()))
            elif (previous_state := dict(zip(state_schema.names, state.get)))[
                _SLICE_COLUMN
            ] < update[_SLICE_COLUMN]:
                watermark_field = (
                    {}
                    if watermark_delay is None
                    else {"watermark": state.getCurrentWatermarkMs() * 1000}
                )
                merged_state = merge_fn(previous_state, update | watermark_field) | {
                    _SLICE_COLUMN: update[_SLICE_COLUMN]
                }
                state.update(tuple(merged_state[name] for name in state_schema.names))
                yield pd.DataFrame(
                    [(*key, *previous_state.values())], columns=output_schema.names
                )

        watermarked_df = (
            updates_df
            if watermark_delay is None
            else updates_df.withWatermark(
                EVENT_TIME, f"{watermark_delay.total_seconds()} seconds"
            )
        )
        return watermarked_df.groupBy(*keys).applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    return operator


def _to_python_types(value: object) -> object:
    """Convert NumPy values to built-in Python types, which the state store requires."""
    return value.tolist() if hasattr(value, "tolist") else value
