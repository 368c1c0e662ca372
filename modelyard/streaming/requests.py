"""Streaming jobs for prediction requests: reply counts, drift detection and outlier detection."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.language.sentiment import SentenceScorer
from modelyard.operators.joins import join_lookup
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.staging import stage
from modelyard.serving import drift
from modelyard.serving.replies import predict_sentiment_labels
from modelyard.sources.tables import BATCH_BYTES
from modelyard.streaming.microbatch import MicroBatchJob
from modelyard.streaming.ordered import OrderedJob, Slice
from modelyard.streaming.state import deduplicate_across_slices, reduce_by_key


class SentimentCountsJob(MicroBatchJob):
    """Maintains the number of replies per model and sentiment in the ``counts`` table.

    Duplicates are dropped however late they arrive, so the state holds every request ID ever seen.
    Use the RocksDB state store, as ``build_session`` does, to keep this state off the heap.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, scorer: SentenceScorer):
        super().__init__(spark, folder)
        self.counts = self.table("counts")
        self._scorer = scorer

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        replies_df = predict_sentiment_labels(stream_df, self._scorer).dropDuplicates(
            ["request_id"]
        )
        return replies_df.groupBy("model_name", "sentiment").agg(
            F.count("*").alias("replies")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging forces the batch to execute and commit its state, even when a replay skips the write.
        self.counts.write(stage(batch_df), batch_id)

    def shares(self) -> DataFrame:
        """Return the current counts, each with its share of the model's replies."""
        return self.counts.current(["model_name", "sentiment"]).withColumn(
            "share",
            F.col("replies") / F.sum("replies").over(Window.partitionBy("model_name")),
        )


class BatchMonitor(OrderedJob):
    """Batches each model's requests, runs ``detector`` on complete batches and appends its output to ``results``.

    The state holds one key per request ID, so duplicates are dropped however late they arrive. Per model, it holds
    only the request count and the most recent requests, which include the incomplete batch. A new request that
    arrives out of order is assigned the next position, so it is still evaluated.
    """

    order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detector: Callable[[DataFrame], DataFrame],
        start: datetime = drift.REFERENCE_END,
        batch_size: int = drift.REQUESTS_PER_BATCH,
        slice_bytes: int = BATCH_BYTES,
    ):
        super().__init__(spark, folder, slice_bytes)
        self.results = self.table("results")
        self._ids = self.state("ids", deduplicate_across_slices)
        self._models = self.state(
            "models",
            reduce_by_key(["model_name"], partial(_merge_request_state, batch_size)),
        )
        self._judge = detector
        self._start = start
        self._size = batch_size

    def process(self, data_slice: Slice) -> None:
        monitored_df = stage(
            drift.get_monitored_requests(
                repartition_if_small(data_slice.rows), self._start
            )
        )
        new_ids_df = self._ids.ask(monitored_df.select("request_id"), data_slice.number)
        numbered_df = stage(
            self._continue(
                drift.with_arrival_positions(
                    monitored_df.join(new_ids_df, "request_id")
                ),
                data_slice.number,
            )
        )
        self.results.write(
            self._judge(drift.assign_complete_batches(numbered_df, self._size)),
            data_slice.number,
        )

    def _continue(self, new_requests_df: DataFrame, slice_number: int) -> DataFrame:
        """Offset a slice's positions by each model's previous request count, and add its pending requests before them."""
        previous_count = F.col("seen")
        request_schema = new_requests_df.select("request_id", "instances").schema
        serialized_request = F.struct(
            "position", F.to_json(F.struct(*request_schema.names)).alias("json")
        )
        recent_by_model = new_requests_df.filter(
            F.col("position") >= F.col("requests") - self._size
        ).groupBy("model_name", "requests")
        updates_df = recent_by_model.agg(
            F.sort_array(F.collect_list(serialized_request)).json.alias("recent")
        )
        previous_state_df = self._models.ask(
            updates_df, slice_number
        ).withColumnRenamed("requests", "seen")

        pending_df = (
            previous_state_df.join(updates_df.drop("recent"), "model_name")
            .select("*", F.posexplode("recent").alias("place", "json"))
            .withColumns(
                {
                    "position": F.col("place") - F.size("recent"),
                    "request": F.from_json("json", request_schema),
                }
            )
            .filter(F.col("position") + previous_count % self._size >= 0)
            .select("model_name", "request.*", "position", "requests", "seen")
        )
        new_with_counts_df = join_lookup(
            new_requests_df, previous_state_df.drop("recent"), ["model_name"], "left"
        ).fillna({"seen": 0})
        combined_df = new_with_counts_df.select(*pending_df.columns).union(pending_df)
        return combined_df.withColumns(
            {name: F.col(name) + previous_count for name in ("position", "requests")}
        ).drop("seen")


def _merge_request_state(batch_size: int, state: dict, update: dict) -> dict:
    recent_requests = [*state["recent"], *update["recent"]]
    return {
        "requests": state["requests"] + update["requests"],
        "recent": recent_requests[-batch_size:],
    }
