"""Model service responses to logged requests. A malformed request gets a flagged response and never fails the job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax, let, index_to_name, softmax
from modelyard.language.phrases import SENTIMENTS
from modelyard.language.sentiment import (
    SENTENCES_PER_CHUNK,
    SentenceScorer,
    split_sentences,
    sentiment_score,
)
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import first_row_per_group, join_as_of
from modelyard.operators.scoring import Model, predict_logits
from modelyard.plans.sizing import broadcast_if_small
from modelyard.serving.payloads import parse_request_bodies
from modelyard.vision.digits import normalise
from modelyard.vision.inference import ImageModel, apply_image_model
from modelyard.vision.pets import UNKNOWN_PREDICTION, PET_CLASS_NAMES, p_dog


def predict_digit_responses(requests: DataFrame, model: Model) -> DataFrame:
    """Return the predicted digit and its probability. Pixels are taken modulo 256 and normalised before inference."""
    logits = predict_logits(
        lambda pixels: model(normalise(np.mod(pixels, 256))), F.col("content")
    )
    scored = parse_request_bodies(requests, "digits").select(
        "request_id", logits.alias("logits")
    )
    response_cols = argmax(F.col("logits")).alias("prediction"), F.array_max(
        softmax(F.col("logits"))
    ).alias("confidence")
    return scored.select("request_id", *response_cols).dropDuplicates(["request_id"])


def predict_pet_responses(requests: DataFrame, classifier: ImageModel) -> DataFrame:
    """Classify every image in each request as 'dog' or 'cat'."""
    images = parse_request_bodies(requests, "pets").select(
        "request_id", F.posexplode_outer("content").alias("instance_no", "picture")
    )
    scored = images.withColumn(
        "logits", apply_image_model(classifier, F.col("picture"), "array<double>")
    )
    label = F.coalesce(
        index_to_name(argmax(F.col("logits")), PET_CLASS_NAMES),
        F.lit(UNKNOWN_PREDICTION),
    )
    responses = scored.select(
        "request_id",
        "instance_no",
        label.alias("reply"),
        p_dog(F.col("logits")).alias("p_dog"),
    )
    return responses.fillna({"instance_no": 0}).dropDuplicates(
        ["request_id", "instance_no"]
    )


def _last_chunk_sentences(text: Column) -> Column:
    """Return the sentences in a text's last chunk, the only ones a response covers, or null if there are none."""

    def slice_last_chunk(sentences: Column) -> Column:
        chunk_size = (F.size(sentences) - 1) % SENTENCES_PER_CHUNK + 1
        return F.when(
            F.size(sentences) > 0, F.slice(sentences, -chunk_size, chunk_size)
        )

    return let(split_sentences(text), slice_last_chunk)


def predict_sentiment_responses(
    requests: DataFrame, scorer: SentenceScorer
) -> DataFrame:
    """Return the predicted class of each sentence in the last chunk, plus that chunk's first sentence and its score."""
    chunks = parse_request_bodies(requests, "sentiment").select(
        "request_id", _last_chunk_sentences(F.col("content")).alias("chunk")
    )
    sentences = chunks.dropDuplicates(["request_id"]).select(
        "request_id", F.posexplode_outer("chunk").alias("place", "sentence")
    )
    logits = F.col("logits")
    sentence_result = F.struct(
        "place",
        "sentence",
        argmax(logits).alias("prediction"),
        sentiment_score(softmax(logits)).alias("score"),
    )
    sorted_results = F.sort_array(
        F.collect_list(F.when(F.col("sentence").isNotNull(), sentence_result))
    )
    aggregated = (
        scorer.with_logits(sentences)
        .groupBy("request_id")
        .agg(sorted_results.alias("verdicts"))
    )
    success = F.size("verdicts") > 0
    first_result = F.get("verdicts", 0)
    return aggregated.select(
        "request_id",
        success.alias("success"),
        F.coalesce(first_result.sentence, F.lit(UNKNOWN_PREDICTION)).alias("sentence"),
        F.when(success, F.col("verdicts.prediction")).alias("predictions"),
        first_result.score.alias("sentiment_score"),
    )


def predict_sentiment_labels(requests: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Return the first predicted label of each successful response, including duplicates. Supports streaming input."""
    first_sentence = F.explode(
        F.slice(_last_chunk_sentences(F.col("content")), 1, 1)
    ).alias("sentence")
    scored = scorer.with_logits(
        parse_request_bodies(requests, "sentiment").select(
            "request_id", "model_name", first_sentence
        )
    )
    return scored.select(
        "request_id",
        "model_name",
        index_to_name(argmax(F.col("logits")), SENTIMENTS).alias("sentiment"),
    )


def resolve_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve each request to the first version with the requested name, or to the latest if it specifies no name.

    Only versions registered by the time of the request are considered. Version numbers must increase with
    ``registered_at``. ``versions`` is read more than once.
    """
    distinct_requests = requests.select(
        "request_id", "model_name", "version_name", "received_at"
    ).distinct()
    candidates = versions.select(
        "model_name",
        "version_name",
        "registered_at",
        F.struct("version", "uuid").alias("choice"),
    )
    is_unnamed = F.col("version_name").isNull()
    latest_matches = join_as_of(
        distinct_requests.filter(is_unnamed),
        candidates,
        ["model_name"],
        probe_time="received_at",
        event_time="registered_at",
        value="choice",
    )

    first_version_by_name = first_row_per_group(
        candidates.filter(~is_unnamed), ["model_name", "version_name"], ["choice"]
    )
    creation_times = candidates.groupBy("model_name").agg(
        F.min("registered_at").alias("created_at")
    )
    named_matches = join_lookup(
        distinct_requests.filter(~is_unnamed),
        broadcast_if_small(creation_times),
        ["model_name"],
        "left",
    )
    named_matches = join_lookup(
        named_matches,
        broadcast_if_small(first_version_by_name),
        ["model_name", "version_name"],
        "left",
    )

    def build_result(df: DataFrame, has_model: Column, resolved: Column) -> DataFrame:
        status = (
            F.when(resolved.isNotNull(), "ok")
            .when(has_model, "no_version")
            .otherwise("no_model")
        )
        return df.select(
            "request_id",
            status.alias("status"),
            resolved.version.alias("version"),
            resolved.uuid.alias("uuid"),
        )

    received_at = F.col("received_at")
    return build_result(latest_matches, F.lit(False), F.col("choice")).unionByName(
        build_result(
            named_matches,
            F.col("created_at") <= received_at,
            F.when(F.col("registered_at") <= received_at, F.col("choice")),
        )
    )
