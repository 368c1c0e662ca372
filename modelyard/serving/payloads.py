"""Request body parsing. Each task has a parser that returns the body's content, or null on a schema mismatch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import let, evaluate_once, total
from modelyard.functions.json_values import (
    at,
    list_at,
    parse_object,
    from_json_strict,
    string_at,
)
from modelyard.functions.strings import whole
from modelyard.vision.digits import IMAGE_SIZE

NUM_FLOWER_FEATURES = 4
# Matches an integer of more than eight digits in a JSON array, capturing the last eight.
_LONG_INTEGER_PATTERN = r"(?<=[\[,\s]-?)[0-9]+([0-9]{8})(?=[,\]\s])"


def _parse_numeric_rows(
    value: Column, width: int, predicate: Callable[[Column], Column]
) -> Column:
    """Parse a JSON array of rows of ``width`` numbers as doubles; null if it is malformed or fails ``predicate``."""

    def validate_rows(rows: Column) -> Column:
        # array_contains returns null, rather than false, for an array that contains a null.
        is_complete = F.forall(
            rows,
            lambda row: (F.size(row) == width) & ~F.array_contains(row, float("nan")),
        )
        return F.when(is_complete & predicate(rows), rows)

    return let(from_json_strict(value, "array<array<double>>"), validate_rows)


def parse_flower_instances(body: Column) -> Column:
    """Parse the instances as rows of four measurements."""
    return _parse_numeric_rows(
        at(body, "$.instances"), NUM_FLOWER_FEATURES, lambda rows: F.size(rows) > 0
    )


def parse_digit_pixels(body: Column) -> Column:
    """Parse a 28 x 28 image into 784 integer values in row-major order. Very large values are preserved modulo 256."""

    def is_valid_image(rows: Column) -> Column:
        return (F.size(rows) == IMAGE_SIZE) & F.forall(
            F.array_distinct(F.flatten(rows)), lambda value: value % 1 == 0
        )

    # 256 divides 10 ** 8, so the last eight digits determine the remainder, and a double represents them exactly.
    truncated_json = F.regexp_replace(
        at(body, "$.data.ndarray"), _LONG_INTEGER_PATTERN, "1$1"
    )
    return F.flatten(_parse_numeric_rows(truncated_json, IMAGE_SIZE, is_valid_image))


def parse_pet_images(body: Column) -> Column:
    """Decode each instance's base64 ``data`` field to bytes."""

    def decode_base64(encoded_images: Column) -> Column:
        is_base64 = F.forall(
            encoded_images,
            lambda text: (F.octet_length(text) % 4 == 0)
            & text.rlike(whole("[A-Za-z0-9+/]*+={0,2}")),
        )
        return F.when(
            (F.size(encoded_images) > 0) & is_base64,
            F.transform(encoded_images, lambda text: F.unbase64(text)),
        )

    return let(
        F.transform(
            list_at(body, "$.instances"), lambda instance: string_at(instance, "$.data")
        ),
        decode_base64,
    )


def parse_sentiment_text(body: Column) -> Column:
    """Extract the first array element, which is the only one that the service reads."""
    return string_at(body, "$.data.ndarray[0]")


PARSERS_BY_TASK = {
    "flowers": parse_flower_instances,
    "pets": parse_pet_images,
    "digits": parse_digit_pixels,
    "sentiment": parse_sentiment_text,
}


def parse_request_bodies(requests: DataFrame, task: str) -> DataFrame:
    """Return a task's requests, including duplicates, with ``body`` parsed into ``content`` (null if malformed)."""
    content = evaluate_once(
        let(parse_object(F.col("body")), PARSERS_BY_TASK[task])
    ).alias("content")
    return requests.filter(F.col("task") == task).select(
        "request_id", "model_name", "received_at", content
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its validation ``status`` and, if 'ok', its instance count and size."""
    metrics_by_task = {
        "flowers": lambda rows: (F.size(rows), F.size(rows) * NUM_FLOWER_FEATURES),
        "pets": lambda images: (
            F.size(images),
            total(F.transform(images, lambda image: F.length(image))),
        ),
        "digits": lambda pixels: (F.lit(1), F.size(pixels)),
        "sentiment": lambda text: (F.lit(1), F.length(text)),
    }

    def build_result(status: str, num_instances: Column, size: Column) -> Column:
        return F.struct(F.lit(status), num_instances, size).cast(
            "struct<status: string, instances: int, size: bigint>"
        )

    def validate_for_task(task: str, body: Column) -> Column:
        result = let(
            PARSERS_BY_TASK[task](body),
            lambda content: F.when(
                content.isNotNull(), build_result("ok", *metrics_by_task[task](content))
            ),
        )
        return F.when(F.col("task") == task, result)

    def validate_body(body: Column) -> Column:
        bad_json, bad_shape = (
            build_result(status, F.lit(None), F.lit(None))
            for status in ("bad_json", "bad_shape")
        )
        return F.coalesce(
            F.when(body.isNull(), bad_json),
            *[validate_for_task(task, body) for task in metrics_by_task],
            bad_shape,
        )

    # Deduplicate after parsing to avoid shuffling the request bodies.
    validated = requests.withColumn(
        "verdict", evaluate_once(let(parse_object(F.col("body")), validate_body))
    )
    return validated.select("request_id", "task", "verdict.*").distinct()
