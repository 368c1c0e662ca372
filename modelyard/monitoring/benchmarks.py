"""Parse cluster benchmark documents and validate each run against its site's reference values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.json_values import (
    integer_at,
    members_at,
    number_at,
    parse_object,
)
from modelyard.functions.strings import key_matches, path_segment, decode_utf8
from modelyard.operators.joins import join_lookup

STATISTIC_KEYS = ("scope", "test", "metric", "statistic")
DEFAULT_DEVIATION = 0.1


def _parse_documents(objects: DataFrame) -> DataFrame:
    files = objects.filter(key_matches("bench/", r".*\.json"))
    return files.select(
        "object_key", parse_object(decode_utf8(F.col("content"))).alias("node")
    )


def find_unreadable_files(objects: DataFrame) -> DataFrame:
    unreadable = _parse_documents(objects).filter(F.col("node").isNull())
    return unreadable.select(
        "object_key", F.lit("not a valid JSON object").alias("reason")
    )


def flatten(objects: DataFrame) -> DataFrame:
    """Flatten benchmark documents to one row per numeric value nested four levels deep, with its key path."""
    node = F.col("node")
    gpu_counts = {
        name: integer_at(node, f"$.{name}", "int")
        for name in ("cluster_gpus", "node_gpus")
    }
    df = _parse_documents(objects).withColumns(gpu_counts)
    for name in STATISTIC_KEYS:
        df = df.select(
            *df.drop("node").columns, F.explode(members_at(node)).alias(name, "node")
        )
    site = path_segment(F.col("object_key"), 2).alias("site")
    return df.select(
        "object_key", *STATISTIC_KEYS, number_at(node).alias("value"), site, *gpu_counts
    ).filter(F.col("value").isNotNull())


def validate(objects: DataFrame, tolerance: float = DEFAULT_DEVIATION) -> DataFrame:
    """Compare every statistic in each ``bench/SITE/RUN/result.json`` with ``bench/SITE/reference.json``.

    A run passes if every statistic is present in both files and within the relative ``tolerance``.
    """
    key = F.col("object_key")
    site = path_segment(key, 2).alias("site")
    run = path_segment(key, 3).alias("run")
    result_files = objects.filter(key_matches("bench/", r"[^/]+/[^/]+/result\.json"))
    references = flatten(
        objects.filter(key_matches("bench/", r"[^/]+/reference\.json"))
    )
    reference_values = references.select(
        "site", *STATISTIC_KEYS, F.col("value").alias("reference_value")
    )
    expected = join_lookup(result_files.select(site, run), reference_values, ["site"])
    measured = flatten(result_files).select(
        "site", run, *STATISTIC_KEYS, F.col("value").alias("result_value")
    )

    reference = F.col("reference_value")
    result = F.col("result_value")
    status = (
        F.when(reference.isNull() | result.isNull(), "MISSING")
        .when(F.abs(result - reference) <= tolerance * F.abs(reference), "OK")
        .otherwise("DEVIATION")
    )
    comparison = expected.join(
        measured, ["site", "run", *STATISTIC_KEYS], "full"
    ).withColumn("status", status)
    # A run's rows come from only two documents, so each window partition is small.
    passed = F.bool_and(F.col("status") == "OK").over(Window.partitionBy("site", "run"))
    return comparison.withColumn("verdict", F.when(passed, "PASS").otherwise("FAIL"))


def validate_files(
    spark: SparkSession,
    reference: str,
    results: str,
    tolerance: float = DEFAULT_DEVIATION,
) -> DataFrame:
    """Compare result files (a file, folder or glob) with one reference file. ``run`` is the result file's path."""
    reader = spark.read.format("binaryFile")
    reference_file = reader.load(reference).select(
        F.lit("bench/files/reference.json").alias("object_key"), "content"
    )
    result_key = F.format_string("bench/files/%s/result.json", F.url_encode("path"))
    objects = (
        reader.load(results)
        .select(result_key.alias("object_key"), "content")
        .unionByName(reference_file)
    )
    return validate(objects, tolerance).withColumn("run", F.url_decode("run"))


def build_run_reports(comparison: DataFrame) -> DataFrame:
    """Build a text report for each run, with one line per statistic followed by the verdict."""
    line = F.format_string(
        "%s: [%s] expected %s, got %s",
        "status",
        F.concat_ws(", ", *STATISTIC_KEYS),
        "reference_value",
        "result_value",
    )
    lines = F.sort_array(
        F.collect_list(F.struct(*STATISTIC_KEYS, line.alias("line")))
    ).line
    return comparison.groupBy("site", "run", "verdict").agg(
        F.concat_ws("\n", lines, "verdict").alias("report")
    )
