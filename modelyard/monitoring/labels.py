"""Clean, relabel and filter series by their ``labels`` map."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.strings import whole

METRIC_NAME = "__name__"


@dataclass(frozen=True)
class RelabelRule:
    """For samples of ``job``, set label ``target`` to the first capture group of ``pattern``.

    The pattern must fully match the values of the ``sources`` labels, joined by ``separator``; otherwise
    the labels are unchanged. The source ``METRIC_NAME`` refers to the metric name.
    """

    job: str
    sources: tuple[str, ...]
    pattern: str
    target: str
    separator: str = ";"


# Extract the join keys that link hardware metrics to the workloads running on that hardware.
DEFAULT_RULES = (
    RelabelRule("master", ("task_actor",), "/experiments/(.+)/.*/.*", "experiment_id"),
    RelabelRule("nodes", ("id",), "/docker/(.+)", "container_runtime_id"),
    RelabelRule("nodes", (METRIC_NAME, "UUID"), "DCGM[^;]*;(.+)", "gpu_uuid"),
)


def label(name: str) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def label_matches(name: str, pattern: str) -> Column:
    """Return whether the label's value fully matches a regular expression."""
    return label(name).rlike(whole(pattern))


def matches_selector(value: Column, selected_values: Collection[str] | None) -> Column:
    """Build the filter condition for a multi-value dashboard selector. None matches everything."""
    return F.lit(True) if selected_values is None else value.isin(list(selected_values))


def label_text() -> Column:
    """Format the labels as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = F.transform(
        F.sort_array(F.map_entries("labels")),
        lambda pair: F.concat_ws("=", pair.key, pair.value),
    )
    return F.array_join(pairs, ",")


def relabel(df: DataFrame, rules: Sequence[RelabelRule] = DEFAULT_RULES) -> DataFrame:
    """Apply the rules in order to rows of (job, metric, labels), then drop null and empty labels."""
    for rule in rules:
        df = df.withColumn("labels", _apply_rule(rule))
    return df.withColumn("labels", F.map_filter("labels", lambda _, value: value != ""))


def _apply_rule(rule: RelabelRule) -> Column:
    source_values = [
        F.col("metric") if name == METRIC_NAME else label(name) for name in rule.sources
    ]
    source_text = F.concat_ws(rule.separator, *source_values)
    pattern = whole(rule.pattern)
    other_labels = F.map_filter("labels", lambda name, _: name != rule.target)
    updated_labels = F.map_concat(
        other_labels,
        F.create_map(F.lit(rule.target), F.regexp_extract(source_text, pattern, 1)),
    )
    return F.when(
        (F.col("job") == rule.job) & source_text.rlike(pattern), updated_labels
    ).otherwise(F.col("labels"))
