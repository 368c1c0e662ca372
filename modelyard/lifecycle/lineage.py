"""Experiment lineage: warm-start base versions and fork ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.forests import find_roots
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import join_as_of


def resolve_warm_starts(experiments: DataFrame, versions: DataFrame) -> DataFrame:
    """For each experiment with a model, find the latest version from another experiment as of its start time.

    Version numbers must increase with ``registered_at``, without gaps. ``versions`` is read more than once.
    """
    labels = F.array_compact(F.array("repo", "commit_id")).alias("labels")
    starts = experiments.filter(F.col("model_name").isNotNull()).select(
        "experiment_id", "model_name", "started_at", labels
    )
    registrations = versions.withColumn("latest", F.struct("version", "experiment_id"))
    with_latest = join_as_of(
        starts,
        registrations,
        ["model_name"],
        probe_time="started_at",
        event_time="registered_at",
        value="latest",
    )
    # A zero-duration experiment matches its own version in the as-of join; fall back to the previous version.
    is_self_match = (F.col("latest.experiment_id") == F.col("experiment_id")).cast(
        "int"
    )
    base_versions = versions.select(
        "model_name",
        F.col("version").alias("base_version"),
        F.col("experiment_id").alias("parent_id"),
        F.col("uuid").alias("checkpoint_uuid"),
    )
    with_base = with_latest.withColumn(
        "base_version", F.nullif(F.col("latest.version") - is_self_match, F.lit(0))
    )
    mode = (
        F.when(F.col("base_version").isNull(), "new")
        .otherwise("continue")
        .alias("mode")
    )
    return join_lookup(
        with_base, base_versions, ["model_name", "base_version"], "left"
    ).select(
        "experiment_id",
        "model_name",
        mode,
        "base_version",
        "parent_id",
        "checkpoint_uuid",
        "labels",
    )


def resolve_ancestry(experiments: DataFrame) -> DataFrame:
    """Find each experiment's root ancestor. A fork is valid only if it references an existing, older experiment."""
    nodes = experiments.select(F.col("experiment_id").alias("id"), "forked_from")
    forks = nodes.filter(F.col("forked_from") < F.col("id")).withColumnRenamed(
        "forked_from", "parent"
    )
    valid_forks = join_lookup(
        forks, nodes.select(F.col("id").alias("parent")), ["parent"], "left_semi"
    )
    with_roots = find_roots(nodes.join(valid_forks, "id", "left"))

    root_flags = nodes.select(
        F.col("id").alias("root"), F.col("forked_from").isNotNull().alias("broken")
    )
    family_stats = (
        with_roots.groupBy("root")
        .agg(F.count("*").alias("family_size"))
        .join(root_flags, "root")
    )
    return join_lookup(with_roots, family_stats, ["root"]).select(
        F.col("id").alias("experiment_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "family_size",
        "broken",
    )
