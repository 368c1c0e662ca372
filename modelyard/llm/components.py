"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.graphs import label_components
from modelyard.llm.batches import get_lengths
from modelyard.operators.joins import join_lookup
from modelyard.plans.staging import stage_with_total

_MAX_BUFFERED_NODES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for a two-column edge list, where ``component`` is the smallest reachable id.

    The smallest id in each component is omitted from the output, as are isolated ids.
    Edges with a null endpoint are ignored.

    Pointers always lead to smaller ids. Each iteration performs pointer jumping, then each task
    compresses its local subgraph into stars, so a chain of n ids converges in about log2(n)
    iterations. No step collects all the ids that point to one root, which avoids skew on large components.
    """
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    directed_df = edges.select(
        F.greatest(*endpoints).alias("id"),
        F.least(*endpoints).alias("component"),
        F.lit(True).alias("moved"),
    )
    pointers_df, num_active = _compress_paths(
        directed_df.filter(F.col("id") != F.col("component"))
    )
    while num_active:
        parents_df = (
            pointers_df.groupBy("id")
            .agg(F.min("component"))
            .toDF("component", "beyond")
        )
        updated_df = join_lookup(pointers_df, parents_df, ["component"], "left").select(
            "id",
            F.coalesce("beyond", "component").alias("component"),
            F.col("beyond").isNotNull().alias("moved"),
        )
        pointers_df, num_active = _compress_paths(updated_df)
    return pointers_df.select("id", "component")


def _compress_paths(pointers_df: DataFrame) -> tuple[DataFrame, int]:
    """Run one round of path compression. Return the new pointers and the number that may not have converged."""
    adjacency_df = pointers_df.groupBy("id").agg(
        F.collect_set("component").alias("targets"), F.max("moved").alias("moved")
    )
    compressed_df = adjacency_df.mapInArrow(
        _compress_partition_paths, "id bigint, component bigint, moved boolean"
    )
    return stage_with_total(compressed_df, F.count_if("moved"))


def _compress_partition_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_NODES:
            yield _link_to_roots(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _link_to_roots(pa.Table.from_batches(buffer))


def _link_to_roots(nodes: pa.Table) -> pa.RecordBatch:
    targets = nodes["targets"].combine_chunks()
    sources = np.repeat(nodes["id"].to_numpy(), get_lengths(targets))
    ids, node_indices = np.unique(
        np.concatenate([sources, targets.flatten().to_numpy()]), return_inverse=True
    )
    roots = ids[label_components(len(ids), *np.split(node_indices, 2))]
    moved = len(sources) > len(nodes) or bool(pc.any(nodes["moved"]).as_py())
    non_root = ids != roots
    return pa.record_batch(
        {
            "id": ids[non_root],
            "component": roots[non_root],
            "moved": np.full(non_root.sum(), moved),
        }
    )
