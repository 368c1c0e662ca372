"""Find the root and depth of each node in a forest defined by parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.plans.staging import stage

_MAX_DOUBLINGS = 62


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``id``, given (id, parent) rows.

    Roots have a null parent; every other parent must exist as an id. Uses pointer jumping: each
    iteration replaces a node's ancestor with that ancestor's ancestor, so a chain of length n takes
    about log2(n) joins. Resolved nodes skip later joins, so a large tree's root doesn't stay a hot join key.
    """
    is_root = F.col("parent").isNull()
    links = stage(
        nodes.select(
            "id",
            F.coalesce("parent", "id").alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("done"),
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        unresolved_df = links.filter(~F.col("done"))
        if unresolved_df.isEmpty():
            return links.select("id", F.col("ancestor").alias("root"), "depth")
        ancestors_df = links.select(
            F.col("id").alias("ancestor"),
            F.struct("ancestor", "depth", "done").alias("up"),
        )
        depth = (F.col("depth") + F.col("up.depth")).alias("depth")
        updated_df = join_lookup(unresolved_df, ancestors_df, ["ancestor"]).select(
            "id", "up.ancestor", depth, "up.done"
        )
        links = stage(updated_df.unionByName(links.filter("done")))
    raise ValueError("the parent links form a cycle")
