"""Find cliques of near-duplicates by comparing each set with a pivot instead of comparing all pairs.

If set A contains a of a pivot's p shingles and set B contains b, their overlap is at least a + b - p. The Jaccard
threshold test is linear in the overlap and the two set sizes. So if the bound would match A with another set like A,
and B with another like B, it also matches A with B: the sets that pass this test against one pivot form a clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import CHUNK_BYTES, chunk_slices, get_lengths
from modelyard.llm.shingles import JaccardThreshold, shingle_sets
from modelyard.operators.joins import join_lookup
from modelyard.operators.sampling import uniform
from modelyard.plans.staging import stage, stage_with_total
from modelyard.sources.tables import create_empty_df

# Smaller groups are cheaper to compare pairwise. Like pivot selection, this only affects performance.
MIN_GROUP_SIZE = 128
_MAJORITY_SAMPLE_SIZE = 16


def find_cliques(
    postings: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    shingle_size: int,
    jaccard: JaccardThreshold,
) -> DataFrame:
    """Return (id, leader) rows such that all sets with the same leader are pairwise similar.

    ``postings`` has one (id, leader) row per bucket that a set shares with others, and each set is assigned to
    its leader with the largest group. ``with_texts`` adds a ``text`` column by ``id`` and may duplicate rows.
    """
    candidates_df = postings.select("id", "leader").distinct()
    sizes_df = (
        candidates_df.groupBy("leader")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") >= MIN_GROUP_SIZE)
    )
    sizes_df, num_groups = stage_with_total(sizes_df, F.count("*"))
    if not num_groups:
        return create_empty_df(postings.sparkSession, candidates_df.schema)
    candidates_by_id = join_lookup(candidates_df, sizes_df, ["leader"]).groupBy("id")
    members_df = stage(
        candidates_by_id.agg(F.max(F.struct("sets", "leader")).alias("group")).select(
            "id", "group.*"
        )
    )

    def compute_pivot(sample: pa.Table) -> pa.Table:
        pivot = majority_shingles(
            shingle_sets(sample["text"].combine_chunks(), shingle_size)
        )
        return pa.table({"leader": sample["leader"][:1], "pivot": [pivot.tobytes()]})

    def check_near_pivot(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, pivots in batches:
            for chunk in chunk_slices(get_lengths(texts), CHUNK_BYTES):
                sets = shingle_sets(texts[chunk].cast(pa.string()), shingle_size)
                pivot_sets = (
                    np.frombuffer(pivot.as_py(), np.uint64) for pivot in pivots[chunk]
                )
                yield pa.array(
                    [
                        is_near_pivot(shingles, pivot, jaccard)
                        for shingles, pivot in zip(sets, pivot_sets)
                    ],
                    pa.bool_(),
                )

    sample_df = with_texts(
        members_df.filter(
            uniform("pivot", ["id"]) * F.col("sets") < _MAJORITY_SAMPLE_SIZE
        )
    ).distinct()
    pivots_df = sample_df.groupBy("leader").applyInArrow(
        lambda group: compute_pivot(group), "leader bigint, pivot binary"
    )
    is_member = F.arrow_udf(check_near_pivot, "boolean").asNondeterministic()
    joined_df = join_lookup(with_texts(members_df), pivots_df, ["leader"])
    return stage(
        joined_df.filter(is_member("text", "pivot")).select("id", "leader").distinct()
    )


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles present in more than half of the sets. For edited copies, this approximates the original."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_near_pivot(
    shingles: np.ndarray, pivot: np.ndarray, jaccard: JaccardThreshold
) -> bool:
    """Check whether a set is close enough to the pivot to be similar to every other set that passes this check."""
    overlap = len(np.intersect1d(shingles, pivot, assume_unique=True))
    return bool(jaccard.reached(2 * overlap - len(pivot), len(shingles), len(shingles)))
