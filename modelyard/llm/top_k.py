"""Exact top-k search by inner product over quantised vectors.

Candidates are split by descending norm into batches, each eight times the size of the previous one. Each batch is
partitioned once, and the queries whose results it could still improve are broadcast to it in size-bounded blocks. Each
query carries its k-th best score from earlier batches as a threshold, so most tasks return no matches for it.
See ``top_k_scan`` for the pruning within a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.arrays import evaluate_once, total
from modelyard.llm.top_k_scan import (
    MATCH_SCHEMA,
    NO_SCORE,
    OVERFLOW_SCORE,
    ROUNDING_TOLERANCE,
    TopKScan,
)
from modelyard.llm.vectors import deduplicate_vectors, to_padded_matrix
from modelyard.operators.ordering import BLOCK_BITS, with_positions
from modelyard.operators.sampling import sample_exactly
from modelyard.operators.scoring import broadcast_model
from modelyard.plans.staging import stage
from modelyard.sources.tables import create_empty_df

# Approximate number of vector components per task (candidates) and per broadcast (queries).
BLOCK_VALUES = 1 << 20
BROADCAST_VALUES = 1 << 22
# Maximum vectors and dimensions used to fit the SVD. These only affect speed: results are exact for any rotation.
SVD_SAMPLE_SIZE = 4096
MAX_AXES = 2048
_BATCH_GROWTH_FACTOR = 8


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int,
    scale: float,
    block_values: int = BLOCK_VALUES,
    broadcast_values: int = BROADCAST_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, rank, vec_id, score).

    Both inputs have columns (vec_id, embedding). Each component x is quantised to floor(``scale`` * x), and the
    score is the integer inner product. Ranks start at 1, ties go to the smaller id, and a query never matches
    its own id. If there are fewer than ``k`` candidates, all are returned. The number of times a candidate is
    shuffled is independent of the number of queries.

    Vectors that are null or contain a null or non-finite component are excluded. All others are included
    regardless of norm, and the search fails if a top-``k`` score overflows a long. Shorter vectors are treated
    as zero-padded. A vector with far more dimensions than the rest is scored in full and adds cost only for its
    own size. Rows with a null id are dropped, and duplicate ids are deduplicated to their greatest valid vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _quantise_embeddings(queries, scale)
    candidates = _quantise_embeddings(candidates, scale)
    num_candidates, p90_dim = candidates.agg(
        F.count("*"), F.percentile_approx(F.size("vector"), 0.9)
    ).first()
    svd_dim = min(p90_dim or 1, MAX_AXES)
    sample = sample_exactly(
        candidates.withColumn("vector", F.slice("vector", 1, svd_dim)),
        SVD_SAMPLE_SIZE,
        ["id"],
        0,
    )
    scan = TopKScan.fitted(
        k, to_padded_matrix(sample.toArrow()["vector"], np.float64, svd_dim)
    )

    top_k_df = _rank_top_k(create_empty_df(queries.sparkSession, MATCH_SCHEMA), k)
    for batch_df in _iter_candidate_batches(
        candidates, num_candidates, max(block_values // max(p90_dim or 0, 32), k + 1)
    ):
        active_df = _filter_active_queries(
            queries, top_k_df, k, batch_df.agg(F.max("norm")).first()[0]
        )
        # Each query needs memory for its vector, padded to the SVD dimension, and for its top-k results.
        blocks = _collect_in_blocks(
            active_df,
            F.greatest(F.size("vector"), F.lit(svd_dim)) + 3 * k,
            broadcast_values,
        )
        if not (match_dfs := [_searched(batch_df, scan, block) for block in blocks]):
            break
        top_k_df = stage(
            _rank_top_k(reduce(DataFrame.union, match_dfs, top_k_df.drop("rank")), k)
        )

    error = F.raise_error(
        F.format_string(
            "the score of vectors %d and %d overflows a long", "query_id", "vec_id"
        )
    )
    return top_k_df.withColumn(
        "score",
        F.when(F.abs("score") < OVERFLOW_SCORE, F.col("score")).otherwise(error),
    )


def _iter_candidate_batches(
    candidates: DataFrame, count: int, block_rows: int
) -> Iterator[DataFrame]:
    """Yield staged batches of candidates in descending norm order. Each partition is also sorted by norm."""
    if count > _BATCH_GROWTH_FACTOR * block_rows:
        ranked_df = with_positions(candidates, [], [F.desc("norm"), "id"])
    else:
        ranked_df = candidates.withColumn("position", F.lit(0))
    start = 0
    batch_size = _BATCH_GROWTH_FACTOR * block_rows
    while start < count:
        batch_df = ranked_df.filter(
            F.col("position").between(start, start + batch_size - 1)
        ).drop("position")
        num_partitions = max(
            math.ceil(min(batch_size, count - start) / block_rows), _BATCH_GROWTH_FACTOR
        )
        yield stage(
            batch_df.repartition(num_partitions, "id").sortWithinPartitions(
                F.desc("norm"), "id"
            )
        )
        start = start + batch_size
        batch_size = batch_size * _BATCH_GROWTH_FACTOR


def _filter_active_queries(
    queries: DataFrame, top_k_df: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries whose k-th best score is reachable at ``max_norm``, adding its ``last_score`` and ``last_id``."""
    kth_df = (
        top_k_df.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("id", "last_score", "last_id")
    )
    joined_df = queries.join(kth_df, "id", "left").withColumns(
        {
            "last_score": F.coalesce("last_score", F.lit(NO_SCORE)),
            "last_id": F.coalesce("last_id", F.lit(0)),
        }
    )
    upper_bound = F.col("norm") * max_norm * (1 + ROUNDING_TOLERANCE)
    return joined_df.filter(upper_bound >= F.col("last_score"))


def _collect_in_blocks(
    rows: DataFrame, weight: Column, max_weight: int
) -> Iterator[pa.Table]:
    """Collect all rows to the driver in blocks. Excluding its last row, each block weighs less than ``max_weight``.

    Short runs of rows are split into chunks within that limit, and consecutive chunks are merged while they fit.
    """
    numbered_df = stage(
        rows.withColumns({"number": F.monotonically_increasing_id(), "weight": weight})
    )
    run_id = F.shiftright("number", BLOCK_BITS)
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(run_id).orderBy("number")
    ) - F.col("weight")
    chunked_df = numbered_df.select(
        "number", "weight", F.floor(preceding_weight / max_weight).alias("piece")
    )
    chunks = chunked_df.groupBy(run_id, "piece").agg(
        F.max("number").alias("last"), F.sum("weight").alias("weight")
    )

    def collect_range(first: int, last: int) -> pa.Table:
        return (
            numbered_df.filter(F.col("number").between(first, last))
            .select(rows.columns)
            .toArrow()
        )

    first, last, block_weight = 0, -1, 0
    for chunk in chunks.orderBy("last").toLocalIterator():
        if block_weight and block_weight + chunk.weight > max_weight:
            yield collect_range(first, last)
            first, block_weight = last + 1, 0
        last, block_weight = chunk.last, block_weight + chunk.weight
    if block_weight:
        yield collect_range(first, last)


def _searched(candidates: DataFrame, scan: TopKScan, queries: pa.Table) -> DataFrame:
    """Search each candidate partition for a block of queries, staging the result so the broadcast can be destroyed."""
    broadcast_search = broadcast_model(partial(scan.search, queries.combine_chunks()))
    matches_df = stage(
        candidates.mapInArrow(
            lambda batches: broadcast_search.value(batches), MATCH_SCHEMA
        )
    )
    broadcast_search.destroy()
    return matches_df


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    def quantise(component: Column) -> Column:
        # Large doubles are already integral, and ``floor`` would clamp them to the range of a long.
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    norm = F.sqrt(total(F.transform("vector", lambda x: x * x)))
    valid_df = deduplicate_vectors(embeddings).filter(F.col("vector").isNotNull())
    quantised_df = valid_df.withColumn(
        "vector", F.transform("vector", quantise)
    ).withColumn("norm", evaluate_once(norm))
    error = F.raise_error(
        F.format_string("the length of vector %d overflows a double", "id")
    )
    return stage(
        quantised_df.withColumn(
            "norm", F.when(F.col("norm") < math.inf, F.col("norm")).otherwise(error)
        )
    )
