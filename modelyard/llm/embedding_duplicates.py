"""Detect near-duplicate embeddings with multi-table random-hyperplane locality-sensitive hashing (LSH).

Each hash table buckets vectors by the signs of their projections onto random hyperplanes. Buckets are first
prefiltered using a 128-bit sketch of additional sign bits, so full vectors are shuffled (once per table) only
for the few near-duplicate candidates. Candidates are then verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow_udfs import from_matrix
from modelyard.functions.graphs import label_components
from modelyard.llm.batches import chunked_udf
from modelyard.llm.columns import hash128
from modelyard.llm.components import connected_components
from modelyard.llm.vectors import deduplicate_vectors, to_padded_matrix
from modelyard.operators.joins import join_lookup
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage

BLOCK_ROWS = 1024
_BUCKET_ROWS = 256
_MIN_SIGNATURE_BITS = 8
_SKETCH_BITS = 128
# Hamming distance margin, in standard deviations. About 1 in 100,000 pairs at the cosine threshold exceeds it.
_SKETCH_DEVIATIONS = 4.5


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``tables`` signatures of ``bits`` hyperplanes each, for pairs with a similarity of at least ``cosine``."""

    cosine: float
    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, cosine: float, recall: float, seed: int
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` at the cosine threshold."""
        bits = max(
            _MIN_SIGNATURE_BITS,
            math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_ROWS)),
        )
        collision_prob = (1 - math.acos(cosine) / math.pi) ** bits
        return cls(
            cosine,
            bits,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            seed,
        )

    def sign(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's per-table signatures and its sketch."""
        unit_vectors = _normalise_rows(vectors)
        # The matrix is generated row by row, so a lower-dimensional batch gets the same hyperplanes, truncated.
        shape = unit_vectors.shape[1], _SKETCH_BITS + self.tables * self.bits
        signs = (
            unit_vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        signatures = signs[:, _SKETCH_BITS:].reshape(
            len(unit_vectors), self.tables, self.bits
        ) @ (1 << np.arange(self.bits))
        sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1).view(np.int64)
        return pa.StructArray.from_arrays(
            [from_matrix(signatures), from_matrix(sketches)], ["signatures", "sketch"]
        )

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the candidate ids in a tile: those whose sketch is close to another in Hamming distance."""
        left, right, is_pair = _split_tile(tile)
        signs = (
            np.unpackbits(
                to_padded_matrix(tile["sketch"], np.int64).view(np.uint8), axis=1
            ).astype(np.float32)
            * 2
            - 1
        )
        flip_prob = math.acos(self.cosine) / math.pi
        max_hamming = (
            _SKETCH_BITS * flip_prob
            + _SKETCH_DEVIATIONS * math.sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
            + 1
        )
        is_close = (
            signs[left] @ signs[right].T >= _SKETCH_BITS - 2 * max_hamming
        ) & is_pair
        return tile.select(["id"]).take(
            np.union1d(left[is_close.any(axis=1)], right[is_close.any(axis=0)])
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return (id, n_links, root) for a tile's linked vectors, excluding pairs found in an earlier hash table."""
        left, right, is_link = _split_tile(tile)
        unit_vectors = _normalise_rows(tile["vector"])
        is_link &= unit_vectors[left] @ unit_vectors[right].T >= self.cosine
        for earlier_signatures in to_padded_matrix(tile["signatures"], np.int64).T[
            : tile["table"][0].as_py()
        ]:
            is_link &= earlier_signatures[left, None] != earlier_signatures[right]

        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        rows, columns = np.nonzero(is_link)
        left, right = left[rows], right[columns]
        counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = ids[label_components(len(ids), left, right)]
        return pa.table(
            {"id": ids, "n_links": counts.astype(np.int64), "root": roots}
        ).filter(counts > 0)


def embedding_components(
    embeddings: DataFrame,
    *,
    cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if they share a bucket and their double-precision cosine similarity is at least
    ``cosine``. A pair exactly at the threshold shares a bucket with probability ``recall`` regardless of input
    size, more similar pairs with higher probability, and identical vectors are always linked. ``n_links`` counts
    direct links, ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id's row.

    Links are counted within each task and never output as pairs. Large buckets are compared in tiles of twice
    ``block_rows`` rows, so n distinct near-duplicates cost O(n^2) multiplications but no single task is large.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Rows with a null id are dropped, and rows sharing an id are deduplicated
    to their greatest valid vector. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie strictly between 0 and 1")
    is_nonzero = F.exists("vector", lambda x: x != 0)
    vectors = stage(
        deduplicate_vectors(embeddings).withColumn(
            "digest", F.when(is_nonzero, F.struct(*hash128("vector")))
        )
    )
    lsh = HyperplaneLSH.sized_for(vectors.count(), cosine, recall, seed)

    signature_udf = chunked_udf(
        lsh.sign, "signatures array<bigint>, sketch array<bigint>", 1 << 18
    )
    distinct_vectors = stage(
        vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("signs", signature_udf("vector"))
        .select(
            "digest",
            "id",
            "copies",
            "vector",
            F.size("vector").alias("width"),
            "signs.*",
        )
    )
    candidate_ids = _compare_in_tiles(
        distinct_vectors, ["sketch"], lsh.suspects, "id bigint", block_rows
    ).distinct()
    candidates = stage(distinct_vectors.join(candidate_ids, "id", "left_semi"))
    schema = "id bigint, n_links bigint, root bigint"
    matches = stage(
        _compare_in_tiles(
            candidates,
            ["copies", "vector", "signatures"],
            lsh.links,
            schema,
            block_rows,
        )
    )

    duplicates = (
        distinct_vectors.join(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(connected_components(matches.select("id", "root")), "id", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    component = F.coalesce("component", "id")
    return join_lookup(
        vectors.select("id", "digest"), duplicates, ["digest"], "left"
    ).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _compare_in_tiles(
    hashed_vectors: DataFrame,
    columns: list[str],
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to each bucket, or to each pair of blocks if the bucket is split into several."""
    bucket_keys = ["width", "table", "signature"]
    entries = hashed_vectors.select(
        "id", "width", F.posexplode("signatures").alias("table", "signature"), *columns
    )
    block_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiles = (
        entries.join(
            broadcast_if_small(block_counts.filter(F.col("blocks") > 1)),
            bucket_keys,
            "left",
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )
    return tiles.groupBy(*bucket_keys, "low", "high").applyInArrow(
        lambda tile: compare(tile.sort_by("id")), schema
    )


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair between them once."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return left, right, (left[:, None] < right) | (low != high)


def _normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_padded_matrix(vectors, np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
