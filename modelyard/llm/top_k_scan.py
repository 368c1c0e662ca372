"""Per-partition exact top-k search: score a block of queries against candidates streamed in descending norm order.

A query terminates early once no candidate with a smaller norm can reach its k-th best score. Until then, inner products
are computed on the leading SVD axes only, and a Cauchy-Schwarz bound on the residual selects pairs to score exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.batches import get_lengths
from modelyard.llm.vectors import to_padded_matrix

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Relative tolerance applied to bounds; far larger than any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9
# Sentinel for a score that overflows a long; negated for negative overflow.
OVERFLOW_SCORE = 2**63 - 1
# Score threshold for a query that has fewer than k matches so far.
NO_SCORE = -(2**63)
_LEADING_ENERGY = 0.97
_QUERY_BLOCK_ROWS = 2048
_STRIP_ROWS = 512
_MAX_BATCH_VALUES = 1 << 20
# 64-bit arithmetic is safe while the product of two norms is below this value.
_MAX_SAFE_PRODUCT = 2.0**62


class _VectorBlock(NamedTuple):
    """A block of vectors, with ``heads`` truncated or zero-padded to the rotation's dimension.

    The inner product of two ``bounds`` rows is an upper bound on the exact inner product.
    """

    ids: np.ndarray
    norms: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray
    has_tail: np.ndarray
    vectors: pa.ListArray

    def whole(self, row: int) -> np.ndarray:
        return self.vectors[row].values.to_numpy()


@dataclass(frozen=True)
class TopKScan:
    """A pruned top-k scan. ``rotation`` has the SVD axes as columns; extra dimensions count towards the residual."""

    k: int
    rotation: np.ndarray
    leading: int

    @classmethod
    def fitted(cls, k: int, sample: np.ndarray) -> TopKScan:
        axes, energy, _ = np.linalg.svd(sample.T @ sample, hermitian=True)
        return cls(
            k,
            axes,
            int(np.cumsum(energy).searchsorted(_LEADING_ENERGY * energy.sum())) + 1,
        )

    def search(
        self, queries: pa.Table, candidates: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Return each query's top k candidates that outrank its ``last_score`` and ``last_id``, as ``MATCH_SCHEMA``.

        Both inputs have columns (id, vector, norm). The result does not depend on candidate order.
        """
        accumulators = [
            _TopKAccumulator(
                self.k,
                self._block(batch),
                batch["last_score"].to_numpy(),
                batch["last_id"].to_numpy(),
            )
            for batch in queries.to_batches(_QUERY_BLOCK_ROWS)
        ]
        for chunk in self._strips(candidates):
            max_norm = pc.max(chunk["norm"]).as_py()
            if active := [acc for acc in accumulators if len(acc.reaching(max_norm))]:
                block = self._block(chunk)
                for acc in active:
                    acc.offer(block)
        return (acc.found() for acc in accumulators)

    def _strips(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slice batches into chunks, starting small so that score thresholds rise before much work is done."""
        chunk_size = min(self.k + 1, _STRIP_ROWS)
        for batch in batches:
            while len(batch):
                yield batch[:chunk_size]
                batch = batch[chunk_size:]
                chunk_size = min(2 * chunk_size, _STRIP_ROWS)

    def _block(self, rows: pa.RecordBatch) -> _VectorBlock:
        vectors, dim = rows["vector"], len(self.rotation)
        heads = to_padded_matrix(pc.list_slice(vectors, 0, dim), float, dim)
        has_tail = get_lengths(vectors) > dim
        rotated = heads @ self.rotation
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        for row in np.flatnonzero(has_tail):
            residual_norms[row] = np.hypot(
                residual_norms[row],
                np.linalg.norm(vectors[row].values[dim:].to_numpy()),
            )
        bounds = np.column_stack([rotated[:, : self.leading], residual_norms])
        return _VectorBlock(
            rows["id"].to_numpy(),
            rows["norm"].to_numpy(),
            _clip_to_int64(heads),
            bounds,
            has_tail,
            vectors,
        )


class _TopKAccumulator:
    """Tracks the running top k for a block of queries, and the score and id that a new candidate must outrank."""

    def __init__(
        self,
        k: int,
        queries: _VectorBlock,
        last_scores: np.ndarray,
        last_ids: np.ndarray,
    ):
        self._k, self._queries = k, queries
        self._last_scores = last_scores.copy()
        self._last_ids = last_ids.copy()
        self._best = np.empty((3, 0), np.int64)

    def reaching(self, max_norm: float) -> np.ndarray:
        """Return the indices of queries whose top k a candidate with this norm could still enter."""
        return np.flatnonzero(self._queries.norms * max_norm >= self._floors(max_norm))

    def offer(self, candidates: _VectorBlock) -> None:
        queries = self._queries
        max_norm = candidates.norms.max()
        active = self.reaching(max_norm)
        rows, columns = np.nonzero(
            queries.bounds[active] @ candidates.bounds.T
            >= self._floors(max_norm)[active, None]
        )
        rows, ids = active[rows], candidates.ids[columns]
        scores = _scores(queries, rows, candidates, columns)
        kth_scores = self._last_scores[rows]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._last_ids[rows])
        )
        if (is_match := is_better & (queries.ids[rows] != ids)).any():
            self._keep(np.stack([rows, ids, scores])[:, is_match])

    def found(self) -> pa.RecordBatch:
        rows, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._queries.ids[rows], "vec_id": ids, "score": scores}
        )

    def _floors(self, max_norm: float) -> np.ndarray:
        thresholds = (
            self._last_scores - ROUNDING_TOLERANCE * self._queries.norms * max_norm
        )
        return np.where(self._last_scores > -OVERFLOW_SCORE, thresholds, -np.inf)

    def _keep(self, entries: np.ndarray) -> None:
        is_changed = np.isin(self._best[0], entries[0], kind="table")
        merged = np.hstack([self._best[:, is_changed], entries])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0])
        full_rows, last_ids, last_scores = merged[:, ranks == self._k - 1]
        self._last_ids[full_rows], self._last_scores[full_rows] = last_ids, last_scores
        self._best = np.hstack([self._best[:, ~is_changed], merged[:, ranks < self._k]])


def _scores(
    left: _VectorBlock, rows: np.ndarray, right: _VectorBlock, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products over all dimensions for the given pairs of vectors."""
    scores = _products(left.heads, rows, right.heads, columns)
    may_overflow = left.norms[rows] * right.norms[columns] >= _MAX_SAFE_PRODUCT
    for pair in np.flatnonzero(
        may_overflow | (left.has_tail[rows] & right.has_tail[columns])
    ):
        u = left.whole(rows[pair])
        v = right.whole(columns[pair])
        u, v = u[: len(v)], v[: len(u)]
        scores[pair] = (
            _saturating_inner_product(u, v)
            if may_overflow[pair]
            else _clip_to_int64(u) @ _clip_to_int64(v)
        )
    return scores


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return values.clip(-_MAX_SAFE_PRODUCT, _MAX_SAFE_PRODUCT).astype(np.int64)


def _saturating_inner_product(vector: np.ndarray, other: np.ndarray) -> int:
    """Compute the inner product with arbitrary-precision integers, clamped to +/- ``OVERFLOW_SCORE``."""
    return max(
        -OVERFLOW_SCORE,
        min(sum(int(x) * int(y) for x, y in zip(vector, other)), OVERFLOW_SCORE),
    )


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the given pairs of matrix rows, in batches of bounded size."""
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_MAX_BATCH_VALUES // left.shape[1], 1)
    for pairs in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        scores[pairs] = np.einsum("ij,ij->i", left[rows[pairs]], right[columns[pairs]])
    return scores
