"""An R-tree over the count vectors of one shard of shingle sets.

Shingles are hashed into buckets, and a set's per-bucket counts form a point. The overlap of two sets is at most the
sum of their element-wise minima, so the upper corner of a bounding box bounds the overlap with every set inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import lengths_to_offsets, concat_ranges
from modelyard.llm.shingles import JaccardThreshold

GROUP_BITS = 8
FANOUT = 16


def count_vector(shingles: np.ndarray) -> np.ndarray:
    buckets = (shingles >> np.uint64(64 - GROUP_BITS)).astype(np.intp)
    return np.bincount(buckets, minlength=2**GROUP_BITS).astype(np.int32)


class _TreeLevel(NamedTuple):
    """The nodes of one tree level, each covering ``span`` consecutive points."""

    span: int
    upper_corner: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray


class CountTree:
    """A bulk-loaded index for Jaccard similarity search over non-empty shingle sets."""

    def __init__(self, sets: Sequence[np.ndarray], jaccard: JaccardThreshold):
        self._jaccard = jaccard
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)
        self._vocabulary, self._members = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._in_probe = np.zeros(len(self._vocabulary), np.uint8)

        points = np.stack([count_vector(shingles) for shingles in sets])
        self._order = _bulk_load_order(
            np.column_stack([self._sizes, points]), np.arange(len(sets))
        )
        sizes = self._sizes[self._order]
        self._levels = [_TreeLevel(1, points[self._order], sizes, sizes)]
        while len((child_level := self._levels[0]).upper_corner) > FANOUT:
            child_offsets = np.arange(0, len(child_level.upper_corner), FANOUT)
            parent_level = _TreeLevel(
                child_level.span * FANOUT,
                np.maximum.reduceat(child_level.upper_corner, child_offsets),
                np.minimum.reduceat(child_level.least_size, child_offsets),
                np.maximum.reduceat(child_level.greatest_size, child_offsets),
            )
            self._levels.insert(0, parent_level)

    def candidates(self, probe: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets selected by ``mask`` that are not pruned by the overlap bound."""
        point = count_vector(probe)
        mask = mask[self._order]
        nodes = np.zeros(1, np.intp)
        for level in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.upper_corner)]
            if level.span == 1:
                nodes = nodes[mask[nodes]]
            else:
                nodes = nodes[
                    np.logical_or.reduceat(mask, np.arange(0, len(mask), level.span))[
                        nodes
                    ]
                ]
            count_bound = np.minimum(level.upper_corner[nodes], point).sum(
                axis=1, dtype=np.int32
            )
            max_overlap = np.minimum(count_bound, level.greatest_size[nodes])
            nodes = nodes[
                self._jaccard.reached(
                    max_overlap,
                    len(probe),
                    np.maximum(level.least_size[nodes], max_overlap),
                )
            ]
            if not len(nodes):
                break
        return self._order[nodes]

    def similar(self, probe: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the candidates whose exact Jaccard similarity to ``probe`` meets the threshold."""
        indices = self.candidates(probe, mask)
        if not len(indices):
            return indices
        vocab_indices = self._vocabulary.searchsorted(probe).clip(
            max=len(self._vocabulary) - 1
        )
        vocab_indices = vocab_indices[self._vocabulary[vocab_indices] == probe]
        sizes = self._sizes[indices]
        self._in_probe[vocab_indices] = 1
        hits = self._in_probe[
            self._members[concat_ranges(self._starts[indices], sizes)]
        ]
        self._in_probe[vocab_indices] = 0
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return indices[self._jaccard.reached(overlap, len(probe), sizes)]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively bisecting along the widest axis at a node boundary."""
    if len(indices) <= FANOUT:
        return indices
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[points[indices, axis].argsort(kind="stable")]
    span = FANOUT
    while span * FANOUT < len(indices):
        span *= FANOUT
    split = max(1, len(indices) // (2 * span)) * span
    return np.concatenate(
        [_bulk_load_order(points, half) for half in (indices[:split], indices[split:])]
    )
