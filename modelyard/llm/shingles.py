"""Hashed word shingle sets, and the blocking keys (cells) on which similar sets are guaranteed to collide."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

BANDS = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CLEAR_BAND_MASK = np.uint64(2**64 - BANDS)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_size``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = get_lengths(tokens.flatten()) > 0
    word_counts = segment_sums(get_lengths(tokens), is_word)

    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]

    stops = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _deduplicate_hashes(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as the integer ratio ``shared / union`` so that exact ties qualify."""

    shared: int
    union: int

    @classmethod
    def at_least(cls, similarity: float) -> JaccardThreshold:
        if not 0.01 <= similarity <= 1:
            raise ValueError("the similarity must lie between 0.01 and 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        return overlap * self.union >= (size + other_size - overlap) * self.shared

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * (self.union - self.shared) // self.shared

    def spare_cells(self, band: int) -> int:
        """Return a strict lower bound on the number of cells two similar sets share in the smaller set's band."""
        return 1 + self.most_differences(2**band - 1) // 12

    def cells(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's blocking keys. Similar, non-identical sets share several; unrelated sets rarely share any.

        A set's band is the bit length of its size. Each band hashes shingles into more buckets than similar
        sets can have differences, so by the pigeonhole principle some buckets are identical. A cell is a hash
        of one bucket's contents, with the band in its low bits. The largest buckets suffice to guarantee a match.
        """
        size = len(shingles)
        if not self.most_differences(size):
            return np.empty(0, np.int64)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        min_match_size = -(-size * self.shared // self.union)
        cells = []
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            max_size = 2**band - 1
            min_shared_cells = self.spare_cells(band) + 1
            num_buckets = self.most_differences(max_size) + min_shared_cells
            edges = np.arange(num_buckets + 1, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_buckets
            )
            offsets = shingles.searchsorted(edges)
            largest_first = (offsets[:-1] - offsets[1:]).argsort(kind="stable")
            selected = largest_first[
                : self.most_differences(min(size, max_size)) + min_shared_cells
            ]
            bucket_hashes = (
                prefix_sums[offsets[selected + 1]]
                - prefix_sums[offsets[selected]]
                + edges[selected]
            )
            cells.append(bucket_hashes & _CLEAR_BAND_MASK | np.uint64(band))
        return np.concatenate(cells).view(np.int64)
