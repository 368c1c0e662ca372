"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Each pre-tokenised piece has a segment tree over its byte positions, whose root holds the leftmost
lowest-rank pair. A merge updates three leaves (the two merged parts and their active left neighbour),
so a piece of n bytes takes O(n log n) time. Updates are vectorised across the trees in a chunk, with
a scalar fallback when only a few deep trees remain.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    chunked_udf,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from modelyard.llm.columns import unique_column_name, sanitise_text
from modelyard.llm.pieces import SPLIT_PATTERN, split_before_whitespace, keep_unsplit

# Nodes pack a pair's rank in the high bits and its left position in the low bits, so the leftmost pair wins ties.
_POSITION_BITS = 32
_NO_RANK = 2**31 - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_PART = -1
_LEAF_BATCH_SIZE = 1 << 16
# One vectorised step costs as much as this many scalar merges. The overhead matters for trees beyond this depth.
_MERGES_PER_STEP, _SHALLOW_DEPTH = 12, 10


@dataclass(frozen=True)
class ByteCodec:
    """BPE vocabulary lookup tables. They are serialised with each task and match the file in size, a few MB."""

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteCodec:
        """Load a codec from a local file with one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteCodec:
        """Build a codec from token ranks, which also serve as token ids. Every single byte must have a rank."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pattern,
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), _NO_RANK]),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words are deduplicated across texts, so each is split and merged once."""
        words_per_text, words = (
            split_before_whitespace if self.pattern == SPLIT_PATTERN else keep_unsplit
        )(texts)
        splitter = regex.compile(self.pattern)
        if splitter.groups:
            raise ValueError(
                "the split pattern must not capture; write its groups as (?:...)"
            )
        matches = [
            splitter.findall(word, concurrent=False)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        piece_tokens = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        word_tokens = _concat_lists(
            np.fromiter(map(len, matches), np.int64), piece_tokens
        )
        return _concat_lists(words_per_text, word_tokens.take(words.indices))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        decoded = pc.binary_join(
            to_list_array(get_lengths(token_ids), self.tokens.take(valid_ids)), b""
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        lengths = get_lengths(pieces)
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(
            pc.binary_join(to_list_array([len(pieces)], pieces), b"")[0].as_py(),
            np.uint8,
        )
        # A piece found in the vocabulary maps directly to that token, even if merging wouldn't produce it.
        exact_match_ids = (
            pc.index_in(pieces, self.tokens).fill_null(_NO_PART).to_numpy()
        )
        ids = np.full(len(data), _NO_PART, np.int32)
        ids[offsets[:-1]] = exact_match_ids

        depths = np.where(
            exact_match_ids == _NO_PART, np.ceil(np.log2(lengths + 1)).astype(int), 0
        )
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            batch_size = max(_LEAF_BATCH_SIZE >> depth, 64)
            for start in range(0, len(piece_indices), batch_size):
                batch = piece_indices[start : start + batch_size]
                byte_positions = concat_ranges(offsets[batch], lengths[batch])
                leaves = concat_ranges(np.arange(len(batch)) << depth, lengths[batch])
                parts = np.full(len(batch) << depth, _NO_PART)
                parts[leaves] = self.byte_ids[data[byte_positions]]
                self._merge(parts, depth)
                ids[byte_positions] = parts[leaves]
        return to_list_array(
            segment_sums(lengths, ids != _NO_PART), ids[ids != _NO_PART]
        )

    def _merge(self, parts: np.ndarray, depth: int) -> None:
        """Apply BPE merges in place to pieces padded to 2 ** ``depth`` leaves, each with at least one padding leaf.

        On return, each token id is stored at the position of its first byte. The trailing padding separates
        the pieces, and the last padding leaf wraps around to precede the first piece.
        """
        leaves = np.arange(len(parts))
        prev_leaf = np.roll(leaves, 1)
        next_leaf = np.roll(leaves, -1)

        def get_pair_keys(left: np.ndarray) -> np.ndarray:
            ranks = self.pair_ranks[
                self.pairs.get_indexer(parts[left] << 32 | parts[next_leaf[left]])
            ]
            return ranks << _POSITION_BITS | left

        levels = [get_pair_keys(leaves)]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        roots = levels[-1]
        min_active_trees = _MERGES_PER_STEP if depth > _SHALLOW_DEPTH else 1
        while len(best_pairs := roots[roots < _NO_PAIR]) >= min_active_trees:
            left = best_pairs & 2**_POSITION_BITS - 1
            right = next_leaf[left]
            parts[left], parts[right] = best_pairs >> _POSITION_BITS, _NO_PART
            next_leaf[left] = next_leaf[right]
            prev_leaf[next_leaf[left]] = left

            active_leaves = np.concatenate([prev_leaf[left], left])
            levels[0][active_leaves], levels[0][right] = (
                get_pair_keys(active_leaves),
                _NO_PAIR,
            )
            nodes = np.concatenate([active_leaves, right])
            for child_level, parent_level in pairwise(levels):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys
        if len(best_pairs):
            self._merge_singly(*map(memoryview, [parts, prev_leaf, next_leaf, *levels]))

    def _merge_singly(
        self,
        parts: memoryview,
        prev_leaf: memoryview,
        next_leaf: memoryview,
        *levels: memoryview,
    ) -> None:
        """Apply the remaining merges one at a time. Updates stop propagating at the first unchanged ancestor."""
        ranks = self._ranks_by_pair
        roots = levels[-1]
        level_pairs = list(pairwise(levels))

        def update(node: int) -> None:
            rank = ranks.get(parts[node] << 32 | parts[next_leaf[node]], _NO_RANK)
            levels[0][node] = min_key = rank << _POSITION_BITS | node
            for child_level, parent_level in level_pairs:
                if (sibling := child_level[node ^ 1]) < min_key:
                    min_key = sibling
                node >>= 1
                if parent_level[node] == min_key:
                    return
                parent_level[node] = min_key

        for tree in range(len(roots)):
            while roots[tree] < _NO_PAIR:
                rank, left = divmod(roots[tree], 2**_POSITION_BITS)
                right = next_leaf[left]
                parts[left], parts[right] = rank, _NO_PART
                next_leaf[left] = next_leaf[right]
                prev_leaf[next_leaf[left]] = left
                for leaf in (right, prev_leaf[left], left):
                    update(leaf)

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))


def _concat_lists(group_sizes: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each consecutive group of lists into a single list."""
    return to_list_array(segment_sums(group_sizes, get_lengths(lists)), lists.flatten())


def bpe_encode(text: Column | str, codec: ByteCodec) -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
    return chunked_udf(codec.encode, "array<int>", CHUNK_BYTES // 2)(
        sanitise_text(text)
    )


def bpe_decode(token_ids: Column | str, codec: ByteCodec) -> Column:
    """Decode token ids to bytes, which may contain partial characters. Return null if any id is null or unknown."""
    return chunked_udf(codec.decode, "binary")(token_ids)


def with_round_trip(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add the ``token_ids`` of ``text`` and the bytes ``decoded`` from them, using a single Python UDF.

    Null text is treated as empty, and text is never truncated. Among pairs of equal rank, the leftmost merges
    first. All rows are preserved, including duplicates, and empty input yields empty output. Existing
    ``token_ids`` and ``decoded`` columns are overwritten.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    temp_col = unique_column_name(docs, "round_trip")
    result = chunked_udf(
        round_trip, "token_ids array<int>, decoded binary", CHUNK_BYTES // 2
    )(sanitise_text())
    fields = {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)
