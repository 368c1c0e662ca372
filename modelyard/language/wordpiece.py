"""WordPiece tokenisation using greedy longest-match-first lookup."""

from __future__ import annotations

import string
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import pad
from modelyard.functions.arrow_udfs import batch_udf
from modelyard.functions.strings import WHITE_SPACE
from modelyard.operators.scoring import MAX_FEATURES, broadcast_model
from modelyard.plans.sizing import collect_bounded

SEQUENCE_LENGTH = 64
MAX_WORD_LENGTH = 100
CONTINUATION_PREFIX = "##"

_LETTER, _SPACE, _PUNCTUATION, _ACCENT = range(4)
_NUM_CODE_POINTS = sys.maxunicode + 1
_NO_TOKEN = -1


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category.startswith("P") or character in string.punctuation:
        return _PUNCTUATION
    if category == "Mn":
        return _ACCENT
    return _SPACE if character in WHITE_SPACE else _LETTER


def _find_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the text and strip accents, then return its code points and each word's start and stop offsets."""
    codes = np.frombuffer(
        unicodedata.normalize("NFD", text.lower()).encode("utf-32-le"), np.uint32
    )
    dict_encoded = pa.array(codes).dictionary_encode()
    char_types = np.array(
        [_classify_character(chr(code)) for code in dict_encoded.dictionary.to_pylist()]
    )[dict_encoded.indices.to_numpy()]
    codes = codes[char_types != _ACCENT]
    char_types = char_types[char_types != _ACCENT]
    is_letter = np.r_[False, char_types == _LETTER, False]
    is_boundary = ~(is_letter[:-1] & is_letter[1:])
    in_word = char_types != _SPACE
    return (
        codes,
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


class Vocabulary:
    """Token-to-id mapping, stored as an array-backed trie for vectorised batch tokenisation. Id 0 is padding."""

    def __init__(self, ids: dict[str, int]):
        self.unknown = ids["[UNK]"]
        self.start = ids["[CLS]"]
        self.end = ids["[SEP]"]
        prefixes = {
            token[:length]
            for token in (*ids, CONTINUATION_PREFIX)
            for length in range(len(token) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        # Each key encodes a node's parent and last character. This node order keeps the keys sorted for binary search.
        self._keys = np.array(
            [
                (
                    nodes[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                    if prefix
                    else -1
                )
                for prefix in nodes
            ]
        )
        self._tokens = np.array(
            [ids.get(prefix, _NO_TOKEN) for prefix in nodes], np.int32
        )
        self._first_root = nodes[""]
        self._later_root = nodes[CONTINUATION_PREFIX]

    @classmethod
    def from_table(cls, weights: DataFrame, name: str) -> Vocabulary:
        """Load the features of model ``name`` from a weights table, using ``feature_no`` as the token id."""
        features = weights.filter(
            (F.col("model") == name) & (F.col("feature_no") >= 0)
        ).select("feature", "feature_no")
        table = collect_bounded(features, MAX_FEATURES, f"the vocabulary of {name!r}")
        if not table.num_rows:
            raise LookupError(f"no vocabulary for model {name!r}")
        return cls(
            dict(zip(table["feature"].to_pylist(), table["feature_no"].to_pylist()))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Each distinct whitespace-delimited chunk is tokenised once per batch."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_encoded = chunks.flatten().dictionary_encode()
        codes, starts, stops = _find_words(
            " ".join(["", *dict_encoded.dictionary.to_numpy(zero_copy_only=False), ""])
        )
        token_starts, ids = self._cut(codes, starts, stops)
        chunk_offsets = token_starts.searchsorted(
            np.flatnonzero(codes == ord(" "))
        ).astype(np.int32)
        ids_per_chunk = pa.ListArray.from_arrays(chunk_offsets, ids).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(chunks.offsets), ids_per_chunk.values
        )

    def _cut(
        self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and ids of all subwords, in order. Overlong or unmatched words map to [UNK]."""
        token_at = np.full(len(codes), _NO_TOKEN, np.int32)
        is_unknown = stops - starts > MAX_WORD_LENGTH
        active_words = np.flatnonzero(~is_unknown)
        offsets = starts[~is_unknown]
        root = self._first_root
        while len(active_words):
            tokens, ends = self._longest_tokens(
                codes, offsets, stops[active_words], root
            )
            token_at[offsets] = tokens
            is_unknown[active_words[tokens == _NO_TOKEN]] = True
            has_more = (tokens != _NO_TOKEN) & (ends < stops[active_words])
            active_words = active_words[has_more]
            offsets = ends[has_more]
            root = self._later_root

        token_starts = np.flatnonzero(token_at != _NO_TOKEN)
        token_at[
            token_starts[is_unknown[starts.searchsorted(token_starts, "right") - 1]]
        ] = _NO_TOKEN
        token_at[starts[is_unknown]] = self.unknown
        token_starts = np.flatnonzero(token_at != _NO_TOKEN)
        return token_starts, token_at[token_starts]

    def _longest_tokens(
        self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray, root: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and end offset of each span's longest prefix match, searching from ``root``."""
        tokens = np.full(len(starts), _NO_TOKEN)
        ends = starts.copy()
        active = np.arange(len(starts))
        offsets = starts
        nodes = np.full(len(starts), root)
        while len(active):
            keys = nodes * _NUM_CODE_POINTS + codes[offsets]
            nodes = self._keys.searchsorted(keys, "right") - 1
            offsets = offsets + 1
            is_match = self._keys[nodes] == keys
            is_token = is_match & (self._tokens[nodes] != _NO_TOKEN)
            tokens[active[is_token]], ends[active[is_token]] = (
                self._tokens[nodes[is_token]],
                offsets[is_token],
            )
            has_more = is_match & (offsets < stops[active])
            active = active[has_more]
            offsets = offsets[has_more]
            nodes = nodes[has_more]
        return tokens, ends


def token_ids(vocabulary: Vocabulary, text: Column) -> Column:
    """Tokenise text into an array of token ids. Null text yields an empty array."""
    broadcast_vocab = broadcast_model(vocabulary)
    return batch_udf(lambda texts: broadcast_vocab.value.encode(texts), "array<int>")(
        text
    )


def add_special_tokens(vocabulary: Vocabulary, ids: Column) -> Column:
    """Wrap the ids in the [CLS] and [SEP] tokens."""
    return F.concat(
        F.array(F.lit(vocabulary.start)), ids, F.array(F.lit(vocabulary.end))
    )


def truncate_head_and_tail(ids: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Truncate ids to fit ``length`` with two special tokens, taking 1/4 from the head and 3/4 from the tail."""
    head, tail = length // 4 - 1, 3 * length // 4 - 1
    return F.when(
        F.size(ids) > length - 2,
        F.concat(F.slice(ids, 1, head), F.slice(ids, -tail, tail)),
    ).otherwise(ids)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Replace ``text`` with token counts and ``input_ids``, padded to ``length`` but never truncated."""
    ids = F.col("ids")
    return documents.withColumn("ids", token_ids(vocabulary, F.col("text"))).select(
        *documents.drop("text").columns,
        F.size(ids).alias("tokens"),
        (F.size(ids) - F.size(F.array_remove(ids, vocabulary.unknown))).alias(
            "unknown"
        ),
        pad(add_special_tokens(vocabulary, ids), length).alias("input_ids"),
    )
