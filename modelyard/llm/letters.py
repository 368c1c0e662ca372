"""Helpers for converting texts to code point arrays and encoding the character n-grams within words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_TEXT = "\n"


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, lowercased code points of all texts, and the length of each text.

    Each text is terminated by ``END_OF_TEXT``, which is included in its length.
    """
    lowercased = pc.utf8_lower(texts)
    joined = END_OF_TEXT.join([*lowercased.to_numpy(zero_copy_only=False), ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(lowercased).to_numpy().astype(np.int64) + 1,
    )


def build_letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Build a boolean lookup table of Unicode letters, from 0 to the max of ``code_points`` and at least all ASCII."""
    return np.char.isalpha(
        np.arange(int(code_points.max(initial=127)) + 1, dtype="<u4").view("<U1")
    )


def encode_word_ngrams(symbols: np.ndarray, ngram_length: int, base: int) -> np.ndarray:
    """Encode the ``ngram_length`` symbols ending at each position as the digits of a 32-bit integer in ``base``.

    Symbol 0 marks a word boundary. An n-gram may end with a boundary, but never includes symbols before an earlier one.
    """
    multipliers = (symbols[:-1] != 0) * np.uint32(base)
    ngrams = symbols.astype(np.uint32)
    for _ in range(ngram_length - 1):
        np.add(ngrams[:-1] * multipliers, symbols[1:], out=ngrams[1:])
    return ngrams
