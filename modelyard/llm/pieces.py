"""Split texts at byte-level pre-tokenization boundaries, so that each distinct word is encoded only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from modelyard.llm.batches import get_lengths, lengths_to_offsets

# Pre-tokenization pattern that GPT-2 style tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_before_whitespace(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts before each space or line feed that follows a visible character.

    Returns the number of pieces per text and the dictionary-encoded pieces. No match of ``SPLIT_PATTERN`` spans or
    looks ahead across such a boundary, so the pieces produce the same matches as the full text. No split is made
    where classifying the preceding character would take more than two bytes.
    """
    text_offsets = lengths_to_offsets(get_lengths(texts))
    content = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    data = np.frombuffer(content, np.uint8)
    space_positions = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    # Two-byte UTF-8 characters with a lead byte from C3 to DF are never whitespace.
    follows_visible = (prev_byte > ord(" ")) & (prev_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[space_positions[follows_visible]] = True
    piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(content)
    )
    return (
        np.diff(piece_offsets.searchsorted(text_offsets.astype(np.int32))),
        pieces.dictionary_encode(),
    )


def keep_unsplit(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text as a single piece, for tokenizers whose split boundaries are unknown."""
    return np.ones(len(texts), np.int64), texts.dictionary_encode()
