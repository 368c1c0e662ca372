"""Simple, unoptimized reference implementations of text processing for tests."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

from tests.support import Dataset, softmax

WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"


def trim(text: str) -> str:
    return re.sub(rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text)


def split_sentences(text: str | None) -> list[str]:
    return [
        sentence
        for sentence in map(
            trim, re.split(rf"(?<=[.!?])(?={WHITESPACE_PATTERN})", text or "")
        )
        if sentence
    ]


class ReferenceSentimentModel:
    """Reference implementation of the stored sentiment model that processes one character and one token at a time."""

    def __init__(self, data: Dataset):
        rows = [
            row
            for row in data.rows("model_weights")
            if row["model"] == "sentiment" and row["feature_no"] >= 0
        ]
        self.ids = {row["feature"]: row["feature_no"] for row in rows}
        self.bias, self.weights = data.weights("sentiment")

    def _pieces(self, word: str, prefix: str = "") -> list[int] | None:
        for end in range(len(word), 0, -1):
            if prefix + word[:end] in self.ids:
                suffix_ids = self._pieces(word[end:], "##")
                return (
                    None
                    if suffix_ids is None
                    else [self.ids[prefix + word[:end]], *suffix_ids]
                )
        return None if word else []

    def tokens(self, text: str | None) -> list[int]:
        normalized_chars = (
            c
            for c in unicodedata.normalize("NFD", (text or "").lower())
            if unicodedata.category(c) != "Mn"
        )
        spaced_text = "".join(
            (
                f" {c} "
                if unicodedata.category(c)[0] == "P"
                or ("!" <= c <= "~" and not c.isalnum())
                else c
            )
            for c in normalized_chars
        )
        words = filter(None, re.split(WHITESPACE_PATTERN, spaced_text))
        return [
            token_id
            for word in words
            for token_id in (len(word) <= 100 and self._pieces(word)) or [1]
        ]

    def inputs(self, text: str | None) -> list[int]:
        token_ids = self.tokens(text)
        return [
            2,
            *(token_ids[:15] + token_ids[-47:] if len(token_ids) > 62 else token_ids),
            3,
        ]

    def probabilities(self, sentence: str) -> np.ndarray:
        return softmax(self.bias + self.weights[self.inputs(sentence)].sum(axis=0))
