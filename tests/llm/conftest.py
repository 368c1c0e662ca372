from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_words


@pytest.fixture(scope="session")
def corpus(new_dataset):
    """Return the base corpus tables, extended with edge-case texts and one very long document."""
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(0), 60_000))]
    rows = [{"doc_id": 10**12 + i, "text": text} for i, text in enumerate(texts)]
    return (
        new_dataset()
        .add_given("documents", "labels", "embeddings", "conversations")
        .add("documents", rows)
    )
