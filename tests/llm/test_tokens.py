from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import jobs
from modelyard.llm.byte_bpe import ByteCodec, bpe_decode, bpe_encode, with_round_trip
from modelyard.llm.pieces import SPLIT_PATTERN
from modelyard.llm.tables import BPE_RANKS, COUNTING_TOKENIZER, resolve_tokenizer_path
from modelyard.llm.token_counts import CACHE_SCHEMA, TokenCounter, count_tokens
from modelyard.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal

SPACES = [" ", " ", "\n", "\t", "\xa0", "\x85", "\x1c", "\u2003"]
FRAGMENTS = [*SPACES, "'", "s", "ll", "a", "é", "1", "!", "語", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    ),
    min_size=1,
)


def make_tiktoken_encoding(
    name: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec():
    return ByteCodec.from_file(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def encoding():
    return make_tiktoken_encoding(BPE_RANKS)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


@settings(deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_encode_and_count_match_reference_libraries(
    codec, encoding, counter, tokenizer, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "pattern"),
    [(BPE_RANKS, SPLIT_PATTERN), ("byte_bpe_multi_50k.tiktoken", r"[^.]+|\.")],
)
def test_merges_match_tiktoken_for_long_pieces_and_tied_pairs(name, pattern):
    rng = random.Random(0)
    texts = [
        char * length for char in "a! é" for length in (*range(1, 40), 255, 256, 1001)
    ]
    texts += ["".join(rng.choices("abenst日", k=5000)), *filter(None, EDGE_CASE_TEXTS)]
    expected = make_tiktoken_encoding(name, pattern).encode_ordinary_batch(
        texts, num_threads=1
    )
    assert (
        ByteCodec.from_file(resolve_tokenizer_path(name), pattern)
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_merges_match_tiktoken_for_batched_deep_trees_of_different_sizes(
    codec, encoding
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abenst", k=length))
        for length in (*range(1030, 2040, 50), 60_000)
    ]
    texts += ["a" * 30_001, " " * 5000, "=" * 4097]
    assert codec.encode(pa.array(texts)).to_pylist() == encoding.encode_ordinary_batch(
        texts, num_threads=1
    )


def test_round_trip_job_matches_tiktoken(spark, corpus, encoding):
    texts = {row["doc_id"]: row["text"] or "" for row in corpus.rows("documents")}
    ids = {doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id]))),
            sha256(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, corpus.path), expected)


def test_codec_handles_edge_case_rows_and_invalid_token_ids(spark, codec):
    docs_df = with_conflicting_columns(
        table(spark, "documents", [(None, None), (1, "Hi"), (1, "Hi")])
    )
    result_df = with_round_trip(docs_df, codec).select(
        "token_ids", "decoded", bpe_encode("text", codec), "round_trip"
    )
    assert_rows_equal(
        result_df, [([], b"", [], "clash"), *[([17250], b"Hi", [17250], "clash")] * 2]
    )
    assert with_round_trip(table(spark, "documents", []), codec).collect() == []

    decode_cases = [
        (None, None),
        ([], b""),
        ([17250, 0], b"Hi!"),
        ([0, None], None),
        ([-1], None),
        ([50256], None),
    ]
    ids_df = create_literal_df(spark, decode_cases, "ids array<int>")
    assert_rows_equal(ids_df.select("ids", bpe_decode("ids", codec)), decode_cases)


def test_token_count_job_matches_reference_tokenizer(spark, corpus, tokenizer):
    texts = {row["doc_id"]: row["text"] or "" for row in corpus.rows("documents")}
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in zip(texts, counts)
    ]
    assert_rows_equal(jobs.document_token_counts(spark, corpus.path), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_reuses_cached_counts_and_appends_only_distinct_misses(
    spark, counter, output, broadcast_bytes
):
    cache_dir = f"{output}/tokenizer={counter.version_digest()}"
    # Seed the cache with a deliberately wrong count to verify that cache hits are not re-encoded.
    create_literal_df(
        spark, [(bytes.fromhex(sha256("known")), 77)] * 2, CACHE_SCHEMA
    ).write.parquet(cache_dir)
    rows = [
        (1, "known"),
        (2, "new text"),
        (2, "new text"),
        (None, "new text"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    for _ in range(2):
        counts_df = count_tokens(
            docs_df, counter, output, broadcast_bytes=broadcast_bytes
        )
        assert_rows_equal(
            counts_df,
            [(1, 5, 77), (2, 8, 2), (2, 8, 2), (None, 8, 2), (2, 0, 0), (3, 0, 0)],
        )
        assert spark.read.parquet(cache_dir).count() == 4


def test_cache_is_partitioned_by_tokenizer(spark, output):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    docs_df = table(spark, "documents", list(enumerate(EDGE_CASE_TEXTS)))
    piece_bpe_path = resolve_tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    expected = {
        piece_bpe_path: sentencepiece.SentencePieceProcessor(
            model_file=piece_bpe_path
        ).encode(texts),
        word_bpe_path: tokenizers.Tokenizer.from_file(word_bpe_path).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for path, encodings in expected.items():
        counts_df = count_tokens(docs_df, TokenCounter.from_file(path), output)
        assert_rows_equal(
            counts_df.select("doc_id", "n_tokens"), enumerate(map(len, encodings))
        )


def test_count_tokens_returns_no_rows_for_empty_input(spark, counter, output):
    assert count_tokens(table(spark, "documents", []), counter, output).collect() == []
