from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm.byte_bpe import ByteCodec
from modelyard.llm.tables import BPE_RANKS, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal, to_tuples

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_processes_previous_stage_output(spark, corpus, new_dataset, output):
    input_rows = corpus.rows("documents")
    words = next(
        row["text"]
        for row in input_rows
        if row["lang"] and len(set((row["text"] or "").split())) > 500
    ).split()
    # The password is a fake test value.
    injected_texts = {
        -1: "qzxv kjqw " * 50,
        -2: " ".join(words[::-1]) + " password=made-up-1234",
        -3: " ".join(words[::2]),
    }
    injected_texts[-4] = injected_texts[-3] + " and"
    rows = [
        {"doc_id": doc_id, "text": text, "source": "src0"}
        for doc_id, text in injected_texts.items()
    ]
    dataset = (
        new_dataset().add("documents", corpus.table("documents")).add("documents", rows)
    )

    result = corpus_pipeline.run(spark, dataset.path, output).toArrow()
    (run_dir,) = Path(output).iterdir()
    stage_tables = [
        pq.read_table(run_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == COLUMNS for stage in stage_tables)
    filtered, deduped, redacted, mixed = (
        {row["doc_id"]: row for row in stage.to_pylist()} for stage in stage_tables
    )

    labelled_ids = {row["doc_id"] for row in input_rows if row["lang"] and row["text"]}
    assert -1 not in filtered and len(labelled_ids - filtered.keys()) <= 0.002 * len(
        labelled_ids
    )
    assert -3 in filtered and -3 not in deduped and -4 in deduped
    assert (
        len({row["text"] for row in deduped.values()})
        == len(deduped)
        > 0.8 * len(filtered)
    )
    assert redacted.keys() == deduped.keys() and redacted[-2]["text"].endswith(
        " password=[REDACTED]"
    )
    assert all(
        row["text"] == deduped[n]["text"] or "[REDACTED]" in row["text"]
        for n, row in redacted.items()
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row == redacted[n]
        for n, row in mixed.items()
    )

    copy_counts = Counter(stage_tables[-1]["doc_id"].to_pylist())
    assert (
        set(copy_counts.values()) == {1, 2}
        and Counter(result["doc_id"].to_pylist()) == copy_counts
    )
    texts = ByteCodec.from_file(resolve_tokenizer_path(BPE_RANKS)).decode(
        result["token_ids"].combine_chunks()
    )
    assert texts.cast(pa.string()).to_pylist() == [
        mixed[n]["text"] for n in result["doc_id"].to_pylist()
    ]
    assert all(result["round_trip_exact"].to_pylist())


def test_failed_run_resumes_after_last_completed_stage(
    spark, new_dataset, output, monkeypatch
):
    dataset = new_dataset().add("documents", [{"doc_id": 1, "text": "a"}])
    started_stages = []

    def make_append_stage(name, suffix):
        def transform(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, transform

    first_stage = make_append_stage("first", F.lit("b"))
    error_expr = F.raise_error("a stop made up for the test")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_append_stage("second", error_expr)],
    )
    with pytest.raises(Exception, match="a stop made up"):
        corpus_pipeline.run(spark, dataset.path, output, "nightly")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_append_stage("second", F.lit("c"))],
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, dataset.path, output, "nightly").select(
            "doc_id", "text"
        ),
        [(1, "abc")],
    )
    assert started_stages == ["first", "second", "second"]


def test_empty_input_returns_empty_token_table(spark, new_dataset, output):
    result = corpus_pipeline.run(spark, new_dataset().add("documents", []).path, output)
    assert "token_ids" in result.columns and result.isEmpty()


LONG_TEXT = "0 " * 200_000
# The password is a fake test value.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (51, LONG_TEXT, None, "s"),
    (53, "password=made-up-1234"),
]
EDGE_CASE_ROWS += [
    *[(50, "some fine story", "en")] * 2,
    (52, "story some fine", "en"),
    (54, "qzx", "en"),
]


@pytest.fixture
def staged(spark):
    """Return a helper that checks a stage handles empty input, then applies it to the edge-case rows."""

    def apply_stage(transform):
        assert transform(spark, table(spark, "documents", []), "").collect() == []
        docs = with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))
        return docs, transform(spark, docs, "")

    return apply_stage


def test_language_stage_keeps_only_edge_cases_corroborated_by_another_text(staged):
    docs, result = staged(corpus_pipeline.keep_known_languages)
    assert_rows_equal(result, docs.filter("doc_id IN (50, 52)").toArrow())


def test_deduplication_stage_drops_only_the_duplicate_from_edge_cases(staged):
    docs, result = staged(corpus_pipeline.keep_one_of_each_group)
    assert_rows_equal(result, docs.filter("doc_id IS DISTINCT FROM 5").toArrow())


def test_redaction_stage_changes_only_the_secret_in_edge_cases(staged):
    docs, result = staged(corpus_pipeline.remove_secrets)
    redacted_df = docs.replace("password=made-up-1234", "password=[REDACTED]", "text")
    assert_rows_equal(
        result, redacted_df.withColumn("n_chars", F.length("text")).toArrow()
    )


def test_mixing_stage_samples_long_text_once_or_twice_and_other_edge_cases_twice(
    staged,
):
    docs, result = staged(corpus_pipeline.mix_to_weights)
    copy_counts = Counter(to_tuples(result))
    assert result.columns == docs.columns and copy_counts.keys() == set(to_tuples(docs))
    assert all(
        count == 2 or (count, row[1]) == (1, LONG_TEXT)
        for row, count in copy_counts.items()
    )


def test_tokenization_stage_encodes_all_edge_cases(staged):
    docs, result = staged(corpus_pipeline.tokenise)
    tokenized = result.toArrow()
    texts = ByteCodec.from_file(resolve_tokenizer_path(BPE_RANKS)).decode(
        tokenized["token_ids"].combine_chunks()
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows_equal(
        pa.table({"doc_id": tokenized["doc_id"], "text": texts}), expected
    )
    assert tokenized["n_tokens"].to_pylist() == list(
        map(len, tokenized["token_ids"].to_pylist())
    )
    assert set(tokenized.column_names) ^ set(docs.columns) == {
        "text",
        "decoded",
        "round_trip_exact",
    }
    assert all(tokenized["round_trip_exact"].to_pylist())
