from __future__ import annotations

import csv
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.language import jobs
from modelyard.language.phrases import SENTIMENTS
from modelyard.language.wordpiece import Vocabulary
from modelyard.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    group_by_key,
    read_json_lines,
    get_latest_export_dir,
    softmax,
    to_tuples,
    write_files,
)
from tests.texts import ReferenceSentimentModel, split_sentences, trim

# Synthetic lines and texts, many of them deliberately malformed.
EDGE_CASE_FILES = {
    "bank/odd/sentences.txt": [
        "A grew .@positive",
        "No dot@negative",
        "@@@",
        "@a",
        "a.@",
        "a.@b.@c",
        " \xa0",
        "x😀@ y",
        "é\x85",
        'a\t"b".@c',
    ],
    "labelled/odd/train.csv": [
        '\ttext\t"la\tbel"\tagree',
        '0\t"a\t""b"""\tpositive\t0.50',
        '1\ta"b"\t""\t1e0',
        '2\t"open\tneutral',
        '3\t"early"end\tneutral',
        "4\ta\tneutral\t1\t",
        "",
        " ",
        "\t\t\t",
        "5\ta\tPositive\t0.66f",
        '6\t"' + 'a ""' * 20_000 + '"\tneutral\t.75',
        *(f"7\t{'a ' * (count - 1)}!\tneutral" for count in (61, 62, 63)),
    ],
    "labelled/odd/my-validation.csv": ["\ttext\tlabel"],
    "labelled/odd/validation.csv": [
        "\ttext\tlabel",
        "0\t\tneutral",
        "1\ta\tneutral\t1",
    ],
}
EDGE_CASE_TEXTS = [
    None,
    " \n",
    "One.Two. Three!\xa0Four?\N{LINE SEPARATOR}. . Seven.\x1c Eight",
    "ÉA\N{COMBINING ACUTE ACCENT} İ $5+a «a»—😀 a\x00a \N{COMBINING ACUTE ACCENT} [CLS] ##a",
    "a" * 100 + " " + "a" * 101,
]


@pytest.fixture(scope="module")
def data(new_dataset):
    lines = [
        {"path": path, "line_no": 3 + 40_000 * n, "line": line}
        for path, file_lines in EDGE_CASE_FILES.items()
        for n, line in enumerate(file_lines)
    ]
    dataset = (
        new_dataset()
        .add_given("phrase_lines", "documents", "model_weights")
        .add("phrase_lines", lines)
    )
    return dataset.add(
        "documents",
        [{"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)],
    )


@pytest.fixture(scope="module")
def model(data) -> ReferenceSentimentModel:
    return ReferenceSentimentModel(data)


@pytest.fixture(scope="module")
def files(data) -> dict:
    return group_by_key(
        sorted(to_tuples(data.table("phrase_lines"))), lambda row: row[0]
    )


def parse_tsv_line(line: str) -> list[str]:
    try:
        return next(csv.reader([line], delimiter="\t", strict=True))
    except csv.Error:
        return []


@pytest.fixture(scope="module")
def examples(files) -> list[tuple]:
    rows = []
    for path, ((_, _, header), *lines) in files.items():
        phase = "eval" if path.endswith("/validation.csv") else "train"
        valid_rows = [
            (line_no, fields)
            for _, line_no, line in lines
            if 0 < len(fields := parse_tsv_line(line)) <= len(parse_tsv_line(header))
        ]
        for row_number, (line_no, fields) in enumerate(
            valid_rows if path.startswith("labelled/") else (), 1
        ):
            rows.append(
                (
                    path,
                    line_no,
                    phase,
                    f"{phase}-{row_number}",
                    *[field or None for field in (fields + [""] * 3)[1:4]],
                )
            )
    return rows


def read_delimited(
    directory: str, header: list[str], delimiter: str = "\t"
) -> list[list]:
    rows = []
    for file in Path(directory).rglob("part-*"):
        with file.open(newline="") as stream:
            actual_header, *data_rows = csv.reader(stream, delimiter=delimiter)
        assert actual_header == header
        rows += [[field or None for field in row] for row in data_rows]
    return rows


@pytest.mark.usefixtures("many_partitions")
def test_phrase_bank_is_parsed_and_split_into_exact_sizes(spark, data, files, output):
    lines = [
        (path, n, re.split("(?s).@", trim(line)))
        for path in files
        if path.startswith("bank/")
        for _, n, line in files[path]
        if trim(line)
    ]
    valid_rows = [
        (path, n, *[field or None for field in (fields + [""])[:2]])
        for path, n, fields in lines
        if len(fields) <= 2
    ]
    rows = to_tuples(jobs.phrase_bank_split(spark, data.path, output))
    assert_rows_equal([row[:4] for row in rows], valid_rows)
    for file_rows in group_by_key(rows, lambda row: row[0]).values():
        split_sizes = Counter(row[4] for row in file_rows)
        test_size = math.ceil(len(file_rows) / 5)
        assert (split_sizes["test"], split_sizes["validation"]) == (
            test_size,
            math.ceil((len(file_rows) - test_size) / 10),
        )
    assert len(read_json_lines(f"{output}/rejected")) == len(lines) - len(valid_rows)
    assert_rows_equal(
        read_delimited(
            get_latest_export_dir(f"{output}/sets"), ["index", "text", "label"]
        ),
        [(str(n), *fields) for _, n, *fields in valid_rows],
    )


def test_reads_latin_1_phrase_bank_file_from_path(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"bank.txt": "Café grew .@positive\r\n\r\nFell.@negative".encode("latin-1")},
    )
    result_df = jobs.phrase_bank_split(
        spark, "unused", files=f"{root}/bank.txt"
    ).select("line_no", "text", "label")
    assert_rows_equal(
        result_df, [(0, "Café grew ", "positive"), (2, "Fell", "negative")]
    )


def test_labelled_examples_match_strict_csv_reader_and_round_trip(
    spark, data, examples, output
):
    assert_rows_equal(jobs.labelled_examples(spark, data.path, output), examples)
    cleaned = [(str(int(row[3].partition("-")[2]) - 1), *row[4:]) for row in examples]
    assert_rows_equal(
        read_delimited(
            get_latest_export_dir(f"{output}/cleaned"),
            ["index", "text", "label", "agree"],
        ),
        cleaned,
    )
    reloaded_df = jobs.labelled_examples(
        spark, "unused", files=get_latest_export_dir(f"{output}/cleaned")
    )
    assert_rows_equal(
        reloaded_df.select("text", "label", "agree"), [row[4:] for row in examples]
    )


def test_features_are_padded_to_fixed_length_with_encoded_labels(
    spark, data, examples, model, output
):
    def encode_agreement(text: str | None) -> int:
        try:
            return [0.5, 0.66, 0.75, 1].index(float(text or "")) + 1
        except ValueError:
            return 0

    label_ids = {None: 9090, "positive": 0, "negative": 1, "neutral": 2}
    expected = []
    for path, line_no, _, guid, text, label, agreement in examples:
        if label in label_ids:
            ids = model.inputs(text)
            padding = [0] * (64 - len(ids))
            expected.append(
                (
                    path,
                    line_no,
                    guid,
                    ids + padding,
                    [1] * len(ids) + padding,
                    [0] * 64,
                    label_ids[label],
                    encode_agreement(agreement),
                )
            )
    assert_rows_equal(jobs.sentiment_features(spark, data.path, output), expected)
    assert len(read_json_lines(f"{output}/unknown_labels")) == len(examples) - len(
        expected
    )


def test_computes_class_weights_and_reports_missing_classes(
    spark, data, examples, output
):
    expected = [
        (
            path,
            label,
            count := sum(row[5] == label for row in rows),
            len(rows),
            len(rows) / count if count else None,
        )
        for path, rows in group_by_key(
            (row for row in examples if row[2] == "train"), lambda row: row[0]
        ).items()
        for label in SENTIMENTS
    ]
    assert_rows_equal(jobs.sentiment_class_weights(spark, data.path, output), expected)
    assert_rows_equal(
        [row.values() for row in read_json_lines(f"{output}/missing_classes")],
        [row[:2] for row in expected if not row[2]],
    )


@pytest.mark.usefixtures("many_partitions")
def test_training_batches_are_shuffled_and_evaluation_batches_are_not(
    spark, data, examples
):
    rows = sorted(to_tuples(jobs.training_batch_order(spark, data.path)))
    assert [row[:3] for row in rows] == [row[:3] for row in examples]
    for file_rows in group_by_key(rows, lambda row: row[0]).values():
        positions = [row[3] for row in file_rows]
        sequential = list(range(len(file_rows)))
        assert sorted(positions) == sequential and (positions == sequential) == (
            file_rows[0][2] == "eval"
        )
        assert all(
            row[4:] == (row[3] // 64, math.ceil(len(file_rows) / 64))
            for row in file_rows
        )


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(model.ids)


@settings(deadline=None, database=None, max_examples=300)
@given(draws=st.data())
def test_batch_tokenization_matches_word_by_word_reference(model, vocabulary, draws):
    fragments = (
        st.sampled_from([token.removeprefix("##") for token in model.ids])
        | st.just(" ")
        | st.text(max_size=2)
    )
    texts = draws.draw(st.lists(st.none() | st.lists(fragments).map("".join)))
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(model.tokens, texts)
    )


def test_encodes_documents_without_truncation(spark, data, model):
    encoded = {
        row["doc_id"]: model.tokens(row["text"]) for row in data.rows("documents")
    }
    expected = [
        (doc_id, len(ids), ids.count(1), [2, *ids, 3] + [0] * (62 - len(ids)))
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(jobs.wordpiece_encode(spark, data.path), expected)


def test_scores_every_sentence(spark, data, model):
    expected = [
        (
            row["doc_id"],
            n,
            n // 5,
            sentence,
            p := model.probabilities(sentence),
            SENTIMENTS[p.argmax()],
            p[0] - p[1],
        )
        for row in data.rows("documents")
        for n, sentence in enumerate(split_sentences(row["text"]))
    ]
    assert_rows_equal(jobs.sentence_sentiment(spark, data.path), expected)


def test_scores_sentences_with_custom_model_and_writes_csv(spark, new_dataset, output):
    data = (
        new_dataset()
        .add_given("model_weights")
        .add("documents", [{"doc_id": 1, "text": 'A, "a".'}])
    )
    scores_df = jobs.sentence_sentiment(
        spark,
        data.path,
        lambda ids: np.outer((ids > 0).sum(axis=1), [0, 0.1, 0]),
        csv=output,
    )
    assert_rows_equal(
        scores_df.select("probabilities", "prediction"),
        [(softmax([0, 0.8, 0]), "negative")],
    )
    assert [row[:4] for row in read_delimited(output, scores_df.columns, ",")] == [
        ["1", "0", "0", 'A, "a".']
    ]


def test_evaluates_stored_model_per_validation_file(spark, data, examples, model):
    expected = []
    for path, rows in group_by_key(
        (row for row in examples if row[2] == "eval" and row[5] in SENTIMENTS),
        lambda row: row[0],
    ).items():
        labels, predictions = [row[5] for row in rows], [
            SENTIMENTS[model.probabilities(row[4]).argmax()] for row in rows
        ]
        correct = [
            label
            for label, prediction in zip(labels, predictions)
            if label == prediction
        ]
        expected += [
            (
                path,
                c,
                labels.count(c),
                predictions.count(c),
                correct.count(c),
                len(correct) / len(rows),
            )
            for c in SENTIMENTS
        ]
    assert_rows_equal(
        jobs.sentiment_model_evaluation(spark, data.path).drop(
            "precision", "recall", "f1"
        ),
        expected,
    )


def test_classifier_meets_accuracy_and_recall_thresholds_on_held_out_files(
    spark, large, output
):
    rows = jobs.sentiment_classifier_train(spark, large, output).collect()
    assert np.mean([row.prediction == row.label for row in rows]) >= 0.8
    assert all(
        np.mean([row.prediction == label for row in rows if row.label == label]) >= 0.6
        for label in SENTIMENTS
    )
    loss = np.mean(
        [-math.log(row.probabilities[SENTIMENTS.index(row.label)]) for row in rows]
    )
    assert_rows_equal(VersionedTable(spark, f"{output}/validation").read(), [(loss,)])
