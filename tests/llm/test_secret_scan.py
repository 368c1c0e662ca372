from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import jobs
from modelyard.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from modelyard.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE12345"
GITHUB = "ghp_" + "x" * 36
TEXTS_WITH_SECRETS = [
    f'😀é token = "{HEX}" and {ACCESS}',
    "PassWord:'abcdefgh' API_KEY=short apikey  =  12345678",
    "token=secret: swallowed-by-the-short-match",
    "to\u212aen=not-folded ſecret=not-folded",
    f"{HEX[1:]} {ACCESS[:-1]} {HEX}{HEX}G{HEX} AKIA{ACCESS}",
    f"{HEX} " * 3000 + "word " * 100_000 + "passwd=at-the-very-end",
]
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def holds(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(part, text) for part in query.parts)


def test_job_matches_full_regex_scan(spark, corpus, new_dataset):
    secret_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(TEXTS_WITH_SECRETS)
    ]
    dataset = (
        new_dataset()
        .add("documents", corpus.table("documents"))
        .add("documents", secret_rows)
    )
    expected = []
    for row in dataset.rows("documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(jobs.document_secrets(spark, dataset.path), expected)


def test_trigram_query_reflects_regex_structure():
    assert build_trigram_query("AKIA[A-Z]+") == TrigramQuery(True, ("aki", "kia"))
    assert build_trigram_query("ab[cd]") == TrigramQuery(
        False, (TrigramQuery(True, ("abc",)), TrigramQuery(True, ("abd",)))
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|x",
        "(abc)?",
        "(abc)*",
        "a.c",
        "(?!abc)",
        r"\p{Alpha}abc",
        "ab[c[d]]",
        "ab[^c]",
        "abé",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        r"gh[opsur]_\d",
        "a(bc|de+)f(ghi)+j?kl",
        r"^ab\b-[c-e]{2}xyz|[1-3][4-6][7-9][ab]c",
    ],
)
@settings(deadline=None, derandomize=True, database=None, max_examples=40)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert build_trigram_query(pattern) != MATCH_ALL and holds(
        build_trigram_query(pattern), text
    )


def test_only_index_candidates_are_verified(spark):
    docs = table(spark, "documents", [(63, f"{ACCESS} {HEX}"), (62, f"{ACCESS} {HEX}")])
    findings_df = find_secrets(
        docs, index=build_trigram_index(docs.filter("doc_id = 63"))
    )
    assert_rows_equal(
        findings_df.select("doc_id", "secrets.kind"),
        [(63, ["access", "hex"]), (62, ["hex"])],
    )


def test_redaction_masks_only_secrets_and_preserves_edge_case_rows(spark):
    cases = [
        (1, f'😀 token = "{HEX}" é {ACCESS}', '😀 token = "#" é #'),
        (1, "a token of thanks", "a token of thanks"),
        (None, f"{GITHUB} secret=xx{HEX}yy{HEX}.", "# secret=#"),
        *[(2, HEX, "#")] * 2,
        (3, None, None),
        (4, "", ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [(doc_id, text) for doc_id, text, _ in cases])
    )
    expected = with_conflicting_columns(
        table(spark, "documents", [(doc_id, text) for doc_id, _, text in cases])
    )
    assert_rows_equal(redact_secrets(docs, mark="#"), expected.toArrow())


def test_handles_rules_without_trigrams_and_empty_input(spark):
    findings_df = find_secrets(
        table(spark, "documents", [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert findings_df.first().secrets == [(4, 0, 8, "pin", 4)]
    assert find_secrets(table(spark, "documents", [])).collect() == []
