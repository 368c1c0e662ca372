"""Find and redact credentials in texts. Runs entirely in the JVM.

A trigram index selects the candidate documents for each rule, and the rule's regular expression
runs only on those. A rule without required trigrams runs on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import let, evaluate_once, array_slice
from modelyard.llm.columns import prefix_sums, unique_column_name, sanitise_text
from modelyard.llm.trigrams import (
    MATCH_ALL,
    posting_bit,
    posting_block,
    find_candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from modelyard.plans.sizing import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Capture ``group`` is the secret and must end where the match ends.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``least_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}KEY-----",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abpr]-[A-Za-z0-9-]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of (start, rule, end, kind, secret_start) structs, to rows of (doc_id, text).

    ``start`` and ``end`` (exclusive) are the zero-based code point offsets of the full match, and the secret itself
    begins at ``secret_start``. The array is sorted by ``start``, then by ``rule``, the position in ``rules``.
    Matches of different rules may overlap. ``index`` may be a stored ``build_trigram_index`` result for ``docs``.

    A null or empty text has no secrets, and texts are never truncated. Every row is preserved and gets the
    secrets of its own text, even if its id is null or duplicated. An existing ``secrets`` column is overwritten.
    Empty input yields empty output.
    """
    return _with_secrets(docs, "secrets", rules, index)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text``, or each run of overlapping secrets, with ``mark``. Nothing else is modified.

    Null and empty texts are unchanged, and texts of any length are scanned in full. Every row is preserved, even if
    its id is null or duplicated. Empty input yields empty output.
    """
    secrets_col = unique_column_name(docs, "secrets")
    redacted = F.when(
        F.size(secrets_col) > 0, _redact_text(sanitise_text(), F.col(secrets_col), mark)
    ).otherwise(F.col("text"))
    return (
        _with_secrets(docs, secrets_col, rules, None)
        .withColumn("text", redacted)
        .drop(secrets_col)
    )


def _with_secrets(
    docs: DataFrame,
    output_col: str,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
) -> DataFrame:
    if not rules:
        raise ValueError("there must be at least one rule")
    block_col = unique_column_name(docs, "block")
    masks_col = unique_column_name(docs, "masks")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = docs
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        blocks = find_candidate_blocks(index, list(queries.values())).toDF(
            block_col, masks_col
        )
        df = docs.withColumn(block_col, posting_block(F.col("doc_id"))).join(
            broadcast_if_small(blocks), block_col, "left"
        )

    doc_bit = posting_bit(F.col("doc_id"))
    is_candidate = {
        rule: F.col(masks_col)[i].bitwiseAND(doc_bit) != 0
        for i, rule in enumerate(queries)
    }
    spans_per_rule = [
        F.when(
            is_candidate.get(rule, F.lit(True)),
            _match_spans(sanitise_text(), rule, rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_per_rule))))
    return df.withColumn(output_col, evaluate_once(sorted_spans)).drop(
        block_col, masks_col
    )


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans, or null if nothing matches. Offsets are prefix sums of the gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def string_lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, F.length).alias(name)

    def build_span(segment: Column, end: Column) -> Column:
        fields = {
            "start": end - segment.matched,
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
            "secret_start": end - segment.secret,
        }
        return F.when(
            segment.secret >= rule.least_length,
            F.struct(*[value.alias(key) for key, value in fields.items()]),
        )

    def build_spans(segments: Column) -> Column:
        ends = prefix_sums(
            F.transform(segments, lambda segment: segment.gap + segment.matched)
        )
        return F.array_compact(F.zip_with(segments, ends, build_span))

    segments = F.arrays_zip(
        string_lengths(F.split(text, pattern), "gap"),
        string_lengths(F.regexp_extract_all(text, pattern, 0), "matched"),
        string_lengths(F.regexp_extract_all(text, pattern, rule.group), "secret"),
    )
    return F.when(text.rlike(rule.pattern), let(segments, build_spans))


def _redact_text(text: Column, secrets: Column, mark: str) -> Column:
    """Join the text outside all secrets with ``mark``.

    That text is exactly the ranges between the n-th smallest end and the (n + 1)-th smallest start.
    """
    ends = F.array_prepend(F.sort_array(secrets["end"]), 0)
    starts = F.array_append(F.sort_array(secrets["secret_start"]), F.length(text))
    gaps = F.filter(
        F.arrays_zip(ends.alias("start"), starts.alias("end")),
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(secrets)),
    )
    unredacted_parts = let(
        F.split(text, ""),
        lambda characters: F.transform(
            gaps,
            lambda gap: F.array_join(
                array_slice(characters, gap["start"], gap["end"]), ""
            ),
        ),
    )
    return F.array_join(unredacted_parts, mark)
