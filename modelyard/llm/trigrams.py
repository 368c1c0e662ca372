"""Trigram inverted index, and translation of regular expressions into Boolean queries against it.

A posting list is stored as one 64-bit mask per block of 64 document ids. Intersecting lists is then a
bitwise AND, and even a trigram that occurs in every document is distributed across all blocks, avoiding skew.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.columns import sanitise_text

_BLOCK_BITS = 6
# A subpattern that can match more strings than this is no longer tracked as an exact set of strings.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over ``parts`` (trigrams and subqueries): an AND if ``needs_all`` is true, otherwise an OR."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ({part} if isinstance(part, str) else part.trigrams())
        }

    def matching(self, postings: Column) -> Column:
        """Return the bitmask of a block's documents that satisfy the query, given its trigram-to-bitmask map."""
        masks = [
            (
                F.coalesce(F.try_element_at(postings, F.lit(part)), F.lit(0))
                if isinstance(part, str)
                else part.matching(postings)
            )
            for part in self.parts
        ]
        if self.needs_all:
            return reduce(
                lambda acc, mask: acc.bitwiseAND(mask), masks, F.lit(-1).cast("bigint")
            )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query over lower-cased trigrams that is satisfied by every text containing a match of ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that Java and Python
    interpret differently: nested or intersected character classes, and Java-only escapes.
    """
    try:
        if any(token in pattern for token in ("&&", r"\v")):
            return MATCH_ALL
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except syntax.error:
        return MATCH_ALL


def posting_block(doc_id: Column) -> Column:
    """Return a document's block id. Null ids are treated as 0; collisions can only add false-positive candidates."""
    return F.shiftright(F.coalesce(doc_id.cast("bigint"), F.lit(0)), _BLOCK_BITS)


def posting_bit(doc_id: Column) -> Column:
    bit_offset = (
        F.coalesce(doc_id.cast("bigint"), F.lit(0))
        .bitwiseAND(2**_BLOCK_BITS - 1)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[str] | None = None
) -> DataFrame:
    """Build postings (trigram, block, documents) for every three-byte sequence of each lower-cased ``text``.

    A full index is worth persisting if rules change often. For a single scan, pass the queries' trigrams
    as ``trigram_filter`` so that all others are dropped before the shuffle.
    """
    doc_id = F.col("doc_id")
    text_bytes = F.lower(sanitise_text()).cast("binary")
    texts = docs.select(
        posting_block(doc_id).alias("block"),
        posting_bit(doc_id).alias("bit"),
        text_bytes.alias("bytes"),
    )
    # Binary values can be sliced at any offset in constant time, whereas strings are rescanned from the start.
    positions = texts.select(
        "*",
        F.explode(
            F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
        ).alias("at"),
    )
    occurrences = positions.select(
        F.substring("bytes", F.col("at"), 3).cast("string").alias("trigram"),
        "block",
        "bit",
    )
    filtered = (
        occurrences
        if trigram_filter is None
        else occurrences.filter(F.col("trigram").isin(sorted(trigram_filter)))
    )
    return filtered.groupBy("trigram", "block").agg(F.bit_or("bit").alias("documents"))


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return (block, masks) for each block that matches any query, with one document bitmask per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "documents"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            F.array(*[query.matching(F.col("postings")) for query in queries]).alias(
                "masks"
            ),
        )
        .filter(F.exists("masks", lambda mask: mask != 0))
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | str]
) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts = tuple(part for part in parts if part != MATCH_ALL)
    return (
        parts[0]
        if len(parts) == 1 and isinstance(parts[0], TrigramQuery)
        else TrigramQuery(needs_all, parts)
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's analysis result, either its exact set of matching strings or a query, to a query."""
    if isinstance(known, TrigramQuery):
        return known
    return _combine_queries(
        False,
        (
            _combine_queries(True, (s[i : i + 3] for i in range(len(s) - 2)))
            for s in sorted(known)
        ),
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    conjuncts, exact_strings = [], {""}
    for result in (_analyse_node(*node) for node in nodes):
        if isinstance(result, TrigramQuery):
            conjuncts, exact_strings = [*conjuncts, _as_query(exact_strings), result], {
                ""
            }
        elif len(exact_strings) * len(result) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, _as_query(exact_strings)], result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _combine_queries(True, [*conjuncts, _as_query(exact_strings)])
        if conjuncts
        else exact_strings
    )


def _analyse_node(opcode, value) -> set[str] | TrigramQuery:
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else MATCH_ALL
    if opcode is syntax.RANGE:
        low, high = value
        return _analyse_alternation(
            [
                _analyse_node(syntax.LITERAL, code)
                for code in range(low, min(high, low + 128) + 1)
            ]
        )
    if opcode is syntax.IN:
        if (syntax.LITERAL, ord("[")) in value:
            raise syntax.error("Java may read this as a nested class")
        return _analyse_alternation([_analyse_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyse_alternation([_analyse_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeat, max_repeat, body = value
        if (min_repeat, max_repeat) == (0, 1):
            return _analyse_alternation([{""}, _analyse_sequence(body)])
        body_query = _as_query(_analyse_sequence(body))
        return body_query if min_repeat else MATCH_ALL
    # Anchors are zero-width. Any other node is assumed to match arbitrary text.
    return {""} if opcode is syntax.AT else MATCH_ALL


def _analyse_alternation(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    all_exact = all(isinstance(alternative, set) for alternative in alternatives)
    if (
        all_exact
        and len(exact_strings := set().union(*alternatives)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(False, map(_as_query, alternatives))
