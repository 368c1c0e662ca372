"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitise_text(text), F.lit(WORD_PATTERN)).cast("bigint")


def hash128(*cols: Column | str) -> list[Column]:
    """Return a 128-bit hash as two bigint columns, for cases where 64 bits would collide across billions of rows."""
    return [F.xxhash64(F.lit(name), *cols).alias(name) for name in ("high", "low")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda total, index: total
            + F.coalesce(F.get(acc, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)
