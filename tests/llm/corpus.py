"""Test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import TABLES
from modelyard.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Two words",
    "two\tWORDS\n",
    "12345 !!!",
    "It's  \n\n they'RE\u00a0 here\u2003 x\x1c y\x85 z  ",
    "naïve café É é ß İ 日本語の文章 😀😀 a\u0301 \x00 \u2028 end",
    "before <|endoftext|> after<|endoftext|>",
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id size cells digest component block masks secrets identity copies group weight score predicted lang_pred guess "
    "round_trip token_ids decoded content row n_tokens vector norm part depth high low position"
).split()


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with the named input table's schema. Omitted columns are null."""
    return create_literal_df(spark, rows, TABLES[name]).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
