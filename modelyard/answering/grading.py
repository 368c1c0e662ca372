"""Score predicted answers against gold answers using exact match and token F1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.strings import remove_ascii_punctuation

# Stop words ignored when comparing answers.
ARTICLES = ("a", "an", "the")


def tokenize_answer(text: Column) -> Column:
    """Split text into lower-cased tokens, removing ASCII punctuation and articles."""
    words = F.regexp_extract_all(
        remove_ascii_punctuation(F.lower(text)), F.lit(r"\P{IsWhite_Space}+"), 0
    )
    return F.filter(words, lambda word: ~word.isin(*ARTICLES))


def token_f1(left: Column, right: Column) -> Column:
    """Compute F1 from the multiset overlap of two token arrays. Two empty arrays score 1."""

    def count_occurrences(tokens: Column, token: Column) -> Column:
        return F.size(tokens) - F.size(F.array_remove(tokens, token))

    overlap = F.aggregate(
        F.array_intersect(left, right),
        F.lit(0),
        lambda acc, token: acc
        + F.least(count_occurrences(left, token), count_occurrences(right, token)),
    )
    return F.coalesce(
        F.try_divide(2 * overlap, F.size(left) + F.size(right)), F.lit(1.0)
    )


def score_answers(predictions: DataFrame) -> DataFrame:
    """Add ``has_answer``, ``exact`` and ``f1``, scoring each ``answer`` against its best match in the gold ``answers``."""
    gold_tokens = F.filter(
        F.transform("answers", tokenize_answer), lambda tokens: F.size(tokens) > 0
    )
    tokenised = predictions.withColumns(
        {"predicted": tokenize_answer(F.col("answer")), "golds": gold_tokens}
    )
    gold_tokens = F.when(F.size("golds") > 0, F.col("golds")).otherwise(
        F.array(F.array().cast("array<string>"))
    )
    score_columns = {
        "has_answer": F.size("answers") > 0,
        "exact": F.array_contains(gold_tokens, F.col("predicted")).cast("int"),
        "f1": F.array_max(
            F.transform(gold_tokens, lambda gold: token_f1(gold, F.col("predicted")))
        ),
    }
    return tokenised.withColumns(score_columns).drop("predicted", "golds")


def summarise_scores(scores: DataFrame) -> DataFrame:
    """Aggregate exact match and F1 percentages per file, for all, answerable and unanswerable questions."""
    segments = F.array(
        F.lit("all"), F.when(F.col("has_answer"), "has_answer").otherwise("no_answer")
    )
    return (
        scores.withColumn("segment", F.explode(segments))
        .groupBy("object_key", "segment")
        .agg(
            F.count("*").alias("total"),
            (100 * F.avg("exact")).alias("exact"),
            (100 * F.avg("f1")).alias("f1"),
        )
    )
