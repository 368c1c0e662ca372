"""Build training texts from chat logs that contain multiple snapshots of the same conversation.

A service that logs the full history with every request stores each conversation once per turn.
Training on every snapshot would overweight early turns, so only the longest snapshots are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import let
from modelyard.llm.columns import prefix_sums, sanitise_text, hash128
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import (
    RunningAggregate,
    running_count,
    with_running_aggregates,
)
from modelyard.plans.sizing import broadcast_if_small
from modelyard.plans.staging import stage

_TIEBREAK_COLUMNS = ("role", "digest")
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns are the training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for each conversation that is not a proper prefix of another.

    ``turns`` has the columns (conv_id, turn, role, text). Conversations are compared by their sequence of
    roles and texts, regardless of turn numbers. Duplicates collapse to the smallest id and are counted in
    ``n_copies``. See ``format_chats`` for how nulls, duplicate rows and ties are handled.
    """
    return _drop_prefix_conversations(_number_turns(_clean_turns(turns)))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each maximal conversation as one row of (conv_id, n_turns, n_copies, text, learned_spans).

    ``learned_spans`` holds the zero-based start and end code point offsets of each ``learned_role`` turn's text,
    including its end-of-turn marker. If conversations are too long for one row, set ``turns_per_part`` to emit
    that many consecutive turns per row with a zero-based ``part`` index. Concatenating the parts in order
    reproduces the full text.

    Rows with a null conv_id are dropped, and duplicate rows count once. A null turn number defaults to 0, a null
    role to ``unknown`` and a null text to the empty string. Ties on turn number are broken by role, then by the
    SHA-256 of the text. Text is never truncated or escaped. Other columns are ignored, and empty input yields
    empty output.
    """
    cleaned_df = _clean_turns(turns)
    numbered_df = _number_turns(cleaned_df)
    maximal_df = _drop_prefix_conversations(numbered_df)
    join_keys = ["conv_id"]
    group_keys = ["conv_id", "n_turns", "n_copies"]
    if turns_per_part is not None:
        parts_df = numbered_df.withColumn(
            "part", F.floor((F.col("depth") - 1) / turns_per_part)
        )
        maximal_df = join_lookup(parts_df, maximal_df, ["conv_id"])
        join_keys = ["conv_id", "turn", *_TIEBREAK_COLUMNS]
        group_keys.insert(1, "part")
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", *_TIEBREAK_COLUMNS, "text"))
    ).alias("turns")
    grouped_df = (
        cleaned_df.join(broadcast_if_small(maximal_df), join_keys)
        .groupBy(*group_keys)
        .agg(sorted_turns)
    )
    return grouped_df.withColumn("rendered", _render(F.col("turns"), template)).select(
        *group_keys, "rendered.*"
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.sha2(sanitise_text(), 256).alias("digest"),
        sanitise_text().alias("text"),
    )


def _number_turns(cleaned_df: DataFrame) -> DataFrame:
    """Drop the text, deduplicate turns and add ``depth``, each turn's one-based position in its conversation."""
    return with_running_aggregates(
        stage(cleaned_df.drop("text").distinct()),
        ["conv_id"],
        "turn",
        _TIEBREAK_COLUMNS,
        depth=running_count(),
    )


def _xor(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)).bitwiseXOR(F.coalesce(second, F.lit(0)))


def _drop_prefix_conversations(numbered_df: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    A prefix's hash is the running XOR of its turn hashes, each of which includes the turn's depth.
    """
    hashed_df = stage(
        numbered_df.select("conv_id", "depth", *hash128("depth", *_TIEBREAK_COLUMNS))
    )

    prefix_aggs = {
        f"earlier_{name}": RunningAggregate(
            F.col(name), F.bit_xor, _xor, inclusive=False
        )
        for name in _HASH_COLUMNS
    }
    later_turns_df = with_running_aggregates(
        hashed_df, ["conv_id"], "depth", **prefix_aggs
    ).filter(F.col("depth") > 1)
    prefixes_df = (
        later_turns_df.select(F.col("depth") - 1, *prefix_aggs)
        .toDF("n_turns", *_HASH_COLUMNS)
        .distinct()
    )
    return (
        hashed_df.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            *[F.bit_xor(name).alias(name) for name in _HASH_COLUMNS],
        )
        .groupBy(*prefixes_df.columns)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes_df, prefixes_df.columns, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.after_role)
        )
        return F.concat(
            header, turn.text, F.lit(template.end_of_turn + template.after_turn)
        )

    def get_learned_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_turn)
        start = end - len(template.end_of_turn) - F.length(turn.text)
        return F.when(
            turn.role == template.learned_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    def build_result(rendered_turns: Column) -> Column:
        spans = F.zip_with(
            turns, prefix_sums(F.transform(rendered_turns, F.length)), get_learned_span
        )
        return F.struct(
            F.array_join(rendered_turns, "").alias("text"),
            F.array_compact(spans).alias("learned_spans"),
        )

    return let(F.transform(turns, render_turn), build_result)
