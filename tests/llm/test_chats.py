from __future__ import annotations

import random

from modelyard.llm import jobs
from modelyard.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, group_by_key

# All chat turns in this module are synthetic test data.
HISTORY = [
    ("system", "Be brief."),
    ("user", "Hi 😀"),
    ("assistant", "Héllo"),
    ("user", "Bye"),
    ("assistant", ""),
]
BRACKET_TEMPLATE = ChatTemplate("[", "]", "$", " ")


def make_turn_rows(
    conv_id: int | None, turns: list[tuple], first: int = 0
) -> list[tuple]:
    return [(conv_id, turn_no, *turn) for turn_no, turn in enumerate(turns, first)]


def test_removes_prefix_and_duplicate_conversations(spark):
    branch = [*HISTORY[:2], ("assistant", "Hey")]
    rows = [
        row
        for length in range(1, 6)
        for row in make_turn_rows(length, HISTORY[:length])
    ]
    rows += (
        make_turn_rows(6, HISTORY, first=70_000 - 4_467)
        + make_turn_rows(7, branch)
        + make_turn_rows(8, HISTORY[1::-1])
    )
    rows += make_turn_rows(9, [("user", "Be brief.")])
    rows += make_turn_rows(10, [("user", "again")] * 2) + make_turn_rows(
        11, [("user", "again")] * 4
    )
    expected = [(5, 5, 2), (7, 3, 1), (8, 2, 1), (9, 1, 1), (11, 4, 1)]
    assert_rows_equal(
        find_maximal_conversations(table(spark, "conversations", rows)), expected
    )


def test_returns_one_row_per_maximal_conversation_regardless_of_turn_numbering(spark):
    rng = random.Random(0)
    logs = {
        conv_id: rng.choices(HISTORY[1:4], k=rng.randint(1, 6))
        for conv_id in range(400)
    }
    turn_ranges = [range(-1, 9), range(1023, 1033), range(10**12, 10**13, 10**9)]
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in logs.items()
        for turn_no, turn in zip(rng.choice(turn_ranges), turns)
    ]
    expected = [
        (
            min(ids),
            len(turns),
            len(ids),
            "".join(f"[{role}]{text}$ " for role, text in turns),
        )
        for turns, ids in group_by_key(
            logs, lambda conv_id: tuple(logs[conv_id])
        ).items()
        if not any(
            len(other) > len(turns) and tuple(other[: len(turns)]) == turns
            for other in logs.values()
        )
    ]
    assert len(expected) < len(logs) / 2
    assert_rows_equal(
        format_chats(table(spark, "conversations", rows), BRACKET_TEMPLATE).drop(
            "learned_spans"
        ),
        expected,
    )


def test_job_renders_every_conversation_with_learned_spans(spark, corpus):
    sorted_turns = sorted(corpus.rows("conversations"), key=lambda row: row["turn"])
    conversations = group_by_key(sorted_turns, lambda row: row["conv_id"])
    result = jobs.chat_training_texts(spark, corpus.path).collect()
    assert sorted(row.conv_id for row in result) == sorted(conversations)
    for row in result:
        turns = conversations[row.conv_id]
        assert row.text == "".join(
            f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n" for turn in turns
        )
        responses = [
            turn["text"] + "<|im_end|>" for turn in turns if turn["role"] == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.learned_spans] == responses


def test_handles_null_and_duplicate_turns_and_splits_long_conversations(spark):
    long_text = "😀" * 300_000
    rows = [
        (1, None, None, "x"),
        (1, 1, "user", None),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
    ]
    rows += make_turn_rows(None, HISTORY) + make_turn_rows(
        2, [("user", long_text), ("assistant", "é"), ("assistant", "more")]
    )
    result = format_chats(
        with_conflicting_columns(table(spark, "conversations", rows)),
        BRACKET_TEMPLATE,
        turns_per_part=2,
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 0, 3, 1, "[unknown]x$ [assistant]tie$ ", [(23, 27)]),
        (1, 1, 3, 1, "[user]$ ", []),
        (2, 0, 3, 1, f"[user]{long_text}$ [assistant]é$ ", [(300_019, 300_021)]),
        (2, 1, 3, 1, "[assistant]more$ ", [(11, 16)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, "conversations", [])).count() == 0
