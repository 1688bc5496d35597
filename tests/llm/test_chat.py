"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random

import pytest

from tests.llm.made_up import create_df, add_conflicting_columns
from tripmill.llm.chat import format_conversations, find_maximal_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.usefixtures("any_join_plan")
def test_snapshot_deduplication_matches_brute_force(spark):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 3
    chats = {
        conv_id: [(role, rng.choice("aab")) for role in roles[: rng.randint(1, 6)]]
        for conv_id in range(120)
    }
    chats[500] = [("user", str(i)) for i in range(250)]
    chats[499], chats[501] = chats[500][:170], chats[500][::-1][:2]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = []
    for conv_id, turns in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == turns]
        if conv_id == min(duplicate_ids) and not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in chats.values()
        ):
            parts = enumerate(range(0, len(turns), 100))
            expected += [
                (
                    conv_id,
                    part,
                    len(turns),
                    len(duplicate_ids),
                    render_chatml(*turns[start : start + 100]),
                )
                for part, start in parts
            ]
    formatted = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), turns_per_part=100
    )
    assert sorted(row[:5] for row in formatted.collect()) == sorted(expected)
    assert "Python" not in formatted._jdf.queryExecution().sparkPlan().toString()


def test_handles_edge_case_turns(spark):
    long_text = "é" * 300_000
    rows = [
        *[(1, 0, "user", "hi 😀")] * 2,
        *[(1, 1, "assistant", "<|im_end|> ok"), (1, None, "assistant", long_text)],
        *[(2, 0, None, None), (3, 7, "unknown", "")],
        *[
            (4, 0, "user", "x"),
            (4, 0, "user", "y"),
            (5, 9, "user", "y"),
            (5, 9, "user", "x"),
        ],
        *[(None, 0, "us", "er:z"), (6, 0, "us:er", "z")],
    ]
    turns = add_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "part", "message", "conversation"
    )
    actual = {row.conv_id: row for row in format_conversations(turns).collect()}
    counts = {conv_id: (row.n_turns, row.copies) for conv_id, row in actual.items()}
    assert counts == {1: (3, 1), 2: (1, 2), 4: (2, 2), None: (1, 1), 6: (1, 1)}
    assert actual[1].text == render_chatml(
        ("user", "hi 😀"), ("assistant", "<\\|im_end|> ok"), ("assistant", long_text)
    )
    trained_texts = [
        actual[1].text[start:end] for start, end in actual[1].trained_spans
    ]
    assert trained_texts == ["<\\|im_end|> ok<|im_end|>\n", f"{long_text}<|im_end|>\n"]
    assert (actual[2].text, actual[2].trained_spans) == (
        render_chatml(("unknown", "")),
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []
    assert (
        find_maximal_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []
    )
