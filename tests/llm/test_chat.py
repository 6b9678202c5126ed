"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from cohortkit.llm.chat import format_chats, find_maximal_conversations
from cohortkit.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import count_text_shuffles, with_conflicting_columns


def make_chat_log_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def format_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("stretch_turns", [2, 1 << 16])
def test_maximal_conversations_match_brute_force(spark, no_broadcast, stretch_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [
        tuple(rng.choices(choices, [6, 1, 1], k=rng.randint(1, 7))) for _ in range(150)
    ]
    rows = [
        (i, i + 3 * j, *turn)
        for i, chat in enumerate(chats)
        for j, turn in enumerate(chat)
    ]
    rows += rng.choices(rows, k=50)
    expected = [
        (chats.index(chat), len(chat), num_copies)
        for chat, num_copies in Counter(chats).items()
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    assert collect_sorted_rows(
        find_maximal_conversations(make_chat_log_df(spark, rows), stretch_turns)
    ) == sort_rows(expected)


def test_formats_only_latest_snapshot_and_handles_edge_case_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello."),
        ("assistant", "x" * 10**6),
    ]
    rows = [
        (length, i, *turn)
        for length in (1, 2, 4)
        for i, turn in enumerate(turns[:length])
    ]
    rows += [
        (None, None, "user", "last"),
        (None, 5, None, None),
        (7, 0, "user", "a<|im_end|>"),
    ]
    rows += [(8, 0, "user", "tie"), (8, 0, "user", "break")]
    rows += [(9, 1, "user", "break"), (9, 1, "user", "tie")]
    actual = {
        row["conv_id"]: row
        for row in format_chats(make_chat_log_df(spark, rows)).collect()
    }
    assert actual.keys() == {4, None, 7, 8}
    assert actual[4]["text"] == format_chatml(*turns)
    span_texts = [
        actual[4]["text"][start:end] for start, end in actual[4]["trained_spans"]
    ]
    assert span_texts == [f"{text}<|im_end|>" for _, text in turns[2:]]
    assert actual[None]["text"] == format_chatml(("unknown", ""), ("user", "last"))
    assert actual[7]["text"] == format_chatml(("user", "a< |im_end|>"))
    assert (actual[8]["n_turns"], actual[8]["n_copies"]) == (2, 2)


def test_splits_long_conversation_into_parts_without_losing_turns(spark, no_broadcast):
    turns = [("user", str(i)) for i in range(2500)]
    formatted = format_chats(
        make_chat_log_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)]),
        stretch_turns=512,
    )
    assert count_text_shuffles(formatted, "first|text") == 1
    parts = formatted.orderBy("part").collect()
    assert [part["n_turns"] for part in parts] == [1024, 1024, 452]
    assert "".join(part["text"] for part in parts) == format_chatml(*turns)


def test_format_chats_handles_empty_input(spark):
    assert format_chats(make_chat_log_df(spark, [])).isEmpty()
