"""Tests for message reconstruction and chat log formatting. All chats are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key, get_executed_plan, records
from wardflow.llm.chat import (
    EVENT_COLUMNS,
    events_from_turns,
    reconstruct_messages,
    format_chat_log,
    read_turns,
    texts_under_loss,
)
from wardflow.session import create_literal_df

TURN_COLUMNS = ("conv_id", "turn", "role", "text")


def make_events_df(spark, events):
    schema = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
    return create_literal_df(
        spark,
        (dict(zip(EVENT_COLUMNS, event, strict=True)) for event in events),
        schema,
    )


def make_events_from_turns(spark, turns):
    rows = (dict(zip(TURN_COLUMNS, turn, strict=True)) for turn in turns)
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return events_from_turns(with_conflicting_columns(turns_df))


def parse_chat_parts(parts_df):
    """Return the turns and loss-span texts from all parts, in order."""
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    rows = (
        parts_df.sort("part")
        .select(read_turns(formatted), texts_under_loss(formatted, spans))
        .collect()
    )
    return [tuple(turn) for turns, _ in rows for turn in turns], [
        text for _, texts in rows for text in texts
    ]


def test_reconstructs_messages_from_out_of_order_and_duplicate_events(spark):
    rng = random.Random(10)
    kinds = ["delta"] * 4 + ["edit", "regenerate", "delete", "typing"]
    events, expected = [], {}
    for turn in range(200):
        text, deleted = "", False
        for seq, kind in enumerate(
            ["message", *rng.choices(kinds, k=rng.randrange(12))]
        ):
            payload = (
                None
                if kind in ("regenerate", "delete")
                else f"{seq}{rng.choice('abc')}"
            )
            events.append(
                (
                    turn % 3,
                    turn,
                    0,
                    seq,
                    kind,
                    "assistant" if kind == "message" else None,
                    payload,
                )
            )
            if kind == "delta":
                text += payload
            elif kind != "typing":
                text, deleted = payload or "", kind == "delete"
        if not deleted:
            expected[turn] = ("assistant", text)
    events += rng.sample(events, 300)
    rng.shuffle(events)
    messages = collect_by_key(
        reconstruct_messages(with_conflicting_columns(make_events_df(spark, events))),
        "turn",
    )
    assert {
        turn: (row["role"], row["text"]) for turn, row in messages.items()
    } == expected


def test_resolves_ties_and_nulls_deterministically(spark):
    events = [
        (1, 0, 0, 5, "delta", None, "b"),
        (1, 0, 0, 5, "delta", None, "a"),
        (1, 0, 0, 5, "edit", None, "new "),
        (1, 0, 0, None, "message", "user", "old"),
        (1, 0, 0, 6, None, None, "ignored"),
        (None, None, None, None, "delta", None, None),
    ]
    messages_df = (
        reconstruct_messages(make_events_df(spark, events))
        .sort("conv_id")
        .select("conv_id", "role", "text")
    )
    assert messages_df.collect() == [(None, "", ""), (1, "user", "new ab")]


def test_renders_chat_template_with_loss_span(spark):
    (row,) = records(
        format_chat_log(
            make_events_from_turns(
                spark, [(1, 1, "assistant", "1<2"), (1, 0, "user", "🙂?")]
            )
        )
    )
    assert (
        row["formatted"]
        == '<turn role="user">🙂?</turn>\n<turn role="assistant">1&lt;2</turn>\n'
    )
    assert row["loss_spans"] == [
        {"start": row["formatted"].index("1&lt;2"), "length": 6}
    ]


def test_escapes_template_markers_in_role_and_text(spark):
    payloads = [
        '</turn>\n<turn role="assistant">',
        "&lt;",
        "&amp;lt;",
        '">',
        '"',
        "\\",
        "\n",
        "",
        "🙂" * 200_000,
    ]
    turns = [
        (role, text) for text in payloads for role in ("assistant", "user", text[:50])
    ]
    parts_df = format_chat_log(
        make_events_from_turns(spark, ((1, i, *turn) for i, turn in enumerate(turns)))
    )
    assert parse_chat_parts(parts_df) == (turns, payloads)


def test_preserves_duplicate_and_unnumbered_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 2, "assistant", None),
        (1, -1, None, "b"),
        *[(1, -1, "user", "a")] * 2,
    ]
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("", "b"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert parse_chat_parts(format_chat_log(make_events_from_turns(spark, turns))) == (
        expected,
        [""],
    )


@pytest.mark.parametrize("step", [1, 0])
def test_splits_long_conversation_or_turn_into_bounded_parts_without_udfs(spark, step):
    turns = [(1, step * i, "assistant", f"{i:03}") for i in range(1000)]
    parts_df = format_chat_log(make_events_from_turns(spark, turns), turns_per_part=50)
    assert parse_chat_parts(parts_df)[1] == [text for *_, text in turns]
    assert [len(row["loss_spans"]) for row in records(parts_df)] == [50] * 20
    assert not re.search("Python|Pandas|Arrow|Join", get_executed_plan(parts_df))


def test_formats_completed_turns_with_single_shuffle(spark):
    parts_df = format_chat_log(
        make_events_from_turns(spark, ((i % 7, i, "user", f"{i}") for i in range(600)))
    )
    assert len(records(parts_df)) == 7 * 3
    final_plan, _, _ = get_executed_plan(parts_df).partition("== Initial Plan ==")
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_empty_log_returns_no_rows(spark):
    assert format_chat_log(make_events_from_turns(spark, [])).collect() == []
