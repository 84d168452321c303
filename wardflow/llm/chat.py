"""Convert chat logs to training text using only built-in DataFrame functions.

A log has one row per event: conv_id, turn, message_id, seq, kind, role and text. ``turn`` is a message's
position in its conversation, ``message_id`` distinguishes messages with the same turn, and ``seq`` orders
the events of one message. The event kinds are:

- ``message`` starts the message with a role and a text, which is empty if it will be streamed;
- ``delta`` appends a streamed fragment;
- ``edit`` replaces the text;
- ``regenerate`` discards the current response, and subsequent deltas build the new one;
- ``delete`` soft-deletes the message until a later message, edit or regenerate event restores it.

A turn is rendered as ``<turn role="user">text</turn>`` and a newline. Ampersands and angle brackets in
roles and texts are XML-escaped, so content cannot be mistaken for a delimiter and can always be parsed back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
TURNS_PER_PART = 256

_BEFORE_ROLE = '<turn role="'
_AFTER_ROLE = '">'
_AFTER_TEXT = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_RESET_EVENT_KINDS = ("message", "edit", "regenerate")


def events_from_turns(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert completed ``turns`` (conv_id, turn, role, text) to one message event per row, keeping duplicates.

    Rows with the same turn are ordered by role and then text, nulls last. The output is already partitioned
    for formatting with the same ``turns_per_part``, so the two steps together shuffle the texts only once.
    """
    part_index = _part_index(turns_per_part)
    turn_window = Window.partitionBy("conv_id", part_index, "turn").orderBy(
        F.asc_nulls_last("role"), F.asc_nulls_last("text")
    )
    partitioned = turns.select("conv_id", "turn", "role", "text").repartition(
        "conv_id", part_index
    )
    events = partitioned.withColumns(
        {
            "message_id": F.row_number().over(turn_window),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )
    return events.select(*EVENT_COLUMNS)


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log to build its messages: conv_id, stretch, turn, message_id, role and text.

    The log is partitioned by conversation and by ``stretch``, a range of ``turns_per_part`` turns, so that
    a very long conversation is spread over many tasks. Duplicate events are dropped. Events are ordered by
    seq, nulls first; ties put reset events first and are then broken by kind and text. Events of an unknown
    kind are ignored. The latest non-null role is used, and a missing role or text becomes an empty string.
    Null ids and turns are valid grouping keys. Extra columns are ignored.
    """
    valid_events = events.filter(
        F.col("kind").isin(*_RESET_EVENT_KINDS, "delta", "delete")
    ).select(*EVENT_COLUMNS)
    partitioned = (
        valid_events.withColumn("stretch", _part_index(turns_per_part))
        .distinct()
        .repartition("conv_id", "stretch")
    )
    event = F.struct(
        "seq",
        (~F.col("kind").isin(*_RESET_EVENT_KINDS)).alias("follows"),
        "kind",
        "text",
        "role",
    )
    message_keys = ("conv_id", "stretch", "turn", "message_id")
    message_logs = partitioned.groupBy(*message_keys).agg(
        F.sort_array(F.collect_list(event)).alias("log")
    )
    replayed = message_logs.withColumn(
        "state", F.aggregate("log", _message_state(0, 1, "", False), _apply_event)
    )
    text = F.array_join(
        F.slice("log.text", F.col("state.start"), F.size("log")), ""
    ).alias("text")
    return replayed.filter(~F.col("state.deleted")).select(
        *message_keys, "state.role", text
    )


def render_conversations(
    messages: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render one row per conversation part: conv_id, part, the ``formatted`` text and its ``loss_spans``.

    Messages are ordered by turn and message_id, nulls last. Concatenating the parts in ascending order gives
    the full conversation. A part has at most ``turns_per_part`` messages, even if many share one turn. Each
    span holds the zero-based start and the length, in code points, of one escaped text whose role is in
    ``trained_roles``. Empty input produces no rows.
    """
    opening_tag = F.concat(
        F.lit(_BEFORE_ROLE), escape(F.col("role")), F.lit(_AFTER_ROLE)
    )
    sort_key = F.struct(
        F.col("turn").isNull(), "turn", F.col("message_id").isNull(), "message_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy(sort_key)
    )
    part_keys = ("conv_id", "stretch", "section")
    turns = messages.withColumn(
        "section", F.floor((row_number - 1) / turns_per_part)
    ).select(
        *part_keys,
        sort_key.alias("place"),
        F.col("role").isin(*trained_roles).alias("trained"),
        opening_tag.alias("opening"),
        escape(F.col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy(*part_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("body")
    end = F.sum(F.length("opening") + length + len(_AFTER_TEXT)).over(
        cumulative_window
    ) - len(_AFTER_TEXT)
    with_spans = turns.withColumn(
        "span", F.struct((end - length).alias("start"), length.alias("length"))
    )
    rendered = F.struct(
        "span.start", F.concat("opening", "body", F.lit(_AFTER_TEXT)).alias("text")
    )
    parts = with_spans.groupBy(*part_keys).agg(
        F.array_join(F.sort_array(F.collect_list(rendered))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(F.when(F.col("trained"), F.col("span")))).alias(
            "loss_spans"
        ),
    )
    return parts.select(
        "conv_id",
        F.struct("stretch", "section").alias("part"),
        "formatted",
        "loss_spans",
    )


def format_chat_log(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay and render an event log, with loss spans covering the assistant's messages."""
    return render_conversations(
        reconstruct_messages(events, turns_per_part), turns_per_part
    )


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into the role and text of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(_AFTER_ROLE), F.lit(index)) for index in (1, 2)
        )
        role = F.substr(role, F.lit(len(_BEFORE_ROLE) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, _AFTER_TEXT), lambda turn: turn != ""), parse_turn
    )


def texts_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for character, entity in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for character, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _part_index(turns_per_part: int) -> Column:
    return F.expr(f"coalesce(turn DIV {turns_per_part}, {2**63 - 1})")


def _message_state(
    event_count: Column | int,
    start: Column | int,
    role: Column | str,
    deleted: Column | bool,
) -> Column:
    fields = {"seen": event_count, "start": start, "role": role, "deleted": deleted}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _apply_event(state: Column, event: Column) -> Column:
    """Update the message state, tracking the last reset's index so text is concatenated once, not per delta."""
    event_count = state["seen"] + 1
    is_reset = ~event["follows"]
    return _message_state(
        event_count,
        F.when(is_reset, event_count).otherwise(state["start"]),
        F.coalesce(event["role"], state["role"]),
        (event["kind"] == "delete") | (state["deleted"] & ~is_reset),
    )
