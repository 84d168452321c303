"""Write the results of batch jobs over a message log to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.events.contract import validate_messages, filter_valid_events
from wardflow.events.delivery import (
    ARRIVAL_ORDER,
    AttemptStore,
    dead_letters,
    delivery_outcomes,
    classify_attempts,
    retry_queue,
)
from wardflow.storage.incremental import AppendTable, CommitMarker
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

EVENT_TABLE = "events/typed"


def publish_events(lake: Lake, messages: DataFrame) -> DataFrame:
    """Overwrite and return the typed events, quarantining invalid messages with their raw bodies."""
    validated = validate_messages(messages).withColumn(
        "body", F.expr("if(valid, NULL, body)")
    )
    return filter_valid_events(
        lake.replace_with_side_table(EVENT_TABLE, validated, "quarantine", "NOT valid")
    )


def replay_deliveries(lake: Lake, messages: DataFrame) -> DataFrame:
    """Record delivery attempts and return each message's outcome, accounting for earlier runs."""
    commit_marker = CommitMarker(lake, "event_deliveries")
    attempt_store = AttemptStore(commit_marker, "events/attempts")
    validated = materialize(
        validate_messages(messages).select(
            *ARRIVAL_ORDER, "event_id", "valid", "handler_fault"
        )
    )
    attempt_store.record(validated)
    commit_marker.commit()
    return delivery_outcomes(validated, attempt_store.read())


def append_dead_letters(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append dead letters that are not already stored, and return the full table."""
    commit_marker = CommitMarker(lake, "event_dead_letters")
    table = AppendTable(commit_marker, "events/dead_letters", ["message_id"])
    failed_messages = dead_letters(classify_attempts(validate_messages(messages)))
    table.write(table.unseen(failed_messages))
    commit_marker.commit()
    return table.read()


def publish_retry_queue(lake: Lake, messages: DataFrame) -> DataFrame:
    """Overwrite the retry queue with the events still awaiting a retry at the end of the log."""
    return lake.replace(
        "events/retry_queue",
        retry_queue(classify_attempts(validate_messages(messages))),
    )
