"""Classify event deliveries for idempotent processing with bounded retries.

An event reaches a terminal state when a delivery is handled or dead-lettered. That takes at most ten
deliveries, so only ten per event are ever shuffled, however often it is redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ranking import top_n_per_key
from wardflow.storage.incremental import AppendTable, CommitMarker

MAX_ATTEMPTS = 10
PERMANENT_FAULT = "rejected"
ARRIVAL_ORDER = ("received_at", "message_id")

# A message without an event id is treated as a distinct event.
_EVENT_KEY = "coalesce(event_id, string(message_id)) AS event_key"
_EVENT_WINDOW = f"PARTITION BY event_key ORDER BY {', '.join(ARRIVAL_ORDER)}"
_OUTCOME = (
    "CASE WHEN NOT valid THEN 'invalid' WHEN handler_fault IS NULL THEN 'handled'"
    f" WHEN handler_fault = '{PERMANENT_FAULT}' OR attempt >= {MAX_ATTEMPTS} THEN 'dead_letter'"
    " ELSE 'retry' END AS outcome"
)


def classify_attempts(
    validated: DataFrame, prior_attempts: DataFrame | None = None
) -> DataFrame:
    """Drop duplicate deliveries and add an ``attempt`` number and ``outcome`` to the rest.

    ``prior_attempts`` holds this function's output for earlier deliveries of the same events. Those
    attempts count towards the limit, and their messages are not reprocessed.
    """
    keyed = validated.selectExpr("*", _EVENT_KEY)
    deliveries = top_n_per_key(
        keyed, ["event_key"], ARRIVAL_ORDER, MAX_ATTEMPTS, rank="attempt"
    )
    if prior_attempts is not None:
        deliveries = _resume_attempt_numbering(deliveries, prior_attempts)
    prior_terminal_count = (
        f"count_if(outcome != 'retry') OVER ({_EVENT_WINDOW}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _closings"
    )
    classified = deliveries.selectExpr("*", _OUTCOME).selectExpr(
        "*", prior_terminal_count
    )
    return classified.filter("_closings = 0").drop("_closings")


class AttemptStore(AppendTable):
    """Append-only attempt history that lets later runs skip events in a terminal state."""

    def __init__(self, commit_marker: CommitMarker, name: str) -> None:
        super().__init__(commit_marker, name, ["event_key"])

    def record(self, validated: DataFrame) -> DataFrame:
        """Classify a batch of validated messages, then write and return its attempts."""
        prior_attempts = (
            None if self.is_new else self.around(validated.selectExpr(_EVENT_KEY))
        )
        return self.write(classify_attempts(validated, prior_attempts))


def delivery_outcomes(validated: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each message's outcome, defaulting to ``duplicate`` if it was not attempted."""
    outcomes = attempts.selectExpr(
        "message_id", "outcome", "if(valid, attempt, NULL) AS attempt"
    )
    messages = validated.select("message_id", "event_id")
    return messages.join(outcomes, "message_id", "left").fillna(
        {"outcome": "duplicate"}
    )


def applied_events(attempts: DataFrame) -> DataFrame:
    """Return one row per successfully handled event."""
    return attempts.filter("outcome = 'handled'").selectExpr(
        "message_id",
        "event_id",
        "correlation_id",
        "event_type",
        "occurred_at",
        "subject_id",
        "hadm_id",
        "attempt AS attempts",
        "payload",
        "received_at",
    )


def dead_letters(attempts: DataFrame) -> DataFrame:
    """Return messages that are invalid, permanently rejected or out of retries, with their raw bodies."""
    return attempts.filter("outcome IN ('invalid', 'dead_letter')").selectExpr(
        "message_id",
        "topic AS source_topic",
        f"CASE WHEN NOT valid THEN 'invalid' WHEN handler_fault = '{PERMANENT_FAULT}'"
        " THEN 'permanent' ELSE 'exhausted' END AS failure_type",
        "if(valid, handler_fault, array_join(reasons, ',')) AS failure_message",
        "attempt AS attempts",
        "received_at AS failed_at",
        "event_id",
        "if(valid, event_type, NULL) AS event_type",
        "if(valid, subject_id, NULL) AS subject_id",
        "body AS raw_body",
    )


def retry_queue(attempts: DataFrame) -> DataFrame:
    """Return the latest delivery of each event that is awaiting a retry."""
    deliveries = attempts.selectExpr(
        "*",
        f"first(received_at) OVER ({_EVENT_WINDOW}) AS first_failed_at",
        f"lead(message_id) OVER ({_EVENT_WINDOW}) IS NULL AS is_last",
    )
    return deliveries.filter("is_last AND outcome = 'retry'").selectExpr(
        "message_id",
        "event_id",
        "topic",
        "event_type",
        "subject_id",
        "handler_fault AS last_fault",
        "attempt AS attempts",
        f"{MAX_ATTEMPTS} - attempt AS attempts_left",
        "first_failed_at",
        "received_at AS last_failed_at",
    )


def _resume_attempt_numbering(
    deliveries: DataFrame, prior_attempts: DataFrame
) -> DataFrame:
    history = prior_attempts.groupBy("event_key").agg(
        F.expr("collect_list(message_id) AS _tried"),
        F.expr("max(attempt) AS _attempts"),
        F.expr("bool_or(outcome != 'retry') AS _closed"),
    )
    new_deliveries = deliveries.join(history, "event_key", "left").filter(
        "(_closed OR array_contains(_tried, message_id)) IS NOT TRUE"
    )
    attempt = F.expr(f"coalesce(_attempts, 0) + row_number() OVER ({_EVENT_WINDOW})")
    return new_deliveries.withColumn("attempt", attempt).select(*deliveries.columns)
