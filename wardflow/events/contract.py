"""Validate clinical event messages against a strict contract and parse them into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.json_values import (
    as_json,
    as_string,
    as_whole_number,
    is_object,
    member,
    parse_object,
)
from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.operators.rules import failed_rules

# Supported event types and allowed top-level message keys.
ADMISSION_CREATED = "admission.created"
LAB_OBSERVED = "lab.observed"
PREDICTION_REQUESTED = "prediction.requested"
EVENT_TYPES = (ADMISSION_CREATED, LAB_OBSERVED, PREDICTION_REQUESTED)
FIELDS = (
    "event_id",
    "correlation_id",
    "event_type",
    "occurred_at",
    "subject_id",
    "hadm_id",
    "schema_version",
    "payload",
)
SCHEMA_VERSION = "1.0"
MAX_EPOCH_SECONDS = 20_000_000_000

_PLAIN_UUID = r"^\p{XDigit}{32}\z"
_HYPHENATED_UUID = r"^(?:urn:uuid:)?\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_SCALAR_FIELDS = tuple(name for name in FIELDS if name != "payload")
# ``sent_<field>`` holds the field's raw value, and is null only if the field is absent.
_VALIDATION_RULES = {
    "event_id": "sent_event_id IS NULL OR event_id IS NOT NULL",
    "correlation_id": "sent_correlation_id IS NULL OR correlation_id IS NOT NULL",
    "event_type": f"event_type IN {EVENT_TYPES}",
    "occurred_at": "sent_occurred_at IS NULL OR occurred_at IS NOT NULL",
    "subject_id": "subject_id > 0",
    "hadm_id": "sent_hadm_id IS NULL OR sent_hadm_id = 'null' OR hadm_id > 0",
    "schema_version": f"sent_schema_version IS NULL OR schema_version = '{SCHEMA_VERSION}'",
    "payload": is_object("sent_payload"),
    "unknown_field": f"forall(map_keys(members), key -> key IN {FIELDS})",
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return every message with its typed fields, a ``valid`` flag and any failure ``reasons``.

    Defaults are deterministic, so a replay produces the same rows. An invalid message has a null
    ``event_id``, and its other typed fields should not be relied on.
    """
    raw_fields = {f"sent_{name}": F.expr(member("members", name)) for name in FIELDS}
    parsed = compute_once(
        messages.withColumn("members", F.expr(parse_object("body"))), **raw_fields
    )
    decoded = compute_once(
        parsed, **{name: F.expr(as_string(f"sent_{name}")) for name in _SCALAR_FIELDS}
    )
    typed = decoded.withColumns(
        {
            "event_id": _canonical_uuid("event_id"),
            "correlation_id": _canonical_uuid("correlation_id"),
            "occurred_at": F.coalesce(
                parse_timestamp("occurred_at"), _parse_epoch_seconds("occurred_at")
            ),
            "subject_id": _parse_identifier("subject_id"),
            "hadm_id": _parse_identifier("hadm_id"),
        }
    )
    reasons = F.when(F.isnull("members"), F.lit(["body"])).otherwise(
        failed_rules(_VALIDATION_RULES)
    )
    return compute_once(typed, reasons=reasons).selectExpr(
        *messages.columns,
        "size(reasons) = 0 AS valid",
        "reasons",
        "if(size(reasons) = 0, event_id, NULL) AS event_id",
        "correlation_id",
        "event_type",
        "coalesce(occurred_at, received_at) AS occurred_at",
        "subject_id",
        "hadm_id",
        f"'{SCHEMA_VERSION}' AS schema_version",
        f"{as_json('sent_payload')} AS payload",
    )


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation as typed events."""
    return validated.filter("valid").select(
        "message_id", "topic", "received_at", *FIELDS
    )


def _canonical_uuid(field: str) -> Column:
    return F.expr(
        f"lower(CASE WHEN {field} RLIKE r'{_HYPHENATED_UUID}' THEN substring({field}, -36)"
        f" WHEN {field} RLIKE r'{_PLAIN_UUID}'"
        f" THEN regexp_replace({field}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-') END)"
    )


def _parse_identifier(field: str) -> Column:
    digits = rf"regexp_extract({field}, r'^([0-9]+)(?:\.0+)?\z', 1)"
    return F.expr(
        f"coalesce({as_whole_number(f'sent_{field}')}, try_cast({digits} AS bigint))"
    )


def _parse_epoch_seconds(field: str) -> Column:
    seconds = F.expr(as_whole_number(f"sent_{field}"))
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
