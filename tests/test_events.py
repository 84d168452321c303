"""Tests for the event contract, delivery outcomes and TTL deduplication. The malformed messages are synthetic."""

from __future__ import annotations

import hashlib
import json
import random

import pytest

from tests.rows import ABSENT, make_event_body, make_message, uuid
from tests.support import timestamp_at, collect_by_key, table
from wardflow.events import publish
from wardflow.events.contract import validate_messages, filter_valid_events
from wardflow.events.expiry import deduplicate_with_ttl
from wardflow.events.lateness import ARRIVAL_TABLE, route_by_lateness
from wardflow.session import create_literal_df

BAD_VALUES = {
    "event_id": [
        None,
        10**31,
        "urn:uuid:" + "a" * 32,
        "{" + uuid(1) + "}",
        uuid(1) + "\n",
        "g" * 32,
    ],
    "correlation_id": [None, 7, "URN:UUID:" + uuid(1)],
    "event_type": [ABSENT, None, "LAB.OBSERVED", ["lab.observed"]],
    "occurred_at": [None, "yesterday", "1700000000", -1, 20_000_000_001, 1.5, True],
    "subject_id": [ABSENT, None, 0, -3, 1.5, True, " 7", "+7", "7.", 2**63, {"id": 1}],
    "hadm_id": [0, False, "", "null"],
    "schema_version": [None, 1.0, "1", "2.0"],
    "payload": [ABSENT, None, "{}", [], 3],
}


def make_messages_df(spark, bodies):
    return table(
        spark,
        "clinical_events",
        (make_message(i, body) for i, body in enumerate(bodies)),
    )


def test_validation_reports_each_invalid_field(spark):
    cases = {
        make_event_body(**{name: value}): [name]
        for name, values in BAD_VALUES.items()
        for value in values
    }
    cases |= {
        body: ["body"]
        for body in (
            None,
            "",
            "null",
            f"[{make_event_body()}]",
            make_event_body()[:-1],
            make_event_body() + "x",
        )
    }
    cases["{}"] = ["event_type", "payload", "subject_id"]
    cases[make_event_body(ward="x", Subject_ID=1, subject_id=ABSENT)] = [
        "subject_id",
        "unknown_field",
    ]
    assert (
        collect_by_key(
            validate_messages(make_messages_df(spark, cases)), "body", "reasons"
        )
        == cases
    )


def test_equivalent_value_formats_produce_equal_events(spark, lake):
    large_id = 2**53 + 1
    payload = {"value": 29.0, "deep": [{"é🙂": None}]}
    variants = [
        {
            "event_id": uuid(1),
            "subject_id": large_id,
            "occurred_at": "2024-01-01T01:00:00+01:00",
        },
        {
            "event_id": uuid(1).replace("-", "").upper(),
            "subject_id": f"{large_id}.00",
            "occurred_at": 1704067200,
        },
        {
            "event_id": "urn:uuid:" + uuid(1),
            "subject_id": str(large_id),
            "occurred_at": 1704067200.0,
            "hadm_id": None,
        },
    ]
    bodies = [make_event_body(payload=payload, **variant) for variant in variants]
    bodies.append(
        '{"payload": 1, "subject_id": 0, '
        + bodies[0][1:].replace(str(large_id), f"{large_id}.0")
    )
    events = collect_by_key(
        publish.publish_events(lake, make_messages_df(spark, [*bodies, "cut {"])),
        "message_id",
    )
    assert len(events) == 4
    for event in events.values():
        assert (event["event_id"], event["subject_id"], event["occurred_at"]) == (
            uuid(1),
            large_id,
            timestamp_at(),
        )
        assert json.dumps(json.loads(event["payload"])) == json.dumps(payload)
    quarantined_df = lake.read(publish.EVENT_TABLE).filter("part = 'quarantine'")
    assert collect_by_key(quarantined_df, "message_id", "body") == {4: "cut {"}


@pytest.mark.parametrize(
    "payload",
    [
        lambda: '{"exact": [12345678901234567.891, 1e400, 0.010, ' + "9" * 2000 + "]}",
        lambda: '{"text": "' + "x" * 20_000_001 + '"}',
        lambda: '{"' + "k" * 60_000 + '": 1}',
        lambda: '{"]": [' * 20_000 + "]}" * 20_000,
    ],
    ids=["numbers", "long text", "long name", "deep"],
)
def test_preserves_arbitrary_payload_verbatim(spark, payload):
    body = '{"payload": ' + payload() + ", " + make_event_body(payload=ABSENT)[1:]
    validated_df = validate_messages(make_messages_df(spark, [body])).selectExpr(
        "reasons", "md5(payload)"
    )
    assert validated_df.collect() == [([], hashlib.md5(payload().encode()).hexdigest())]


def make_deliveries_df(spark, faults_by_event):
    deliveries = [
        (event, fault) for event, faults in faults_by_event.items() for fault in faults
    ]
    return table(
        spark,
        "clinical_events",
        (
            make_message(i, make_event_body(event), fault)
            for i, (event, fault) in enumerate(deliveries)
        ),
    )


def test_retries_stop_on_success_rejection_or_max_attempts(spark, lake):
    deliveries_df = make_deliveries_df(
        spark,
        {
            1: ["timeout", None, None],
            2: ["rejected", None],
            3: ["timeout"] * 11,
            4: ["timeout", "Rejected"],
        },
    )
    outcomes = (
        publish.replay_deliveries(lake, deliveries_df)
        .sort("message_id")
        .select("outcome", "attempt")
        .collect()
    )
    assert outcomes[:5] == [
        ("retry", 1),
        ("handled", 2),
        ("duplicate", None),
        ("dead_letter", 1),
        ("duplicate", None),
    ]
    assert outcomes[13:16] == [("retry", 9), ("dead_letter", 10), ("duplicate", None)]
    publish.append_dead_letters(lake, deliveries_df)
    dead_letters = collect_by_key(
        publish.append_dead_letters(lake, deliveries_df), "message_id", "failure_type"
    )
    assert dead_letters == {3: "permanent", 14: "exhausted"}
    retry_queue_df = publish.publish_retry_queue(lake, deliveries_df).select(
        "message_id", "last_fault", "attempts_left"
    )
    assert retry_queue_df.collect() == [(17, "Rejected", 8)]


def test_subsequent_run_skips_completed_events_and_resumes_pending_events(spark, lake):
    deliveries_df = make_deliveries_df(
        spark, {1: [None, None], 2: ["timeout", "timeout", None]}
    )
    publish.replay_deliveries(lake, deliveries_df.filter("message_id IN (0, 2)"))
    second_run_df = publish.replay_deliveries(
        lake, deliveries_df.filter("message_id > 0")
    ).sort("message_id")
    assert second_run_df.select("outcome", "attempt").collect() == [
        ("duplicate", None),
        ("retry", 1),
        ("retry", 2),
        ("handled", 3),
    ]


def test_routes_late_events_to_side_table_and_others_to_main(spark, lake):
    hour_offsets = [(0.1, 10), (0.9, 0), (1.5, 9), (1.6, 8.5), (7, 7)]
    rows = (
        make_message(
            i,
            make_event_body(occurred_at=timestamp_at(occurred).isoformat()),
            hours=received,
        )
        for i, (received, occurred) in enumerate(hour_offsets)
    )
    late_df = route_by_lateness(
        lake,
        filter_valid_events(validate_messages(table(spark, "clinical_events", rows))),
    )
    assert collect_by_key(late_df, "message_id", "seconds_late") == {3: 1800, 4: 7200}
    assert set(
        collect_by_key(lake.read(ARRIVAL_TABLE).filter("part = 'main'"), "message_id")
    ) == {0, 1, 2}


@pytest.mark.parametrize("width", [3, 200])
def test_ttl_deduplication_matches_sequential_reference(spark, width):
    rng = random.Random(5)
    deliveries = [
        (rng.randrange(200), i, rng.choice(["hot", "hot", "warm", None, f"x{i % 60}"]))
        for i in range(600)
    ]
    last_accepted_at, expected_ids = {}, set()
    for hours, message_id, event_id in sorted(
        deliveries, key=lambda delivery: delivery[:2]
    ):
        if event_id is None or hours - last_accepted_at.get(event_id, -24) >= 24:
            last_accepted_at[event_id] = hours
            expected_ids.add(message_id)
    rows = (
        {"received_at": timestamp_at(hours), "message_id": i, "event_id": event_id}
        for hours, i, event_id in deliveries
    )
    deliveries_df = create_literal_df(
        spark, rows, "received_at timestamp, message_id bigint, event_id string"
    )
    assert (
        set(
            collect_by_key(
                deduplicate_with_ttl(deliveries_df, width=width), "message_id"
            )
        )
        == expected_ids
    )
