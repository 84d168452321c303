"""Factories for valid raw rows with overridable defaults. All people and servers are fictional."""

from __future__ import annotations

import json
from typing import Any

from tests.support import Record, timestamp_at

ABSENT = object()
SERVER = "https://records.example/r4"


def format_timestamp(hours: float) -> str:
    return timestamp_at(hours).strftime("%Y-%m-%d %H:%M:%S")


def make_patient(src_seq: int, subject_id: int | None, **overrides: Any) -> Record:
    defaults = {
        "gender": "F",
        "anchor_age": 50,
        "anchor_year": 2020,
        "ingested_at": timestamp_at(),
    }
    return {"src_seq": src_seq, "subject_id": subject_id, **defaults, **overrides}


def make_admission(
    src_seq: int,
    subject_id: int,
    hadm_id: int,
    start: float = 0,
    end: float = 24,
    **overrides,
) -> Record:
    return {
        "src_seq": src_seq,
        "subject_id": subject_id,
        "hadm_id": hadm_id,
        "admittime": format_timestamp(start),
        "dischtime": format_timestamp(end),
        "admission_type": "PLANNED",
        "hospital_expire_flag": 0,
        "ingested_at": timestamp_at(),
        **overrides,
    }


def make_csv_file(
    file_id: int, dataset: str, content: str | None, **overrides: Any
) -> Record:
    defaults = {
        "file_path": f"hosp/{file_id}.csv",
        "delivered_at": timestamp_at(file_id),
    }
    return {
        "file_id": file_id,
        "dataset": dataset,
        "content": content,
        **defaults,
        **overrides,
    }


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_event_body(event_number: int = 1, **overrides: Any) -> str:
    defaults = {
        "event_id": uuid(event_number),
        "event_type": "lab.observed",
        "subject_id": 1,
        "payload": {},
    }
    return json.dumps(
        {
            key: value
            for key, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def make_message(
    message_id: int,
    body: str | None,
    fault: str | None = None,
    hours: float | None = None,
) -> Record:
    return {
        "message_id": message_id,
        "topic": "care",
        "received_at": timestamp_at(message_id if hours is None else hours),
        "body": body,
        "handler_fault": fault,
    }


def make_bundle(
    ids: tuple[str, ...] = (), next_url: str | None = None, **overrides: Any
) -> str:
    links = [] if next_url is None else [{"relation": "next", "url": next_url}]
    entries = [
        {"resource": {"resourceType": "Patient", "id": patient_id}}
        for patient_id in ids
    ]
    return json.dumps(
        {"resourceType": "Bundle", "link": links, "entry": entries, **overrides}
    )


def make_response(
    response_id: int, body: str | None, kind: str = "page", **overrides: Any
) -> Record:
    return {
        "response_id": response_id,
        "call_id": 1,
        "request_kind": kind,
        "base_url": SERVER,
        "resource_type": "Patient",
        "url": f"{SERVER}/{response_id}",
        "fetched_at": timestamp_at(response_id),
        "status_code": 200,
        "content_type": "application/fhir+json",
        "body": body,
        **overrides,
    }


def make_scoring_request(request_id: int, **overrides: Any) -> Record:
    return {
        "request_id": request_id,
        "external_id": f"call-{request_id}",
        "requested_at": timestamp_at(request_id),
        "age_at_admission": 65.0,
        "length_of_stay_days": 4.0,
        "prior_admissions": 1.0,
        "gender": "F",
        "admission_type": "EMERGENCY WARD",
        "insurance": "Senior Plan",
        **overrides,
    }
