"""Tests for FHIR response validation, pagination and the resource table. Invalid responses are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.rows import SERVER, make_bundle, make_response
from tests.support import timestamp_at, collect_by_key, table
from wardflow.fhir.publish import (
    ENTRY_TABLE,
    RESPONSE_CHECK_TABLE,
    ResourceStore,
    publish_checks,
    publish_entries,
)
from wardflow.fhir.records import UNLINKED_TABLE, publish_records
from wardflow.fhir.responses import validate_responses, extract_next_links
from wardflow.fhir.searches import (
    OUTCOME_TABLE,
    harvest_searches,
    follow_search_pagination,
)

PATIENT = '{"resourceType": "Patient", "id": "a", "active": true}'


def responses(spark, rows):
    return table(spark, "fhir_responses", rows)


def test_invalid_responses_are_quarantined_with_first_error(spark, lake):
    read_response = {"kind": "read", "resource_id": "a", "body": PATIENT}
    cases = {
        None: [
            read_response,
            read_response
            | {"body": '{"id": 5, "resourceType": "Patient", "id": null, "entry": 3}'},
            {"body": '{"resourceType": "Bundle", "type": null}'},
        ],
        "BAD_BASE_URL": [
            read_response
            | {"base_url": "https://me@records.example", "resource_type": "Binary"}
        ],
        "TYPE_NOT_ALLOWED": [
            read_response | {"resource_type": "Binary", "status_code": 500}
        ],
        "BAD_ID": [
            read_response | {"resource_id": bad_id}
            for bad_id in ("../secret", "a\n", "x" * 65, None)
        ],
        "HTTP_ERROR": [{"body": None, "status_code": 400}],
        "NOT_JSON": [
            read_response | {"content_type": "application/JSON"},
            {"body": make_bundle()[:-1]},
            {"body": "[]"},
        ],
        "BAD_BUNDLE": [
            {"body": body}
            for body in (
                PATIENT,
                make_bundle(type=1),
                make_bundle(entry=None),
                make_bundle(link={}),
                make_bundle(entry=[None]),
                make_bundle(entry=[{"resource": "{}"}]),
                make_bundle(entry=[{"Resource": {}}]),
                make_bundle(link=[{"relation": "next", "url": 5}]),
                make_bundle(link=["next"]),
            )
        ],
        "BAD_RESOURCE": [
            read_response | {"body": make_bundle()},
            {"body": make_bundle((7,))},
            {"body": make_bundle(entry=[{"resource": {}}])},
        ],
    }
    flat_cases = [(error, row) for error, rows in cases.items() for row in rows]
    responses_df = responses(
        spark, (make_response(i, **row) for i, (_, row) in enumerate(flat_cases))
    )
    expected_errors = {i: error for i, (error, _) in enumerate(flat_cases)}
    assert (
        collect_by_key(publish_checks(lake, responses_df), "response_id", "problem")
        == expected_errors
    )
    quarantined = collect_by_key(
        lake.read(RESPONSE_CHECK_TABLE).filter("part = 'quarantine'"),
        "response_id",
        "problem",
    )
    assert quarantined == {i: error for i, error in expected_errors.items() if error}


def test_entries_are_validated_individually_and_preserve_all_fields(spark, lake):
    resources = [
        {
            "resourceType": "Patient",
            "id": "a b",
            "weight": 70.0,
            "deep": {"list": [1, None, "é"]},
        },
        {"resourceType": "Encounter", "id": "e"},
        {"resourceType": "Patient"},
    ]
    page = make_response(
        1, make_bundle(entry=[{"resource": resource} for resource in resources])
    )
    entries = (
        publish_entries(lake, responses(spark, [page])).sort("entry_number").collect()
    )
    assert [(row.accepted, row.id_valid) for row in entries] == [
        (True, False),
        (False, True),
        (True, False),
    ]
    assert json.dumps([json.loads(row.resource) for row in entries]) == json.dumps(
        resources
    )
    assert set(
        collect_by_key(
            lake.read(ENTRY_TABLE).filter("part = 'quarantine'"), "entry_number"
        )
    ) == {2}


def test_next_link_must_match_server_origin_exactly(spark):
    urls = {
        "HTTPS://records.example?page=2": True,
        "https://Records.example/r4": False,
        "https://records.example:443/r4": False,
        "https://records.example@other.example/": False,
        "/r4?to=https://records.example": False,
        "": None,
    }
    pages_df = responses(
        spark,
        (make_response(i, make_bundle(next_url=url)) for i, url in enumerate(urls)),
    )
    assert collect_by_key(
        extract_next_links(validate_responses(pages_df)), "response_id", "same_origin"
    ) == dict(enumerate(urls.values()))


def test_searches_stop_at_page_limit_and_fail_atomically(spark, lake, both_plans):
    def make_page(response_id, next_page, kind="page", **overrides):
        next_url = f"{SERVER}/{next_page}" if isinstance(next_page, int) else next_page
        return make_response(
            response_id, make_bundle((f"p{response_id}",), next_url), kind, **overrides
        )

    pages = [
        make_page(1, 1, "search"),
        *(
            make_page(2, 3, "search"),
            make_page(3, None, status_code=503),
            make_page(4, None, url=f"{SERVER}/3"),
        ),
        *(make_page(5, 6, "search"), make_page(6, None, call_id=2)),
        *(
            make_page(7, 8, "search"),
            make_page(8, 9),
            make_page(9, "https://other.example/10"),
        ),
        *(make_page(10, 11, "search"), make_page(11, 12), make_page(12, 99)),
    ]
    resources_df = harvest_searches(lake, responses(spark, pages), page_limit=3).sort(
        "search_id", "page_number"
    )
    assert [row.resource_id for row in resources_df.collect()] == [
        "p1",
        "p1",
        "p1",
        "p2",
        "p4",
        "p10",
        "p11",
        "p12",
    ]
    assert collect_by_key(lake.read(OUTCOME_TABLE), "search_id", "outcome") == {
        1: "PAGE_LIMIT",
        2: "COMPLETE",
        5: "MISSING_PAGE",
        7: "LEFT_ORIGIN",
        10: "PAGE_LIMIT",
    }


@pytest.mark.parametrize("page_limit", [0, 21])
def test_rejects_out_of_range_page_limit(spark, page_limit):
    with pytest.raises(ValueError, match="1 to 20"):
        follow_search_pagination(responses(spark, []), page_limit)


def test_stale_or_replayed_load_does_not_overwrite_latest_resource(spark, lake):
    newer = [make_response(5, PATIENT, "read", resource_id="a", base_url=SERVER + "//")]
    older = [
        make_response(1, make_bundle(("a", "a"))),
        make_response(2, PATIENT, "read", resource_id="other"),
    ]
    for batch in (newer, older, older + newer):
        ResourceStore(lake).load(responses(spark, batch))
    (stored,) = collect_by_key(ResourceStore(lake).resources.read(), "server").values()
    assert (stored["response_id"], stored["copies"], stored["first_fetched_at"]) == (
        5,
        3,
        timestamp_at(1),
    )


def test_observation_precision_is_preserved_in_all_tables(spark, lake):
    resource = (
        '{"resourceType": "Observation", "id": "o", "subject": {"reference": "Patient/a"},'
        ' "valueQuantity": {"value": 0.010}, "limits": [1e400, 12345678901234567.891]}'
    )
    page = f'{{"resourceType": "Bundle", "entry": [{{"resource": {resource}}}]}}'
    responses_df = responses(
        spark, [make_response(1, page, "search", resource_type="Observation")]
    )
    store = ResourceStore(lake)
    store.load(responses_df)
    for stored_df in (
        publish_entries(lake, responses_df),
        harvest_searches(lake, responses_df),
        store.resources.read(),
    ):
        assert stored_df.first().resource == resource
    publish_records(lake, store.resources.read())
    assert lake.read("fhir/observations").select(
        "value", "value_as_written"
    ).collect() == [(0.01, "0.010")]


def test_links_only_patient_references_on_same_server(spark, lake):
    valid_refs = ["Patient/a", f"{SERVER}/Patient/a"]
    invalid_refs = [
        "https://other.example/Patient/a",
        "Patient/a/_history/1",
        "Patient/",
        "Patient/a\n",
        "Group/a",
        7,
        None,
    ]
    periods = [
        {"start": "2024-01-01", "end": "soon"},
        {"start": 5},
        *[{"start": "2020-01-01"}] * len(invalid_refs),
    ]
    entries = [
        {
            "resource": {
                "resourceType": "Encounter",
                "id": f"e{i}",
                "subject": {"reference": ref},
                "period": periods[i],
            }
        }
        for i, ref in enumerate(valid_refs + invalid_refs)
    ]
    store = ResourceStore(lake)
    store.load(
        responses(
            spark,
            [make_response(1, make_bundle(entry=entries), resource_type="Encounter")],
        )
    )
    (summary,) = collect_by_key(
        publish_records(lake, store.resources.read()), "patient_id"
    ).values()
    assert list(summary.values()) == [
        SERVER,
        "a",
        False,
        None,
        None,
        2,
        0,
        timestamp_at(),
        None,
        None,
    ]
    assert lake.read(UNLINKED_TABLE).filter("resource IS NOT NULL").count() == len(
        invalid_refs
    )
