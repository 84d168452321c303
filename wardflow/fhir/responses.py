"""Validate landed FHIR responses and extract their resources and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.json_values import (
    as_json,
    as_string,
    elements,
    field,
    is_object,
    is_optional_string,
    let,
    member,
    members,
    parse_object,
)
from wardflow.functions.urls import is_plain_https, url_origin
from wardflow.operators.columns import compute_once
from wardflow.operators.rules import first_failed_rule

# Allowed resource types and the FHIR R4 id pattern.
ALLOWED_TYPES = ("Patient", "Encounter", "Observation")
RESOURCE_ID = r"^[A-Za-z0-9.-]{1,64}\z"

IS_READ = "request_kind = 'read'"
_ENTRY = member("sent", "entry")
_LINK = member("sent", "link")
_ENTRIES = f"transform({elements(_ENTRY)}, entry -> {field('entry', 'resource')})"
RESOURCE_VALUES = let("sent", parse_object("body"), _ENTRIES)
# ``entries`` and ``links`` are null when the JSON member is either absent (valid) or not an array (invalid).
_IS_BUNDLE = (
    f"{as_string(member('sent', 'resourceType'))} = 'Bundle' AND {is_optional_string(member('sent', 'type'))}"
    f" AND ({_ENTRY} IS NULL OR forall(entries, one -> {is_object('one')}))"
    f" AND ({_LINK} IS NULL OR forall(links, link -> link.relation IS NOT NULL AND link.url IS NOT NULL))"
)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return every response with its first failed rule (``problem``), ``next_url`` and ``resources``.

    ``resources`` holds the type, id and ``accepted`` flag of each bundle entry, or of the body for a
    single-resource read. ``texts`` holds each resource's raw JSON, unchanged.
    """

    def string_field(name: str) -> str:
        return let("it", member("one", name), as_string("it"))

    parsed = compute_once(responses, sent=F.expr(parse_object("body"))).withColumn(
        "entries", F.expr(_ENTRIES)
    )
    resource_maps = f"if({IS_READ}, array(sent), transform(coalesce(entries, array()), entry -> {members('entry')}))"
    with_metadata = parsed.selectExpr(
        "*",
        f"transform({resource_maps}, one -> struct({string_field('resourceType')} AS found_type, {string_field('id')} AS found_id,"
        f" {string_field('resourceType')} <=> resource_type AND {is_optional_string(member('one', 'id'))} AS accepted))"
        " AS resources",
        f"transform(transform({elements(_LINK)}, link -> {members('link')}),"
        f" one -> struct({string_field('relation')} AS relation, {string_field('url')} AS url)) AS links",
    )
    failure_reason = first_failed_rule(
        {
            "BAD_BASE_URL": is_plain_https("base_url"),
            "TYPE_NOT_ALLOWED": f"resource_type IN {ALLOWED_TYPES}",
            "BAD_ID": f"NOT {IS_READ} OR resource_id RLIKE r'{RESOURCE_ID}'",
            "HTTP_ERROR": "status_code < 400",
            "NOT_JSON": "contains(content_type, 'json') AND sent IS NOT NULL",
            "BAD_BUNDLE": f"{IS_READ} OR {_IS_BUNDLE}",
            "BAD_RESOURCE": "forall(resources, one -> one.accepted)",
        }
    )
    return compute_once(with_metadata, problem=failure_reason).selectExpr(
        *responses.columns,
        "problem",
        "resources",
        f"if({IS_READ}, array(body), transform(entries, one -> {as_json('one')})) AS texts",
        "nullif(get(filter(links, link -> link.relation = 'next'), 0).url, '') AS next_url",
    )


def with_origin_check(validated: DataFrame) -> DataFrame:
    """Add a ``same_origin`` flag comparing the next link with the base URL; null if there is no link."""
    same_origin = url_origin("next_url").eqNullSafe(url_origin("base_url"))
    return validated.withColumn(
        "same_origin", F.when(F.isnotnull("next_url"), same_origin)
    )


def extract_next_links(validated: DataFrame) -> DataFrame:
    """Return each valid page's next link, same-origin flag and entry count."""
    pages = with_origin_check(validated.filter(f"NOT {IS_READ} AND problem IS NULL"))
    return pages.selectExpr(
        "response_id", "next_url", "same_origin", "size(resources) AS entries"
    )


def explode_resources(validated: DataFrame) -> DataFrame:
    """Explode well-formed pages and reads into one row per resource, each with its own validation flags."""
    well_formed = validated.filter("problem IS NULL OR problem = 'BAD_RESOURCE'")
    entries = well_formed.selectExpr(
        "*", "posexplode(arrays_zip(resources, texts)) AS (place, entry)"
    )
    return entries.selectExpr(
        "response_id",
        "place + 1 AS entry_number",
        "call_id",
        "entry.resources.found_type",
        "entry.resources.found_id AS resource_id",
        "entry.resources.accepted",
        f"coalesce(entry.resources.found_id RLIKE r'{RESOURCE_ID}', false) AS id_valid",
        "entry.texts AS resource",
        "struct(request_kind, base_url, resource_id, fetched_at) AS request",
    )


def extract_bundle_entries(validated: DataFrame) -> DataFrame:
    """Return one row per entry in each well-formed bundle page."""
    return explode_resources(validated.filter(f"NOT {IS_READ}")).drop("request")


def extract_resource_reads(validated: DataFrame) -> DataFrame:
    """Return each single-resource read with its resource or failure reason."""
    reads = validated.filter(IS_READ).selectExpr(
        "*", "problem IS NULL AS ok", "get(resources, 0).found_id AS found_id"
    )
    return reads.selectExpr(
        "response_id",
        "resource_type",
        "resource_id AS requested_id",
        "ok",
        "problem",
        "if(ok, found_id, NULL) AS returned_id",
        "if(ok, found_id <=> resource_id, NULL) AS id_matches",
        "if(ok, body, NULL) AS resource",
    )
