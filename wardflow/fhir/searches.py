"""Follow FHIR search pagination links, up to a page limit and within the same origin.

The traversal carries only ids. Response bodies are joined back for the pages a search visited,
so a call with many pages is never collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.fhir.responses import (
    IS_READ,
    RESOURCE_VALUES,
    validate_responses,
    with_origin_check,
)
from wardflow.functions.json_values import as_json, as_string, field, let
from wardflow.operators.chains import follow_links
from wardflow.operators.joins import lookup_join
from wardflow.storage.lake import Lake

DEFAULT_PAGES = 5
MAX_PAGES = 20
OUTCOME_TABLE = "fhir/search_outcomes"
HARVEST_TABLE = "fhir/harvested_resources"
SUCCEEDED = "outcome IN ('COMPLETE', 'PAGE_LIMIT')"


def follow_search_pagination(
    responses: DataFrame, page_limit: int = DEFAULT_PAGES
) -> DataFrame:
    """Return each search's pagination outcome and its ``visited`` response ids."""
    if not 1 <= page_limit <= MAX_PAGES:
        raise ValueError(f"page_limit must be 1 to {MAX_PAGES}, not {page_limit}")
    paths = follow_links(_resolve_page_links(responses), page_limit)
    truncation_reason = f"if(size(path) = {page_limit}, 'PAGE_LIMIT', 'MISSING_PAGE')"
    outcomes = paths.selectExpr(
        "*", f"coalesce(element_at(path, -1).ending, {truncation_reason}) AS outcome"
    )
    return outcomes.selectExpr(
        "node AS search_id",
        "outcome",
        "size(path) AS pages",
        "element_at(path, -1).response_id AS last_response_id",
        f"if({SUCCEEDED}, aggregate(path, 0L, (sum, page) -> sum + page.entries), 0) AS resources",
        "path.response_id AS visited",
    )


def harvest_searches(
    lake: Lake, responses: DataFrame, page_limit: int = DEFAULT_PAGES
) -> DataFrame:
    """Write all search outcomes, then write and return the resources from successful searches."""
    outcomes = lake.replace(
        OUTCOME_TABLE, follow_search_pagination(responses, page_limit)
    )
    visited_pages = outcomes.filter(SUCCEEDED).selectExpr(
        "search_id", "posexplode(visited) AS (page, response_id)"
    )
    entries = responses.join(visited_pages, "response_id").selectExpr(
        "search_id",
        "page",
        "resource_type",
        f"posexplode({RESOURCE_VALUES}) AS (place, resource)",
    )
    resources = entries.selectExpr(
        "search_id",
        "page + 1 AS page_number",
        "place + 1 AS entry_number",
        "resource_type",
        f"{let('id', field('resource', 'id'), as_string('id'))} AS resource_id",
        f"{as_json('resource')} AS resource",
    )
    return lake.replace(HARVEST_TABLE, resources)


def _resolve_page_links(responses: DataFrame) -> DataFrame:
    """Resolve each page to a stop reason or, if it has none, the latest response for its next URL."""
    pages = responses.filter(f"NOT {IS_READ}")
    latest_responses = pages.groupBy("call_id", F.col("url").alias("next_url")).agg(
        F.expr("max(response_id) AS next_response")
    )
    validated_pages = with_origin_check(validate_responses(pages)).selectExpr(
        "response_id",
        "call_id",
        "next_url",
        "request_kind = 'search' AS is_start",
        "size(resources) AS entries",
        "CASE WHEN problem IS NOT NULL THEN problem WHEN next_url IS NULL THEN 'COMPLETE'"
        " WHEN NOT same_origin THEN 'LEFT_ORIGIN' END AS ending",
    )
    return lookup_join(
        validated_pages, latest_responses, ["call_id", "next_url"], "left"
    ).selectExpr(
        "response_id AS node",
        "is_start",
        "struct(response_id, entries, ending) AS step",
        "if(ending IS NULL, next_response, NULL) AS next",
    )
