"""Write response validation results, bundle entries and the latest version of each resource."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.fhir.responses import (
    IS_READ,
    extract_bundle_entries,
    validate_responses,
    explode_resources,
)
from wardflow.session import run_concurrently
from wardflow.storage.incremental import AppendTable, MergeTable, CommitMarker
from wardflow.storage.lake import Lake

RESPONSE_CHECK_TABLE = "fhir/response_checks"
ENTRY_TABLE = "fhir/bundle_entries"
RESOURCE_KEY = ("server", "resource_type", "resource_id")


def publish_checks(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write and return each response's validation result, quarantining invalid responses in full."""
    validated = validate_responses(responses).select(*responses.columns, "problem")
    results = validated.withColumn("body", F.expr("if(problem IS NULL, NULL, body)"))
    stored = lake.replace_with_side_table(
        RESPONSE_CHECK_TABLE, results, "quarantine", "problem IS NOT NULL"
    )
    return stored.select("response_id", "request_kind", "problem")


def publish_entries(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write the accepted bundle entries, quarantine the rejected ones, and return both."""
    entries = extract_bundle_entries(validate_responses(responses))
    return lake.replace_with_side_table(
        ENTRY_TABLE, entries, "quarantine", "NOT accepted"
    )


class ResourceStore:
    """Stores the last fetched version of each resource. Loads are idempotent and order-independent."""

    def __init__(self, lake: Lake) -> None:
        self.progress = CommitMarker(lake, "fhir_resources")
        self.resources = MergeTable(
            self.progress, "fhir/resources", _get_latest_versions
        )
        self.loaded = AppendTable(
            self.progress, "fhir/loaded_responses", ["response_id"]
        )

    def load(self, responses: DataFrame) -> None:
        """Upsert resources from responses that have not already been loaded."""
        new_responses = self.loaded.unseen(responses)
        run_concurrently(
            responses.sparkSession,
            lambda: self.resources.write(_extract_resource_versions(new_responses)),
            lambda: self.loaded.write(new_responses.select("response_id")),
        )
        self.progress.commit()


def _extract_resource_versions(responses: DataFrame) -> DataFrame:
    valid_resources = explode_resources(validate_responses(responses)).filter(
        f"accepted AND id_valid AND (NOT request.{IS_READ} OR resource_id = request.resource_id)"
    )
    return valid_resources.selectExpr(
        "trim(TRAILING '/' FROM request.base_url) AS server",
        "found_type AS resource_type",
        "resource_id",
        "response_id",
        "entry_number",
        "request.fetched_at",
        "request.fetched_at AS first_fetched_at",
        "1L AS copies",
        "resource",
    )


def _get_latest_versions(copies: DataFrame) -> DataFrame:
    merged = copies.groupBy(*RESOURCE_KEY).agg(
        F.expr(
            "max(struct(fetched_at, response_id, entry_number, resource)) AS current"
        ),
        F.expr("min(first_fetched_at) AS first_fetched_at"),
        F.expr("sum(copies) AS copies"),
    )
    return merged.select("*", "current.*").select(*copies.columns)
