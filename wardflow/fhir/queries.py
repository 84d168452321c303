"""FHIR jobs over a directory of raw tables. Each writes its tables to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.fhir.publish import ResourceStore, publish_checks, publish_entries
from wardflow.fhir.records import publish_records
from wardflow.fhir.responses import (
    validate_responses,
    extract_next_links,
    extract_resource_reads,
)
from wardflow.fhir.searches import MAX_PAGES, harvest_searches, follow_search_pagination
from wardflow.sources.loads import split_into_batches
from wardflow.sources.tables import read_table
from wardflow.storage.lake import Lake


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhir_responses")


def fhir_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first server, type, id, status or structure rule that each response fails."""
    return publish_checks(Lake.scratch(spark), _read_responses(spark, data_dir))


def fhir_bundle_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resource in each well-formed bundle page."""
    return publish_entries(Lake.scratch(spark), _read_responses(spark, data_dir))


def fhir_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid page's next link and whether it has the same origin as the base URL."""
    return extract_next_links(validate_responses(_read_responses(spark, data_dir)))


def fhir_resource_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each single-resource read with its resource or failure reason."""
    return extract_resource_reads(validate_responses(_read_responses(spark, data_dir)))


def fhir_search_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources from the first five pages of every search that did not fail."""
    return harvest_searches(Lake.scratch(spark), _read_responses(spark, data_dir))


def fhir_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search completes within twenty pages, with the reason if it does not."""
    return follow_search_pagination(_read_responses(spark, data_dir), MAX_PAGES).drop(
        "visited"
    )


def fhir_resource_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resources in batches and return the most recently fetched version of each."""
    store = ResourceStore(Lake.scratch(spark))
    for batch in split_into_batches(_read_responses(spark, data_dir), "response_id"):
        store.load(batch)
    return store.resources.read()


def fhir_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest resource versions by server and patient."""
    lake = Lake.scratch(spark)
    store = ResourceStore(lake)
    store.load(_read_responses(spark, data_dir))
    return publish_records(lake, store.resources.read())
