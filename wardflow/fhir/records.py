"""Build typed patient, encounter and observation tables and a patient summary from the latest resources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.fhir.responses import RESOURCE_ID
from wardflow.functions.json_values import (
    as_number,
    as_string,
    field,
    member,
    parse_object,
)
from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.session import run_concurrently
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

SUMMARY_TABLE = "fhir/patient_summary"
UNLINKED_TABLE = "quarantine/fhir_resources"
# Maps each resource type to its target table and type-specific columns.
RECORD_TABLES = {
    "Patient": ("fhir/patients", ("gender", "birth_date")),
    "Encounter": ("fhir/encounters", ("status", "started_at", "ended_at")),
    "Observation": (
        "fhir/observations",
        ("status", "observed_at", "value", "value_as_written", "unit"),
    ),
}
_COMMON_COLUMNS = (
    "server",
    "resource_id",
    "patient_id",
    "response_id",
    "entry_number",
    "fetched_at",
)


def parse_resources(resources: DataFrame) -> DataFrame:
    """Add each resource's typed fields and its ``patient_id``, which is null without a valid reference.

    A valid reference is ``Patient/<id>``, optionally prefixed with the resource's own server URL. Fields
    with the wrong JSON type and unparseable timestamps become null.
    """

    def nested_field(parent: str, name: str) -> str:
        return field(member("sent", parent), name)

    parsed = compute_once(resources, sent=F.expr(parse_object("resource")))
    string_fields = {
        "gender": member("sent", "gender"),
        "birth_date": member("sent", "birthDate"),
        "status": member("sent", "status"),
        "reference": nested_field("subject", "reference"),
        "started_at": nested_field("period", "start"),
        "ended_at": nested_field("period", "end"),
        "observed_at": member("sent", "effectiveDateTime"),
        "unit": nested_field("valueQuantity", "unit"),
    }
    raw_fields = {
        name: F.expr(sql)
        for name, sql in (
            string_fields | {"quantity": nested_field("valueQuantity", "value")}
        ).items()
    }
    decoded = compute_once(
        parsed.withColumns(raw_fields),
        **{name: F.expr(as_string(name)) for name in string_fields},
    )
    relative_ref = "if(startswith(reference, server || '/Patient/'), substring(reference, length(server) + 2), reference)"
    subject_id = f"nullif(regexp_extract({relative_ref}, r'^Patient/({RESOURCE_ID.removeprefix('^')})', 1), '')"
    return decoded.withColumns(
        {
            "patient_id": F.expr(
                f"if(resource_type = 'Patient', resource_id, {subject_id})"
            ),
            "value": F.expr(as_number("quantity")),
            "value_as_written": F.expr(
                f"if({as_number('quantity')} IS NULL, NULL, quantity)"
            ),
            **{
                name: parse_timestamp(name)
                for name in ("started_at", "ended_at", "observed_at")
            },
        }
    ).drop("sent", "reference", "quantity")


def summarise_patients(records: DataFrame) -> DataFrame:
    """Summarise records by server and patient. Partial aggregation before the shuffle avoids key skew."""
    patient_filter, encounter_filter, observation_filter = (
        f"FILTER (WHERE resource_type = '{resource_type}')"
        for resource_type in RECORD_TABLES
    )
    return (
        records.filter("patient_id IS NOT NULL")
        .groupBy("server", "patient_id")
        .agg(
            F.expr(f"count(*) {patient_filter} > 0 AS has_patient"),
            F.expr(f"max(gender) {patient_filter} AS gender"),
            F.expr(f"max(birth_date) {patient_filter} AS birth_date"),
            F.expr(f"count(*) {encounter_filter} AS encounters"),
            F.expr(f"count(*) {observation_filter} AS observations"),
            F.expr(f"min(started_at) {encounter_filter} AS first_encounter_at"),
            F.expr(f"max(ended_at) {encounter_filter} AS latest_encounter_end"),
            F.expr(f"max(observed_at) {observation_filter} AS last_observed_at"),
        )
    )


def publish_records(lake: Lake, resources: DataFrame) -> DataFrame:
    """Overwrite the typed tables, unlinked-resource quarantine and patient summary; return the summary."""
    unlinked_json = F.expr("if(patient_id IS NULL, resource, NULL)")
    records = materialize(
        parse_resources(resources).withColumn("resource", unlinked_json),
        ["resource_type"],
    )

    def write_typed_table(resource_type: str) -> None:
        table, columns = RECORD_TABLES[resource_type]
        linked = records.filter(
            f"resource_type = '{resource_type}' AND patient_id IS NOT NULL"
        )
        lake.replace(table, linked.select(*_COMMON_COLUMNS, *columns))

    summary, *_ = run_concurrently(
        lake.spark,
        lambda: lake.replace(SUMMARY_TABLE, summarise_patients(records)),
        lambda: lake.replace(
            UNLINKED_TABLE,
            records.filter("patient_id IS NULL").select(*resources.columns),
        ),
        *(partial(write_typed_table, resource_type) for resource_type in RECORD_TABLES),
    )
    return summary
