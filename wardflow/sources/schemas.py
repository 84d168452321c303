"""Explicit schemas for all inputs, as Spark DDL."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns of the patient and admission extracts, in CSV column order.
_PATIENT_COLUMNS = (
    "subject_id bigint, gender string, anchor_age int, anchor_year int,"
    " anchor_year_group string, dod string"
)
_ADMISSION_COLUMNS = (
    "subject_id bigint, hadm_id bigint, admittime string, dischtime string, deathtime string,"
    " admission_type string, admit_provider_id string, admission_location string,"
    " discharge_location string, insurance string, language string, marital_status string,"
    " race string, edregtime string, edouttime string, hospital_expire_flag int"
)
CSV_SCHEMAS = {"patients": _PATIENT_COLUMNS, "admissions": _ADMISSION_COLUMNS}

TABLE_SCHEMAS = {
    "patients": f"src_seq bigint, {_PATIENT_COLUMNS}, ingested_at timestamp",
    "admissions": f"src_seq bigint, {_ADMISSION_COLUMNS}, ingested_at timestamp",
    "diagnoses_icd": (
        "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int"
    ),
    "labevents": (
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime string,"
        " storetime string, valuenum double, valueuom string, flag string, comments string"
    ),
    "prescriptions": (
        "subject_id bigint, hadm_id bigint, starttime string, stoptime string, drug string,"
        " dose_val_rx string, dose_unit_rx string, route string"
    ),
    "source_files": (
        "file_id bigint, dataset string, file_path string, delivered_at timestamp, content string"
    ),
    "clinical_events": (
        "message_id bigint, topic string, received_at timestamp, body string, handler_fault string"
    ),
    "fhir_responses": (
        "response_id bigint, call_id bigint, request_kind string, base_url string,"
        " resource_type string, resource_id string, url string, fetched_at timestamp,"
        " status_code int, content_type string, body string"
    ),
    "scoring_requests": (
        "request_id bigint, external_id string, subject_id bigint, hadm_id bigint,"
        " requested_at timestamp, age_at_admission double, length_of_stay_days double,"
        " prior_admissions double, gender string, admission_type string, insurance string"
    ),
    "risk_scores": (
        "score_id bigint, patient_id bigint, encounter_id bigint, model_name string,"
        " model_version string, risk_type string, risk_probability double,"
        " prediction_time timestamp, explanation string"
    ),
    "admission_vectors": "vector_id bigint, hadm_id bigint, embedding array<float>",
    "search_requests": (
        "request_id bigint, query_text string, result_limit int, subject_id bigint,"
        " query_vector array<float>"
    ),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def get_csv_schema(dataset: str, sequenced: bool = False) -> StructType:
    """Return a dataset's CSV schema, raising ``ValueError`` if it has no explicit schema.

    Sequenced files also include the source sequence number ``src_seq`` and ``ingested_at``.
    """
    if dataset not in CSV_SCHEMAS:
        raise ValueError(
            f"{dataset!r} has no explicit schema; {', '.join(CSV_SCHEMAS)} have one"
        )
    return (
        table_schema(dataset) if sequenced else StructType.fromDDL(CSV_SCHEMAS[dataset])
    )
