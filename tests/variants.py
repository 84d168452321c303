"""Generate skewed, extreme-value and empty variants of the raw tables. All changes are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import connect_duckdb
from wardflow.sources.schemas import TABLE_SCHEMAS
from wardflow.sources.tables import table_path

HOT_SUBJECT_ID = 10_000_000
HOT_HADM_ID = 7
HOT_UUID = "00000000-0000-4000-8000-000000000007"


def _skew_column(remainder: int, value: object, column: str) -> str:
    """Return a SQL expression that sets ``column`` to ``value`` in a third of the rows."""
    return f"if(n % 3 = {remainder}, {value}, {column}) AS {column}"


def _inject_nulls(*columns: str) -> str:
    """Return SQL expressions that set about 4% of each column's values to null."""
    return ", ".join(
        f"if(hash(n, '{name}') % 25 = 0, NULL, {name}) AS {name}" for name in columns
    )


def _with_hot_uuid(field: str) -> str:
    return f"""regexp_replace(body, '"{field}": ?"[^"]*"', '"{field}":"{HOT_UUID}"')"""


_CHILD_TABLE_SKEW_EXPRS = f"{_skew_column(0, HOT_SUBJECT_ID, 'subject_id')}, {_skew_column(0, HOT_HADM_ID, 'hadm_id')}"
_SKEW_EXPRS = {
    "patients": f"{_skew_column(0, HOT_SUBJECT_ID, 'subject_id')}, {_inject_nulls('gender', 'anchor_year_group')}",
    "admissions": (
        f"if(n % 3 = 0 OR n % 6 = 1, {HOT_SUBJECT_ID}, subject_id) AS subject_id,"
        f" if(n % 6 = 1, {HOT_HADM_ID}, hadm_id) AS hadm_id,"
        f" {_inject_nulls('admission_type', 'insurance', 'dischtime', 'race')}"
    ),
    "diagnoses_icd": f"{_CHILD_TABLE_SKEW_EXPRS}, {_skew_column(0, '(n // 4)::INT', 'seq_num')}, {_inject_nulls('icd_code')}",
    "labevents": f"{_CHILD_TABLE_SKEW_EXPRS}, {_skew_column(1, 5, 'labevent_id')}, {_inject_nulls('storetime', 'valuenum')}",
    "prescriptions": f"{_CHILD_TABLE_SKEW_EXPRS}, {_inject_nulls('drug', 'starttime')}",
    "source_files": _skew_column(
        0,
        "'subject_id,hadm_id,icd_code,icd_version' || chr(10) || '1,2,A01,10'",
        "content",
    ),
    "clinical_events": (
        f"CASE n % 3 WHEN 0 THEN {_with_hot_uuid('event_id')} WHEN 1 THEN"
        f" {_with_hot_uuid('correlation_id')} ELSE body END AS body,"
        " if(n % 3 = 0 AND n < 25, 'timeout', handler_fault) AS handler_fault"
    ),
    "fhir_responses": "if(call_id % 2 = 0, 0, call_id) AS call_id",
    "scoring_requests": (
        f"""{_skew_column(0, HOT_SUBJECT_ID, "subject_id")}, {_skew_column(1, "'again'", "external_id")},"""
        f" {_inject_nulls('insurance')}"
    ),
    "risk_scores": (
        f"if(n % 2 = 0, {HOT_SUBJECT_ID}, patient_id) AS patient_id,"
        f" {_skew_column(0, HOT_HADM_ID, 'encounter_id')}, {_skew_column(1, '0.29::DOUBLE', 'risk_probability')}"
    ),
    "admission_vectors": (
        f"{_skew_column(0, 'range(32)::FLOAT[]', 'embedding')}, {_skew_column(1, HOT_HADM_ID, 'hadm_id')}"
    ),
    "search_requests": (
        f"{_skew_column(0, HOT_SUBJECT_ID, 'subject_id')},"
        " if(n % 7 = 0, range(32)::FLOAT[], query_vector) AS query_vector"
    ),
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    'say "x"',
    "back\\slash",
    "two\nlines",
    "%s {0} $1",
    "ß",
    "\uff5e",
    "🙂",
    "null",
    "a=b,c",
]
_EDGE_CASE_TIMESTAMPS = [
    "1001-01-01",
    "1582-10-10 00:00:00",
    "1969-12-31T23:59:59.9999999",
    " 2999-12-31 23:59:59-12:30 ",
]
_EXTREME_VALUES = {
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -1, 2**63 - 1, -(2**63)],
    pa.float64(): [0.0, 1.0, 5e-324, 1e12, math.nan, math.inf, -math.inf],
    pa.string(): _EDGE_CASE_STRINGS,
    pa.timestamp("us", "UTC"): [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2999, 1, 1, tzinfo=UTC),
    ],
    pa.list_(pa.field("element", pa.float32())): [
        [],
        [3e38] * 32,
        [1e-44] * 32,
        [math.inf] * 32,
        [-1.0] * 33,
    ],
}
# Unique and non-null constraints guaranteed by the source tables.
_UNIQUE_COLUMNS = {
    "src_seq",
    "file_id",
    "message_id",
    "response_id",
    "request_id",
    "score_id",
    "vector_id",
}
_NON_NULL_COLUMNS = {
    "patients": {"ingested_at"},
    "admissions": {"ingested_at"},
    "source_files": {"dataset", "delivered_at", "file_path"},
    "clinical_events": {"received_at", "topic"},
    "fhir_responses": {
        "base_url",
        "call_id",
        "fetched_at",
        "request_kind",
        "resource_type",
        "status_code",
        "url",
    },
    "scoring_requests": {"requested_at"},
    "risk_scores": {
        "model_name",
        "model_version",
        "patient_id",
        "prediction_time",
        "risk_probability",
        "risk_type",
    },
    "admission_vectors": {"hadm_id"},
}


def write_extreme_dataset(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Copy the dataset, replacing some values with type extremes, nulls or values from other rows."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        columns = table.to_pydict()
        for field in (
            field for field in table.schema if field.name not in _UNIQUE_COLUMNS
        ):
            values = columns[field.name]
            replacements = _EXTREME_VALUES[field.type] + rng.choices(values, k=3)
            replacements += (
                [] if field.name in _NON_NULL_COLUMNS.get(name, ()) else [None]
            )
            replacements += (
                _EDGE_CASE_TIMESTAMPS * 3
                if field.type == pa.string() and field.name.endswith("time")
                else []
            )
            columns[field.name] = [
                rng.choice(replacements) if rng.random() < 0.1 else value
                for value in values
            ]
        pq.write_table(
            pa.table(columns, table.schema), table_path(str(target_dir), name)
        )
    return str(target_dir)


def write_skewed_dataset(source_dir: str, target_dir: Path) -> str:
    """Copy the dataset, adding nulls and hot keys that each cover about a third of their table."""
    with connect_duckdb(source_dir) as conn:
        for name, skew_exprs in _SKEW_EXPRS.items():
            row_number_query = f"SELECT *, row_number() OVER () AS n FROM {name}"
            skewed = conn.sql(
                f"SELECT * EXCLUDE (n) REPLACE ({skew_exprs}) FROM ({row_number_query})"
            )
            skewed.write_parquet(table_path(str(target_dir), name))
    return str(target_dir)


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    with connect_duckdb(source_dir) as conn:
        for name in TABLE_SCHEMAS:
            conn.sql(f"FROM {name} LIMIT 0").write_parquet(
                table_path(str(target_dir), name)
            )
    return str(target_dir)
