"""Convert Silver admissions into searchable text documents with provenance columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import format_utc_timestamp

DOCUMENT_TABLE = "retrieval/documents"
SOURCE = "silver.admissions"
DOCUMENT_ID_EXPR = "concat('admission-', hadm_id) AS document_id"
# Document template, the columns substituted into it (in order), and the placeholder for nulls.
TEMPLATE = (
    "Hospital admission type {}. Admission location {}. Discharge location {}."
    " Insurance {}. Race {}. Admitted {} and discharged {}."
)
DESCRIPTIVE_COLUMNS = (
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "race",
)
TIMESTAMP_COLUMNS = ("admittime", "dischtime")
MISSING = "unknown"


def build_documents(admissions: DataFrame) -> DataFrame:
    """Build one document per admission."""
    values = [F.coalesce(name, F.lit(MISSING)) for name in DESCRIPTIVE_COLUMNS] + list(
        map(format_utc_timestamp, TIMESTAMP_COLUMNS)
    )
    prefix, *suffixes = map(F.lit, TEMPLATE.split("{}"))
    text = F.concat(
        prefix, *(part for pair in zip(values, suffixes, strict=True) for part in pair)
    )
    return admissions.select(
        F.expr(DOCUMENT_ID_EXPR),
        text.alias("text"),
        F.lit(SOURCE).alias("source"),
        "subject_id",
        "hadm_id",
        "admission_type",
    )
