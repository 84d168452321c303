"""Silver patients: the latest valid row for each patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ranking import keep_latest
from wardflow.operators.rules import is_true

ATTRIBUTES = ("gender", "anchor_age", "anchor_year", "anchor_year_group", "dod")
VALID_CONDITION = (
    "subject_id IS NOT NULL AND anchor_year IS NOT NULL"
    " AND gender IN ('M', 'F') AND anchor_age BETWEEN 0 AND 120"
)


def clean_patients(raw: DataFrame) -> DataFrame:
    """Return the latest valid row for each patient.

    Invalid rows are filtered out before deduplication so they never supersede a valid row.
    """
    return keep_latest(
        raw.filter(VALID_CONDITION), ["subject_id"], ["ingested_at", "src_seq"]
    )


def rejection_reason() -> Column:
    """Build the ``rejection_reason`` column for raw rows excluded from Silver."""
    reason = F.when(is_true(VALID_CONDITION), "DUPLICATE_SUBJECT_ID").otherwise(
        "INVALID_PATIENT_DOMAIN"
    )
    return reason.alias("rejection_reason")


def get_rejected_patients(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return raw rows missing from ``clean``. The join key ``src_seq`` is unique, so there is no skew."""
    rejected = raw.join(clean.select("src_seq"), "src_seq", "left_anti")
    return rejected.select(*raw.columns, rejection_reason())
