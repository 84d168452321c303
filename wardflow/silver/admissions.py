"""Silver admissions: the latest valid record for each admission, with parsed timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.operators.ranking import keep_latest
from wardflow.operators.rules import is_true

REQUIRED_TIMESTAMP_COLUMNS = ("admittime", "dischtime")
OPTIONAL_TIMESTAMP_COLUMNS = ("deathtime", "edregtime", "edouttime")
VERSION_ORDER = ("ingested_at", "src_seq")
VALID_CONDITION = (
    "subject_id IS NOT NULL AND hadm_id IS NOT NULL"
    " AND dischtime >= admittime AND hospital_expire_flag IN (0, 1)"
)


def parse_admissions(raw: DataFrame) -> DataFrame:
    """Parse the five timestamp columns, keeping all rows. Unparseable values become null."""
    parsed = compute_once(
        raw, **{name: parse_timestamp(name) for name in REQUIRED_TIMESTAMP_COLUMNS}
    )
    return parsed.withColumns(
        {name: parse_timestamp(name) for name in OPTIONAL_TIMESTAMP_COLUMNS}
    )


def clean_admissions(raw: DataFrame) -> DataFrame:
    """Return the latest row per admission. Invalid rows are dropped first so they never supersede a valid one."""
    return keep_latest(
        parse_admissions(raw).filter(VALID_CONDITION), ["hadm_id"], VERSION_ORDER
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a parsed row that was excluded from Silver."""
    reason = F.when(is_true(VALID_CONDITION), "DUPLICATE_HADM_ID").otherwise(
        "INVALID_ADMISSION_DOMAIN"
    )
    return reason.alias("rejection_reason")


def get_rejected_admissions(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the raw rows missing from ``clean``. The join key ``src_seq`` is unique, so the join has no skew."""
    rejected = raw.join(clean.select("src_seq"), "src_seq", "left_anti")
    return parse_admissions(rejected).select(*raw.columns, rejection_reason())
