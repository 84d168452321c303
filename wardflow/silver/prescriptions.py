"""Silver prescriptions: typed and deduplicated, with normalised drug names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.lineage import get_lineage_columns
from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.operators.copies import min_row_aggregates
from wardflow.silver.quarantine import get_invalid_rows

TIMES = ("starttime", "stoptime")
VALID_CONDITION = (
    "subject_id IS NOT NULL AND hadm_id IS NOT NULL AND drug != ''"
    " AND coalesce(stoptime, starttime) >= starttime"
)
_PRESCRIPTION_COLUMNS = (
    "subject_id",
    "hadm_id",
    *TIMES,
    "drug",
    "dose_val_rx",
    "dose_unit_rx",
    "route",
)


def parse_prescriptions(raw: DataFrame) -> DataFrame:
    """Parse the timestamp columns, and trim and lowercase the drug name."""
    timestamps = {name: parse_timestamp(name) for name in TIMES}
    return compute_once(raw, **timestamps, drug=F.expr("lower(trim(drug))"))


def clean_prescriptions(raw: DataFrame) -> DataFrame:
    """Deduplicate valid prescriptions, recording the number of occurrences in ``copies``."""
    valid = parse_prescriptions(raw).filter(VALID_CONDITION)
    return valid.groupBy(*_PRESCRIPTION_COLUMNS).agg(
        *min_row_aggregates(get_lineage_columns(raw)), F.expr("count(*) AS copies")
    )


def get_rejected_prescriptions(raw: DataFrame) -> DataFrame:
    """Return invalid rows. An admission can have many prescriptions, so valid rows never conflict."""
    return get_invalid_rows(raw, parse_prescriptions, VALID_CONDITION, "PRESCRIPTION")
