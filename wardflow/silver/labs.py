"""Silver laboratory results: one typed row per result id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.bronze.lineage import get_lineage_columns
from wardflow.functions.numbers import finite_or_null
from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.operators.copies import collapse_duplicates, find_duplicate_keys
from wardflow.silver.quarantine import get_invalid_or_conflicting_rows

KEY = ("labevent_id",)
TIMESTAMP_COLUMNS = ("charttime", "storetime")
VALID_CONDITION = (
    "labevent_id IS NOT NULL AND subject_id IS NOT NULL"
    " AND itemid IS NOT NULL AND charttime IS NOT NULL"
)
_SPECIMEN_COLUMNS = (*KEY, "subject_id", "hadm_id", "itemid", *TIMESTAMP_COLUMNS)
_RESULT_COLUMNS = ("valuenum", "valueuom", "flag", "comments")


def parse_labs(raw: DataFrame) -> DataFrame:
    """Parse the timestamp columns and replace NaN or infinite ``valuenum`` values with null."""
    timestamps = {name: parse_timestamp(name) for name in TIMESTAMP_COLUMNS}
    return compute_once(raw, **timestamps, valuenum=finite_or_null("valuenum"))


def clean_labs(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Deduplicate valid lab results by id, dropping ids with conflicting rows.

    ``known_at`` is the time the result first became available.
    """
    repeated = repeated or find_duplicate_keys(raw, KEY)
    lineage_columns = get_lineage_columns(raw)
    valid = parse_labs(raw).filter(VALID_CONDITION)
    deduplicated = collapse_duplicates(
        valid.select(*_SPECIMEN_COLUMNS, *_RESULT_COLUMNS, *lineage_columns),
        repeated,
        lineage_columns,
    )
    return deduplicated.selectExpr(
        *_SPECIMEN_COLUMNS,
        "greatest(charttime, storetime) AS known_at",
        *_RESULT_COLUMNS,
        *lineage_columns,
        "copies",
    )


def get_rejected_labs(
    raw: DataFrame, clean: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Return invalid rows and all rows of conflicting ids, since the latest version cannot be determined."""
    return get_invalid_or_conflicting_rows(
        raw, parse_labs, VALID_CONDITION, clean, repeated, "LABEVENT"
    )
