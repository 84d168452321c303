"""Silver diagnoses: normalised ICD codes, one row per admission and sequence number."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.lineage import get_lineage_columns
from wardflow.operators.columns import compute_once
from wardflow.operators.copies import collapse_duplicates, find_duplicate_keys
from wardflow.silver.quarantine import get_invalid_or_conflicting_rows

KEY = ("subject_id", "hadm_id", "seq_num")
VALID_CONDITION = (
    "subject_id IS NOT NULL AND hadm_id IS NOT NULL AND seq_num IS NOT NULL"
    r" AND icd_version IN (9, 10) AND icd_code RLIKE r'^[A-Z0-9]{3,7}\z'"
)


def normalise_diagnoses(raw: DataFrame) -> DataFrame:
    """Remove spaces and dots from ``icd_code`` and uppercase its ASCII letters, keeping all rows.

    Unicode uppercasing is avoided because it would turn invalid characters such as U+00DF (sharp s) into valid letters.
    """
    normalised_code = F.translate("icd_code", ascii_lowercase + " .", ascii_uppercase)
    return compute_once(raw, icd_code=normalised_code)


def clean_diagnoses(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Deduplicate valid rows to one per key with a ``copies`` count, dropping keys whose valid rows conflict."""
    repeated = repeated or find_duplicate_keys(raw, KEY)
    lineage_cols = get_lineage_columns(raw)
    valid = normalise_diagnoses(raw).filter(VALID_CONDITION)
    return collapse_duplicates(
        valid.select(*KEY, "icd_code", "icd_version", *lineage_cols),
        repeated,
        lineage_cols,
    )


def get_rejected_diagnoses(
    raw: DataFrame, clean: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Return invalid rows and all rows for keys with conflicting codes, as the latest code cannot be determined."""
    return get_invalid_or_conflicting_rows(
        raw, normalise_diagnoses, VALID_CONDITION, clean, repeated, "DIAGNOSIS"
    )
