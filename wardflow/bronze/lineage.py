"""Lineage columns that link a Bronze record to its ingestion run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import current_timestamp_literal

LINEAGE_COLUMNS = ("_source_file", "_source_sha256", "_run_id", "_loaded_at")


def with_lineage(df: DataFrame, run_id: str) -> DataFrame:
    """Add the run ID and a load timestamp shared by all records."""
    return df.withColumns(
        {"_run_id": F.lit(run_id), "_loaded_at": current_timestamp_literal()}
    )


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in ``df``, for propagation to downstream layers."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]
