"""Job that loads delivered patient and admission files into Silver, with source file and run lineage per row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.typed import load_typed
from wardflow.operators.columns import union_all
from wardflow.quality.gate import to_keyed_table, publish_layers_or_raise
from wardflow.quality.keys import profile_tables
from wardflow.session import run_concurrently
from wardflow.silver.publish import SILVER_KEYS, SilverTables, stage_silver
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.storage.audit import logged_run
from wardflow.storage.lake import Lake, Version

DATASETS = ("patients", "admissions")


def process_deliveries(
    lake: Lake, files: DataFrame, registry: Registry = HOSPITAL_REGISTRY
) -> DataFrame:
    """Overwrite Bronze, Silver and quarantine from delivered files, and return record-level lineage.

    The latest version of a row is determined by delivery time, then file ID, then record number
    within the file. A redelivered file supersedes its earlier copy.
    """
    with logged_run(lake, "refine_deliveries") as run:
        process = partial(_process_dataset, lake, files, registry, run.run_id)
        silver = run_concurrently(
            lake.spark, *(partial(process, name) for name in DATASETS)
        )
        keyed_tables = (
            to_keyed_table(tables.clean, *SILVER_KEYS[name])
            for name, tables in zip(DATASETS, silver, strict=True)
        )
        profiles, *quarantine_counts = run_concurrently(
            lake.spark,
            profile_tables(keyed_tables).collect,
            *(tables.quarantine.rows.count for tables in silver),
        )
        run.records_processed, run.records_failed = sum(
            profile.row_count for profile in profiles
        ), sum(quarantine_counts)
        publish_layers_or_raise(lake, [tables.clean for tables in silver], profiles)
    return union_all(
        _record_lineage(version) for tables in silver for version in tables
    )


def _process_dataset(
    lake: Lake, files: DataFrame, registry: Registry, run_id: str, name: str
) -> SilverTables[Version]:
    bronze_df = load_typed(lake, files, name, registry, run_id).records
    ordering_cols = {
        "ingested_at": F.col("_delivered_at"),
        "src_seq": F.struct("_file_id", "_record_number"),
    }
    return stage_silver(lake, name, bronze_df.withColumns(ordering_cols))


def _record_lineage(version: Version) -> DataFrame:
    layer, dataset = version.name.split("/")
    return version.rows.selectExpr(
        f"'{dataset}' AS dataset",
        "_file_id AS file_id",
        "_record_number AS record_number",
        "subject_id",
        "hadm_id" if dataset == "admissions" else "bigint(NULL) AS hadm_id",
        f"'{layer}' AS layer",
        (
            "rejection_reason"
            if layer == "quarantine"
            else "string(NULL) AS rejection_reason"
        ),
        "_source_file AS source_file",
        "_source_sha256 AS source_sha256",
        "_run_id AS run_id",
        "_loaded_at AS loaded_at",
    )
