"""Load CSV files from the data root's ``raw`` directory into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.bronze.lineage import with_lineage
from wardflow.operators.joins import lookup_join
from wardflow.sources.csv_files import check_sources, build_file_manifest, read_csv
from wardflow.sources.registry import HOSPITAL_REGISTRY, Dataset, Registry
from wardflow.storage.audit import logged_run
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def load_extract(
    lake: Lake,
    dataset: Dataset,
    run_id: str,
    schema: StructType | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Overwrite the dataset's Bronze table, inferring column types unless ``schema`` is given.

    If ``numbered`` is true, add a ``_source_order`` column ordered by file name and position
    within the file, so that last-write-wins deduplication is deterministic.
    """
    records_df = read_csv(lake, dataset.source_path, schema, dataset.multi_line)
    missing = sorted(set(dataset.required_columns) - set(records_df.columns))
    if missing:
        raise ValueError(
            f"{dataset.source_path} lacks required columns: {', '.join(missing)}"
        )
    manifest_df = materialize(build_file_manifest(lake, dataset.source_path))
    joined_df = (
        _with_source_order(records_df, manifest_df)
        if numbered
        else lookup_join(records_df, manifest_df, ["_file_path"], "left")
    )
    bronze_df = with_lineage(
        joined_df.drop("_file_path", "_file_bytes", "_split_start"), run_id
    )
    if dataset.multi_line or dataset.source_file.endswith(".gz"):
        # Non-splittable files are parsed by a single task; rebalance to parallelise the write.
        bronze_df = bronze_df.hint("rebalance", *dataset.partition_columns)
    return lake.replace(dataset.bronze_path, bronze_df, dataset.partition_columns)


def ingest_dataset(
    lake: Lake, name: str, registry: Registry = HOSPITAL_REGISTRY
) -> DataFrame:
    """Load a registered dataset with schema inference, log the run and return the Bronze table."""
    dataset = registry[name]
    with logged_run(lake, f"ingest:{name}") as run:
        check_sources(lake, registry, [name])
        bronze_df = load_extract(lake, dataset, run.run_id)
        run.records_processed = bronze_df.count()
    return bronze_df


def _with_source_order(records_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Join the manifest and add ``_source_order``: file offset + split byte offset + row index.

    File offsets give each file a disjoint range. The unpartitioned window is safe because it
    sorts one row per file, and Spark already holds that listing on the driver.
    """
    indexed_df = records_df.withColumn(
        "_count", F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    range_size = F.col("_file_bytes") + _ROWS_PER_TASK
    offsets_df = manifest_df.withColumn(
        "_first", F.sum(range_size).over(Window.orderBy("_file_path")) - range_size
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_file_path"], "left")
    return joined_df.withColumn(
        "_source_order", F.expr("_first + _split_start + _count")
    ).drop("_first", "_count")
