"""Load source files for registered datasets into Bronze using schema inference."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardflow.bronze.deliveries import inspect_files, explode_records
from wardflow.bronze.inference import infer_column_types
from wardflow.bronze.lineage import LINEAGE_COLUMNS, with_lineage
from wardflow.functions.times import parse_timestamp
from wardflow.operators.ranking import top_n_per_key
from wardflow.session import run_concurrently
from wardflow.sources.registry import HOSPITAL_REGISTRY, Dataset, Registry
from wardflow.storage.audit import logged_run
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

# Limit typed columns per dataset, preferring those found in the most files. The rest stay as strings in a map.
MAX_TYPED_COLUMNS = 200
OTHER_FIELDS_COLUMN = "_other_fields"


def ingest_files(
    lake: Lake,
    files_df: DataFrame,
    datasets: Sequence[str] | None = None,
    registry: Registry = HOSPITAL_REGISTRY,
) -> DataFrame:
    """Overwrite the Bronze tables for ``datasets`` (all by default) and return each file's status.

    Invalid files are skipped entirely and do not block other files.
    """
    selected = {name: registry[name] for name in datasets or registry}
    if datasets:
        files_df = files_df.filter(F.col("dataset").isin(*selected))
    with logged_run(lake, "ingest") as run:
        staged = _stage_files(files_df, registry)
        columns, totals = run_concurrently(
            lake.spark,
            lambda: _collect_inferred_columns(staged, selected),
            lambda: _count_records_by_dataset(staged, selected),
        )
        load_tasks = (
            partial(_load_dataset, lake, staged, *item, columns, totals)
            for item in selected.items()
        )
        run_concurrently(lake.spark, *load_tasks)
        run.records_processed, run.records_failed = map(
            sum, zip(*totals.values(), strict=True)
        )
    return staged.selectExpr(
        "file_id",
        "dataset",
        "if(failure IS NULL, 'SUCCESS', 'FAILED') AS status",
        "failure",
        "records_processed",
    )


def _stage_files(files_df: DataFrame, registry: Registry) -> DataFrame:
    """Split files into lines once and stage them by dataset, so each load scans only its own partition."""
    inspected_df = inspect_files(files_df, registry).selectExpr(
        "file_id",
        "dataset",
        "file_name",
        "sha256",
        "header",
        "if(failure IS NULL, records, NULL) AS records",
        "failure",
        "records_processed",
        "coalesce(array_size(records), 0) - records_processed AS records_failed",
        "if(failure IS NULL, dataset, NULL) AS target",
    )
    return materialize(inspected_df, partition_by=["target"])


def _count_records_by_dataset(
    staged: DataFrame, dataset_names: Collection[str]
) -> dict[str, tuple[int, int]]:
    """Return the record counts of valid files and failed files for each dataset."""
    grouped = staged.filter(F.col("dataset").isin(*dataset_names)).groupBy("dataset")
    totals_df = grouped.agg(
        F.expr("struct(sum(records_processed), sum(records_failed))")
    )
    return dict.fromkeys(dataset_names, (0, 0)) | dict(totals_df.collect())


def _load_dataset(
    lake: Lake,
    staged: DataFrame,
    name: str,
    dataset: Dataset,
    columns: Sequence[Row],
    totals: Mapping[str, tuple[int, int]],
) -> None:
    with logged_run(lake, f"ingest:{name}") as run:
        records_df = explode_records(staged.filter(F.col("target") == name))
        typed_df = _cast_records(
            records_df, [column for column in columns if column.dataset == name]
        )
        partition_columns = [
            key for key in dataset.partition_columns if key in typed_df.columns
        ]
        lake.replace(
            dataset.bronze_path, with_lineage(typed_df, run.run_id), partition_columns
        )
        run.records_processed, run.records_failed = totals[name]


def _collect_inferred_columns(
    inspected_df: DataFrame, datasets: Mapping[str, Dataset]
) -> list[Row]:
    """Collect the columns to cast, in header order. Required and partition columns take priority."""
    declared_columns = [
        name
        for dataset in datasets.values()
        for name in (*dataset.required_columns, *dataset.partition_columns)
    ]
    inferred_df = infer_column_types(inspected_df).withColumn(
        "declared", F.col("column_name").isin(declared_columns)
    )
    top_columns_df = top_n_per_key(
        inferred_df,
        ["dataset"],
        ["declared DESC", "files DESC", "position", "column_name"],
        MAX_TYPED_COLUMNS,
    )
    return sorted(
        top_columns_df.select(
            "position", "column_name", "dataset", "inferred_type"
        ).collect()
    )


def _cast_records(records_df: DataFrame, columns: Sequence[Row]) -> DataFrame:
    def cast_column(index: int, data_type: str) -> Column:
        raw_column = f"text_{index}"
        return (
            parse_timestamp(raw_column)
            if data_type == "timestamp"
            else F.col(raw_column).cast(data_type)
        )

    raw_df = records_df.withColumns(
        {
            f"text_{i}": F.col("record")[column.column_name]
            for i, column in enumerate(columns)
        }
    )
    typed_names = [column.column_name for column in columns]
    output_names = _resolve_case_conflicts(typed_names)
    return raw_df.select(
        *(
            cast_column(i, column.inferred_type).alias(output_names[i])
            for i, column in enumerate(columns)
        ),
        F.map_filter("record", lambda name, _: ~name.isin(typed_names)).alias(
            OTHER_FIELDS_COLUMN
        ),
        F.col("file_name").alias("_source_file"),
        F.col("sha256").alias("_source_sha256"),
    )


def _resolve_case_conflicts(names: Iterable[str]) -> list[str]:
    """Append underscores to names already in use, since Spark cannot write names differing only in case."""
    used_names = {*LINEAGE_COLUMNS, OTHER_FIELDS_COLUMN}
    resolved_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        resolved_names.append(name)
    return resolved_names
