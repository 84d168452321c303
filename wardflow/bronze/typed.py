"""Load source files with an explicit schema. Each file is either loaded in full or rejected."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from wardflow.bronze.deliveries import inspect_files
from wardflow.bronze.lineage import with_lineage
from wardflow.functions.csv_text import split_fields, is_integer
from wardflow.operators.joins import lookup_join
from wardflow.operators.rules import first_failed_rule
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.sources.schemas import get_csv_schema
from wardflow.storage.audit import new_run_id
from wardflow.storage.lake import Lake


class TypedLoadResult(NamedTuple):
    """The loaded Bronze table and the quarantined files."""

    records: DataFrame
    rejected_files: DataFrame


def load_typed(
    lake: Lake,
    files_df: DataFrame,
    dataset: str,
    registry: Registry = HOSPITAL_REGISTRY,
    run_id: str | None = None,
) -> TypedLoadResult:
    """Overwrite a dataset's Bronze table with records from valid files and quarantine invalid files."""
    schema = get_csv_schema(dataset)
    dataset_files_df = files_df.filter(F.col("dataset") == dataset)
    rejected_df = lake.replace(
        f"quarantine/{dataset}_files",
        _find_first_errors(inspect_files(dataset_files_df, registry), schema),
    )
    valid_files_df = lookup_join(
        dataset_files_df, rejected_df.select("file_id"), ["file_id"], "left_anti"
    )
    lines_df = inspect_files(valid_files_df, registry).selectExpr(
        "*", "posexplode(records) AS (place, line)"
    )
    records_df = lines_df.withColumn("texts", split_fields("line")).selectExpr(
        "file_id AS _file_id",
        "place + 1L AS _record_number",
        *(
            f"cast(nullif(texts[{i}], '') AS {field.dataType.simpleString()}) AS {field.name}"
            for i, field in enumerate(schema)
        ),
        "delivered_at AS _delivered_at",
        "file_name AS _source_file",
        "sha256 AS _source_sha256",
    )
    config = registry[dataset]
    bronze_df = with_lineage(records_df, run_id or new_run_id())
    return TypedLoadResult(
        lake.replace(config.bronze_path, bronze_df, config.partition_columns),
        rejected_df,
    )


def _find_first_errors(inspected_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each invalid file's first rejection ``reason`` and record number (0 for file or header errors)."""
    header_error = F.when(
        F.transform("header", F.lower) != F.lit(schema.names), "BAD_HEADER"
    )
    lines_df = inspected_df.withColumn(
        "fault", F.coalesce("problem", header_error)
    ).selectExpr(
        "file_id",
        "file_path",
        "fault",
        "posexplode(if(fault IS NULL, records, array(''))) AS (place, line)",
    )
    rules = {"BAD_FIELD_COUNT": F.size("texts") == len(schema)}
    for i, field in enumerate(schema):
        if isinstance(field.dataType, IntegralType):
            value_expr = f"get(texts, {i})"
            is_valid_integer = is_integer(value_expr, field.dataType.simpleString())
            rules[f"BAD_INTEGER({field.name})"] = (
                F.expr(f"{value_expr} = ''") | is_valid_integer
            )
    validated_df = lines_df.withColumn("texts", split_fields("line")).select(
        "file_id",
        "file_path",
        F.expr("if(fault IS NULL, place + 1L, 0) AS record_number"),
        F.coalesce("fault", first_failed_rule(rules)).alias("reason"),
    )
    first_errors_df = validated_df.groupBy("file_id", "file_path").agg(
        F.expr("min(if(reason IS NULL, NULL, struct(record_number, reason))) AS first")
    )
    return first_errors_df.filter("first IS NOT NULL").select(
        "file_id", "file_path", "first.*"
    )
