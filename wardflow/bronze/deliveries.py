"""Validate source CSV files, represented as one row per file with the text in ``content``.

Each file is validated independently, so no shuffle is needed and an invalid file cannot affect others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.constants import lookup_constant
from wardflow.functions.csv_text import split_fields, split_lines
from wardflow.operators.columns import compute_once
from wardflow.operators.rules import first_failed_rule
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry

MANIFEST_TABLE = "audit/source_manifest"


def preflight(files_df: DataFrame, registry: Registry = HOSPITAL_REGISTRY) -> DataFrame:
    """Add each file's name, size and checksum, and its first failed check as ``problem``."""
    first_error = first_failed_rule(
        {
            "UNKNOWN_DATASET": F.col("dataset").isin(*registry),
            "UNSAFE_PATH": r"file_path NOT RLIKE r'^/|(?:^|/)\.\.(?:/|\z)'",
            "MISSING": "content IS NOT NULL",
            "EMPTY": "content != ''",
        }
    )
    return files_df.selectExpr(
        "*",
        "substring_index(file_path, '/', -1) AS file_name",
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    ).withColumn("problem", first_error)


def inspect_files(
    files_df: DataFrame, registry: Registry = HOSPITAL_REGISTRY
) -> DataFrame:
    """Run the preflight checks and add each file's ``header``, ``records`` and ``missing_columns``.

    If a file cannot be ingested, ``failure`` holds the reason and ``records_processed`` is 0.
    """
    split_df = compute_once(preflight(files_df, registry), lines=split_lines("content"))
    required = {name: dataset.required_columns for name, dataset in registry.items()}
    missing = F.sort_array(
        F.array_except(
            lookup_constant(F.col("dataset"), required, "array<string>"), "header"
        )
    )
    return (
        split_df.withColumn(
            "header", F.coalesce(split_fields("get(lines, 0)"), F.array())
        )
        .withColumn("records", F.expr("slice(lines, 2, size(lines))"))
        .withColumn("missing_columns", missing)
        .withColumn(
            "failure",
            F.coalesce(
                "problem", F.when(F.size("missing_columns") > 0, "MISSING_COLUMNS")
            ),
        )
        .withColumn(
            "records_processed", F.expr("if(failure IS NULL, size(records), 0L)")
        )
    )


def loadable_column_names() -> Column:
    """Return the header with empty names and duplicates of earlier names replaced by null."""
    return F.expr(
        "transform(header, (name, i) ->"
        " if(name != '' AND array_position(header, name) = i + 1, name, NULL))"
    )


def explode_records(inspected_df: DataFrame) -> DataFrame:
    """Return one row per record, with its ``record_number`` and a map of non-empty fields by column name."""
    records_df = inspected_df.withColumn("names", loadable_column_names()).selectExpr(
        "*", "posexplode(records) AS (place, line)"
    )
    return records_df.withColumn("texts", split_fields("line")).selectExpr(
        *inspected_df.columns,
        "place + 1L AS record_number",
        "map_from_entries(filter(arrays_zip(names, texts),"
        " field -> field.names IS NOT NULL AND field.texts != '')) AS record",
    )
