"""Infer column types from all source values, without sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.deliveries import loadable_column_names
from wardflow.functions.csv_text import split_fields, is_integer, is_number
from wardflow.functions.times import parse_timestamp


def infer_column_types(inspected_df: DataFrame) -> DataFrame:
    """Count the values in valid files that parse as each type, per dataset and column.

    ``inferred_type`` is the narrowest type that fits all values, and ``position`` is the column's
    average index across file headers.
    """
    valid_files_df = inspected_df.filter("failure IS NULL").select(
        "dataset", "records", loadable_column_names().alias("names")
    )
    # Prepend an empty line as a header placeholder, so header-only files still contribute their columns.
    records_df = valid_files_df.selectExpr(
        "dataset", "names", "explode(array_prepend(records, '')) AS line"
    )
    values_df = records_df.withColumn("texts", split_fields("line")).selectExpr(
        "dataset",
        "line = '' AS is_header",
        "posexplode(arrays_zip(names, texts)) AS (place, field)",
    )
    counts_df = (
        values_df.selectExpr(
            "*", "field.names AS column_name", "nullif(field.texts, '') AS text"
        )
        .filter("column_name IS NOT NULL")
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("count_if(is_header) AS files"),
            F.expr("count(text) AS filled_values"),
            F.count_if(is_integer("text")).alias("integer_values"),
            F.count_if(is_number("text")).alias("number_values"),
            F.count(parse_timestamp("text")).alias("time_values"),
            F.expr("avg(place) FILTER (WHERE is_header) AS position"),
        )
    )
    return counts_df.selectExpr(
        "*",
        "CASE filled_values WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint'"
        " WHEN number_values THEN 'double' WHEN time_values THEN 'timestamp'"
        " ELSE 'string' END AS inferred_type",
    )
