"""Bronze lab events, partitioned by month so that each month can be reloaded independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.lineage import with_lineage
from wardflow.functions.times import parse_timestamp, utc_month
from wardflow.storage.lake import Lake

LAB_TABLE = "bronze/labevents_by_month"
UNKNOWN_MONTH = "unknown"


def chart_month() -> Column:
    """Return the UTC month of the sample's ``charttime``, or ``UNKNOWN_MONTH`` if it cannot be parsed."""
    return F.coalesce(utc_month(parse_timestamp("charttime")), F.lit(UNKNOWN_MONTH))


def overwrite_month_partitions(
    lake: Lake, labs_df: DataFrame, run_id: str, table: str = LAB_TABLE
) -> DataFrame:
    """Overwrite only the month partitions present in ``labs_df`` and return the full table."""
    bronze_df = with_lineage(labs_df, run_id).withColumn("chart_month", chart_month())
    return lake.replace_partitions(
        table, bronze_df.hint("rebalance", "chart_month"), ["chart_month"]
    )


def summarise_month_partitions(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, distinct patient count, time range and run ID of each month partition."""
    return (
        bronze_df.withColumn("time", parse_timestamp("charttime"))
        .groupBy("chart_month", F.col("_run_id").alias("run_id"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT subject_id) AS patients"),
            F.expr("min(time) AS first_charttime"),
            F.expr("max(time) AS last_charttime"),
        )
    )
