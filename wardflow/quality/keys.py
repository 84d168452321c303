"""Primary key checks and table profiling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import divide_or_zero
from wardflow.functions.times import current_timestamp_literal
from wardflow.operators.columns import union_all
from wardflow.operators.ranking import keep_latest
from wardflow.storage.lake import Lake

QUALITY_LOG = "audit/data_quality"
PROFILE_SCHEMA = (
    "layer string, dataset string, key string, row_count bigint, column_count int,"
    " null_key_rows bigint, duplicate_rows bigint"
)
# A HyperLogLog sketch with 2**16 registers estimates distinct counts with a standard error of about 0.4%.
SKETCH_BITS = 16


class KeyedTable(NamedTuple):
    """A table to validate, with its declared primary key."""

    layer: str
    dataset: str
    rows: DataFrame
    key: Sequence[str]

    @property
    def has_null_key(self) -> str:
        return " OR ".join(f"{column} IS NULL" for column in self.key)


def profile_tables(tables: Iterable[KeyedTable]) -> DataFrame:
    """Compute each table's exact row, null key and duplicate key counts in one scan of the key columns."""
    return union_all(
        table.rows.groupBy(*table.key)
        .agg(F.expr("count(*) AS _rows"))
        .select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.dataset).alias("dataset"),
            F.lit(",".join(table.key)).alias("key"),
            F.expr("coalesce(sum(_rows), 0) AS row_count"),
            F.lit(len(table.rows.columns)).alias("column_count"),
            F.expr(
                f"coalesce(sum(_rows) FILTER (WHERE {table.has_null_key}), 0) AS null_key_rows"
            ),
            F.expr("coalesce(sum(_rows - 1), 0) AS duplicate_rows"),
        )
        for table in tables
    )


def estimate_profiles(tables: Iterable[KeyedTable]) -> DataFrame:
    """Compute exact row counts and approximate distinct counts per table, shuffling HLL sketches instead of rows."""

    def approx_distinct_sql(columns_sql: str, skip_condition: str) -> str:
        hash_sql = f"if({skip_condition}, NULL, xxhash64({columns_sql}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS}))"

    return union_all(
        table.rows.select(
            F.lit(table.dataset).alias("dataset"),
            F.expr("count(*) AS row_count"),
            F.lit(len(table.rows.columns)).alias("column_count"),
            F.expr(f"count_if({table.has_null_key}) AS null_key_rows"),
            F.expr(
                f"{approx_distinct_sql(', '.join(table.key), table.has_null_key)} AS distinct_keys"
            ),
            F.expr(
                f"{approx_distinct_sql('subject_id', 'subject_id IS NULL')} AS distinct_patients"
            ),
        )
        for table in tables
    )


def evaluate_key_rules(profiles: DataFrame, run_id: str) -> DataFrame:
    """Evaluate the critical ``NOT_NULL`` and ``UNIQUE`` rules for each profiled table."""
    counts = profiles.selectExpr(
        "layer",
        "dataset",
        "row_count AS records_checked",
        "stack(2, concat('NOT_NULL(', key, ')'), null_key_rows,"
        " concat('UNIQUE(', key, ')'), duplicate_rows) AS (rule, records_failed)",
    )
    return build_rule_results(counts, "CRITICAL", run_id)


def build_rule_results(counts: DataFrame, severity: str, run_id: str) -> DataFrame:
    """Convert per-rule counts of checked and failed records to the data-quality log schema."""
    return counts.select(
        "layer",
        "dataset",
        "rule",
        F.expr("if(records_failed = 0, 'PASS', 'FAIL') AS status"),
        F.lit(severity).alias("severity"),
        "records_checked",
        "records_failed",
        divide_or_zero("100 * records_failed", "records_checked").alias(
            "failure_percentage"
        ),
        F.lit(run_id).alias("run_id"),
        current_timestamp_literal().alias("execution_timestamp"),
    )


def log_results(lake: Lake, results: DataFrame, run_id: str) -> DataFrame:
    """Append results to the data-quality log in a per-run partition, which a retry overwrites."""
    return lake.write(f"{QUALITY_LOG}/run={run_id}", results.repartition(1))


def read_latest_results(lake: Lake) -> DataFrame:
    """Return the latest logged result for each layer, dataset and rule."""
    log_df = lake.read(QUALITY_LOG).drop("run")
    return keep_latest(log_df, ["layer", "dataset", "rule"], ["execution_timestamp"])
