"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardflow.retrieval.nearest import QUERIES_PER_TASK_SETTING
from wardflow.session import create_literal_df
from wardflow.sources.schemas import TABLE_SCHEMAS
from wardflow.sources.tables import table_path

JSON_COLUMNS = ("payload", "resource")
Record = dict[str, Any]
# Disable automatic broadcast joins, use small query batches, and set a non-UTC session time zone.
LARGE_INPUT_CONF = {
    QUERIES_PER_TASK_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the named raw table's schema. Omitted columns are null."""
    return create_literal_df(spark, rows, TABLE_SCHEMAS[name])


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_by_key(
    df: DataFrame, key_col: str, value_col: str | None = None
) -> dict[Any, Any]:
    """Collect rows, or just ``value_col``, into a dict keyed by ``key_col``, which must be unique."""
    rows = records(df)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows), f"{key_col} is repeated"
    return by_key


def measure_task_io(
    spark: SparkSession, log_dir: Path, action: Callable[[], Any]
) -> Counter:
    """Run ``action`` and return its input and shuffle write bytes, using an event log written to ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_name = uuid.uuid4().hex
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        # Vectored reads run on other threads, so their bytes would be missing from the task metrics.
        with override_spark_conf(
            spark, {"parquet.hadoop.vectored.io.enabled": "false"}
        ):
            action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    totals = Counter()
    for event in map(json.loads, (log_dir / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Bytes Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return totals


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual_table, expected_table = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    for actual_row, expected_row in zip(
        _sort_rows(actual_table), _sort_rows(expected_table), strict=False
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_table) == len(expected_table)


def _sort_rows(arrow_table: pa.Table) -> list[Record]:
    exact = [
        field.name
        for field in arrow_table.schema
        if "double" not in str(field.type) and field.name not in JSON_COLUMNS
    ]
    sorted_rows = sorted(
        arrow_table.to_pylist(), key=lambda row: [str(row[name]) for name in exact]
    )
    for name in set(JSON_COLUMNS) & set(arrow_table.column_names):
        for row in sorted_rows:
            exact = row[name] and json.loads(row[name], parse_float=Fraction)
            row[name] = json.dumps(exact, sort_keys=True, default=repr)
    return sorted_rows


def _is_close(one: Any, other: Any) -> bool:
    if one == other:
        return True
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or str(one) == str(
            other
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _is_close(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return False
