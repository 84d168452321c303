"""Helpers for the corpus tables, stored as Parquet under ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of doc_id as a string. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
