"""Turn raw documents into packed training sequences by filtering, deduplicating and packing them.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All stages but the last
return a subset of the rows in ``docs``, preserving any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.exact_dedup import drop_exact_duplicates
from wardflow.llm.language_id import fit_language_profiles, keep_identified
from wardflow.llm.near_dedup import drop_near_duplicates
from wardflow.llm.quality import fit_quality_model, keep_good_documents
from wardflow.llm.queries import sequence_layout
from wardflow.llm.tables import read_corpus_table
from wardflow.llm.tasks import use_small_batches
from wardflow.session import build_session
from wardflow.storage.intermediates import intermediate_scope
from wardflow.storage.lake import Lake

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_bounded_batch_size(stage: Stage) -> Stage:
    """Limit the Arrow batch size for a stage that sends text to Python, since any stage may run standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_bounded_batch_size
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.7 on a model fitted to the labels in ``sf_dir``; keep all if no labels exist."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return keep_good_documents(docs, fit_quality_model(training_docs, labels))


@_with_bounded_batch_size
def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``docs``."""
    return keep_identified(docs, fit_language_profiles(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest doc_id."""
    return drop_exact_duplicates(docs)


@_with_bounded_batch_size
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@_with_bounded_batch_size
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 2,048 tokens."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a Parquet table ``<stage name>`` for the next to read, under ``output_dir`` or, by default,
    a new scratch directory in shared storage. A stage's intermediate tables are deleted when it finishes.
    """
    lake = Lake(spark, output_dir) if output_dir else Lake.scratch(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediate_scope():
            docs = lake.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a data root that all executors can reach")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output).show()
