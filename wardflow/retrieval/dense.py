"""Dense vector index of documents and their L2-normalised embeddings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from wardflow.functions.vectors import divide_vector, l2_norm_or_null
from wardflow.operators.columns import compute_once
from wardflow.operators.ranking import keep_latest
from wardflow.retrieval.versions import (
    index_metadata_path,
    new_index_folder,
    publish_index,
)
from wardflow.session import run_concurrently
from wardflow.storage.lake import Lake

PRECOMPUTED_ENCODER = "delivered"
PRECOMPUTED_DIMENSIONS = 32


@dataclass(frozen=True)
class DenseIndex:
    """Documents with their provenance and normalised ``vector``, plus the name of the encoder used."""

    kind: ClassVar[str] = "dense"
    vectors: DataFrame
    dimensions: int
    encoder: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        embeddings: DataFrame,
        dimensions: int = PRECOMPUTED_DIMENSIONS,
    ) -> DenseIndex:
        """Join each document to its latest valid precomputed embedding."""
        valid_df = _with_norm(embeddings, "embedding", dimensions)
        latest_df = keep_latest(valid_df, ["hadm_id"], ["vector_id"])
        vectors = documents.join(latest_df, "hadm_id").select(
            *documents.columns,
            "vector_id",
            "norm",
            divide_vector("embedding", "norm").alias("vector"),
        )
        return cls(vectors, dimensions, PRECOMPUTED_ENCODER)

    @classmethod
    def load(cls, lake: Lake) -> DenseIndex:
        metadata = lake.read_json(index_metadata_path(cls.kind))
        return cls(
            lake.read(metadata["folder"]), metadata["dimensions"], metadata["encoder"]
        )

    def save(self, lake: Lake) -> DenseIndex:
        """Publish this as the current vector index and return an index backed by the saved files."""
        folder = new_index_folder(self.kind)
        index_df = lake.write(folder, self.vectors)
        publish_index(
            lake,
            self.kind,
            folder,
            index_df.count(),
            dimensions=self.dimensions,
            encoder=self.encoder,
        )
        return DenseIndex(index_df, self.dimensions, self.encoder)

    @property
    def documents(self) -> DataFrame:
        return self.vectors.drop("vector_id", "norm", "vector")

    def can_encode(self) -> Column:
        return l2_norm_or_null("query_vector", self.dimensions).isNotNull()

    def encode(self, questions: DataFrame) -> DataFrame:
        """Keep questions with a valid ``query_vector`` and add its L2-normalised form as ``vector``."""
        valid_df = _with_norm(questions, "query_vector", self.dimensions)
        return valid_df.withColumn("vector", divide_vector("query_vector", "norm"))


def index_precomputed_vectors(
    lake: Lake,
    documents: DataFrame,
    embeddings: DataFrame,
    dimensions: int = PRECOMPUTED_DIMENSIONS,
) -> DenseIndex:
    """Build and save the index, quarantining invalid embeddings and documents without a valid embedding."""
    is_invalid = l2_norm_or_null("embedding", dimensions).isNull()
    embedded_ids = embeddings.filter(~is_invalid).select("hadm_id").distinct()
    unmatched_documents = documents.select("document_id", "hadm_id").join(
        embedded_ids, "hadm_id", "left_anti"
    )
    index, _, _ = run_concurrently(
        lake.spark,
        lambda: DenseIndex.build(documents, embeddings, dimensions).save(lake),
        lambda: lake.replace(
            "quarantine/admission_vectors", embeddings.filter(is_invalid)
        ),
        lambda: lake.replace(
            "quarantine/documents_without_vector", unmatched_documents
        ),
    )
    return index


def _with_norm(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    return compute_once(df, norm=l2_norm_or_null(column, dimensions)).filter(
        "norm IS NOT NULL"
    )
