"""A vector index that embeds both documents and queries with the same encoder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.retrieval.encoders import Encoder, embed, get_encoder
from wardflow.retrieval.versions import (
    index_metadata_path,
    new_index_folder,
    publish_index,
    require_documents,
)
from wardflow.storage.lake import Lake


@dataclass(frozen=True)
class SemanticIndex:
    """Documents with their provenance and an L2-normalised ``vector`` produced by ``encoder``."""

    kind: ClassVar[str] = "semantic"
    vectors: DataFrame
    encoder: Encoder

    @classmethod
    def store(cls, lake: Lake, documents: DataFrame, encoder: Encoder) -> SemanticIndex:
        """Embed and write the documents, and publish them as the current semantic index."""
        folder = new_index_folder(cls.kind)
        vectors = lake.write(folder, embed(documents, "text", "vector", encoder))
        document_count = require_documents(vectors.count())
        dimensions = vectors.select(F.size("vector")).first()[0]
        publish_index(
            lake,
            cls.kind,
            folder,
            document_count,
            dimensions=dimensions,
            encoder=encoder.name,
        )
        return cls(vectors, encoder)

    @classmethod
    def load(cls, lake: Lake, encoder: Encoder | None = None) -> SemanticIndex:
        """Load the current index. If it was built with a custom encoder, the same encoder must be passed in."""
        metadata = lake.read_json(index_metadata_path(cls.kind))
        encoder = encoder or get_encoder(metadata["encoder"])
        if encoder.name != metadata["encoder"]:
            raise ValueError(
                f"The index was built with {metadata['encoder']}, not {encoder.name}"
            )
        return cls(lake.read(metadata["folder"]), encoder)

    @property
    def documents(self) -> DataFrame:
        return self.vectors.drop("vector")

    def can_encode(self) -> Column:
        return F.lit(True)

    def encode(self, queries: DataFrame) -> DataFrame:
        """Add each query's ``vector``, cast to double so that scores accumulate in double precision."""
        encoded = embed(queries, "query_text", "vector", self.encoder)
        return encoded.withColumn("vector", F.col("vector").cast("array<double>"))
