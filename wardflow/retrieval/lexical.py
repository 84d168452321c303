"""Lexical index of TF-IDF document vectors and their vocabulary."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.retrieval.kernel import DOCUMENT_IDS
from wardflow.retrieval.terms import (
    TfidfVectorizer,
    l2_normalise,
    compute_term_statistics,
    compute_term_frequencies,
)
from wardflow.retrieval.versions import (
    index_metadata_path,
    new_index_folder,
    publish_index,
    require_documents,
)
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake


@dataclass(frozen=True)
class LexicalIndex:
    """Documents, their TF-IDF vectors, and the vectorizer that produced them."""

    kind: ClassVar[str] = "lexical"
    documents: DataFrame
    vectors: DataFrame
    weights: TfidfVectorizer

    @classmethod
    def build(cls, documents: DataFrame) -> LexicalIndex:
        """Build a single-use index over stored documents. Vectors are computed lazily during the search."""
        term_frequencies = materialize(
            compute_term_frequencies(documents, DOCUMENT_IDS, "text")
        )
        vectorizer = TfidfVectorizer(
            materialize(
                compute_term_statistics(term_frequencies, term_frequencies.count())
            )
        )
        return cls(documents, vectorizer.weigh(term_frequencies), vectorizer)

    @classmethod
    def store(cls, lake: Lake, documents: DataFrame) -> LexicalIndex:
        """Write the documents, vocabulary and L2-normalised vectors, and publish them as the current lexical index."""
        folder = new_index_folder(cls.kind)
        documents = lake.write(f"{folder}/documents", documents)
        document_count = require_documents(documents.count())
        term_frequencies = materialize(
            compute_term_frequencies(documents, DOCUMENT_IDS, "text")
        )
        vocabulary = lake.write(
            f"{folder}/vocabulary",
            compute_term_statistics(term_frequencies, document_count),
        )
        vectorizer = TfidfVectorizer(vocabulary)
        vectors = lake.write(
            f"{folder}/vectors", l2_normalise(vectorizer.weigh(term_frequencies))
        )
        publish_index(
            lake, cls.kind, folder, document_count, dimensions=vocabulary.count()
        )
        return cls(documents, vectors, vectorizer)

    @classmethod
    def load(cls, lake: Lake) -> LexicalIndex:
        folder = lake.read_json(index_metadata_path(cls.kind))["folder"]
        documents, vectors, vocabulary = (
            lake.read(f"{folder}/{table}")
            for table in ("documents", "vectors", "vocabulary")
        )
        return cls(documents, vectors, TfidfVectorizer(vocabulary))

    def can_encode(self) -> Column:
        return F.lit(True)

    def encode(self, queries: DataFrame) -> DataFrame:
        """Compute each query's TF-IDF vector, ignoring out-of-vocabulary terms."""
        return self.weights.weigh(
            compute_term_frequencies(
                queries, ["request_id", "effective_limit", "subject_id"], "query_text"
            )
        )
