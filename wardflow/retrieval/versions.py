"""Shared index interface and versioning. Each build has its own folder; a metadata file points to the current one."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any, ClassVar, Protocol

from pyspark.sql import Column, DataFrame

from wardflow.storage.audit import new_run_id
from wardflow.storage.lake import Lake


class SearchIndex(Protocol):
    """An index of ``documents`` and their ``vectors`` that can encode queries into the same vector space."""

    kind: ClassVar[str]
    documents: DataFrame
    vectors: DataFrame

    def can_encode(self) -> Column:
        """Return a condition that is true for requests with the inputs ``encode`` requires."""

    def encode(self, queries: DataFrame) -> DataFrame: ...


def index_metadata_path(kind: str) -> str:
    return f"retrieval/{kind}/metadata.json"


def new_index_folder(kind: str) -> str:
    return f"retrieval/{kind}/{new_run_id()}"


def require_documents(document_count: int) -> int:
    if not document_count:
        raise ValueError("There are no documents to index")
    return document_count


def publish_index(
    lake: Lake, kind: str, folder: str, document_count: int, **extra_metadata: Any
) -> None:
    """Publish a completed build as the current index. An empty build raises and leaves the previous one in place."""
    metadata = {
        "folder": folder,
        "documents": require_documents(document_count),
        **extra_metadata,
    }
    lake.write_json(
        index_metadata_path(kind), {**metadata, "built_at": datetime.now(UTC)}
    )
