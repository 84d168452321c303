"""Metadata operations on any storage that Spark can write to (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def remove(self, path: str) -> None:
        self._store.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._store.deleteOnExit(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file via a temporary file and rename, so readers never see a partial write."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            self._rename_over(temp_path, target_path)

    def _rename_over(self, source_path: JavaObject, target_path: JavaObject) -> None:
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._store.getUri(), self._settings
        )
        context.rename(source_path, target_path, options)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")
