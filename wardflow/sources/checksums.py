"""Executor-side checksum computation for files that Spark reads line by line."""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc


def compute_file_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per file with its metadata and SHA-256 checksum.

    Spark's reader strips a leading byte-order mark (BOM) and the trailing newline, so the file size
    is used to infer which of them to include in the hash.
    """
    chunks = (
        batch.filter(pc.equal(batch["_file_path"], path))
        for batch in batches
        for path in batch["_file_path"].unique()
    )
    for path, file_chunks in groupby(
        chunks, lambda chunk: chunk["_file_path"][0].as_py()
    ):
        hashers_by_prefix = {
            prefix: hashlib.sha256(prefix) for prefix in (b"", codecs.BOM_UTF8)
        }
        bytes_read, separator = 0, b""
        for chunk in file_chunks:
            content = separator + b"\n".join(
                chunk["line"].to_numpy(zero_copy_only=False)
            )
            bytes_read = bytes_read + len(content)
            separator = b"\n"
            for hasher in hashers_by_prefix.values():
                hasher.update(content)
        stripped_by_length = {
            len(prefix + suffix): (prefix, suffix)
            for prefix in hashers_by_prefix
            for suffix in (b"", b"\n")
        }
        if (
            missing_bytes := chunk["_file_bytes"][0].as_py() - bytes_read
        ) not in stripped_by_length:
            raise OSError(f"{path} could not be read as it is stored")
        prefix, suffix = stripped_by_length[missing_bytes]
        hashers_by_prefix[prefix].update(suffix)
        file_metadata = chunk.drop_columns("line").take([0])
        yield file_metadata.append_column(
            "_source_sha256", pa.array([hashers_by_prefix[prefix].hexdigest()])
        )
