"""Embed bounded-size Python collections in expressions as literals, avoiding a join or broadcast."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEYS_PER_BUCKET = 2


def lookup_constant(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up a string key of any length in ``mapping``, returning null if it is missing.

    Spark map lookups are linear scans, so the keys are hash-bucketed first. They are serialized
    as JSON string arrays because Spark's parser rejects long field names.
    """
    buckets = [
        {"keys": [], "values": []} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)
    ]
    for name, value in mapping.items():
        bucket = buckets[zlib.crc32(name.encode()) % len(buckets)]
        bucket["keys"].append(name)
        bucket["values"].append(value)
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)),
        f"array<struct<keys: array<string>, values: array<{value_type}>>>",
        {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)},
    )
    key_bucket = hash_table[(F.crc32(key) % len(buckets)).cast("int")]
    return F.get(
        key_bucket["values"], F.array_position(key_bucket["keys"], key).cast("int") - 1
    )
