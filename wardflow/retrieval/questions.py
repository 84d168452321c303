"""Request validation for search and the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import is_blank
from wardflow.operators.rules import is_true
from wardflow.storage.lake import Lake

# Default and maximum number of hits, and bounds on the query text length.
DEFAULT_LIMIT = 5
MAX_LIMIT = 20
MIN_LENGTH = 2
MAX_SEARCH_LENGTH = 1000
MAX_ASSISTANT_LENGTH = 2000
QUARANTINE_TABLE = "quarantine/search_requests"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``text_length``, ``effective_limit`` and validity flags for search and the assistant."""

    def has_valid_text(max_length: int) -> Column:
        return ~is_blank("query_text") & F.length("query_text").between(
            MIN_LENGTH, max_length
        )

    limit = F.coalesce("result_limit", F.lit(DEFAULT_LIMIT))
    return requests.withColumns(
        {
            "text_length": F.length("query_text"),
            "effective_limit": limit,
            "search_valid": has_valid_text(MAX_SEARCH_LENGTH)
            & limit.between(1, MAX_LIMIT),
            "agent_valid": has_valid_text(MAX_ASSISTANT_LENGTH),
        }
    )


def filter_valid_requests(
    lake: Lake, requests: DataFrame, condition: Column | str = "search_valid"
) -> DataFrame:
    """Return the validated requests that meet ``condition`` and overwrite the quarantine table with the rest."""
    validated = validate_requests(requests)
    lake.replace(QUARANTINE_TABLE, validated.filter(~is_true(condition)))
    return validated.filter(condition)
