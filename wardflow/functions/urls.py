"""URL expressions. They operate on the raw string and never raise on a malformed URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN_PATTERN = r"(?s)^(.*?)://([^/?#]*)"


def url_origin(column: str) -> Column:
    """Return ``scheme://authority`` with a lowercase scheme, or null for a relative URL."""
    return F.expr(
        f"if(contains({column}, '://'), concat(lower(regexp_extract({column}, r'{_ORIGIN_PATTERN}', 1)),"
        f" '://', regexp_extract({column}, r'{_ORIGIN_PATTERN}', 2)), NULL)"
    )


def is_plain_https(column: str) -> Column:
    """Check whether a URL uses HTTPS, has a host and has no userinfo component."""
    return F.expr(rf"{column} RLIKE r'^(?i:https)://[^/?#@]+(?:[/?#]|\z)'")
