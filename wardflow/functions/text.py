"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of at least two Unicode letters, numbers or underscores.
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return F.expr(rf"NOT coalesce({column} RLIKE r'\P{{IsWhite_Space}}', false)")


def words(column: str) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return F.expr(f"regexp_extract_all(lower({column}), r'{_WORD_PATTERN}', 0)")


def with_bigrams(column: str) -> Column:
    """Append space-joined bigrams to an array of words."""
    num_bigrams = f"greatest(size({column}) - 1, 0)"
    return F.expr(
        f"concat({column}, zip_with(slice({column}, 1, {num_bigrams}), slice({column}, 2, {num_bigrams}),"
        " (one, other) -> concat(one, ' ', other)))"
    )
