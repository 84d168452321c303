"""Expressions for parsing CSV text stored in a column, with one record per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def split_lines(column: str) -> Column:
    """Split text on LF or CRLF, dropping lines that are empty or contain only spaces."""
    return F.expr(
        rf"filter(split(replace({column}, '\r\n', '\n'), '\n'), line -> trim(line) != '')"
    )


def split_fields(column: str) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""
    unquoted = (
        """if(length(field) > 1 AND startswith(field, '"') AND endswith(field, '"'),"""
        """ replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    )
    return F.expr(
        f"""if(contains({column}, '"'),"""
        f" transform(regexp_extract_all(concat(',', {column}), r'{_FIELD_PATTERN}', 1),"
        f" field -> {unquoted}), split({column}, ','))"
    )


def is_integer(column: str, data_type: str = "bigint") -> Column:
    """Check whether a string is an optionally signed ASCII integer that fits in ``data_type``."""
    return F.expr(
        f"if({column} RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS {data_type}) IS NOT NULL, false)"
    )


def is_number(column: str) -> Column:
    """Check whether a string is a decimal number with an optional exponent and no spaces."""
    return F.expr(f"{column} RLIKE r'{_NUMBER_PATTERN}'")
