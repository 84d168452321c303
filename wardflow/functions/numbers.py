"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.expr(f"if(abs({column}) < double('Infinity'), {column}, NULL)")


def divide_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either operand is null."""
    return F.expr(
        f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"
    )
