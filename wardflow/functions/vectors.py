"""Expressions over dense vectors stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_norm_or_null(column: str, dimensions: int) -> Column:
    """Return a vector's L2 norm in double precision, or null if the vector cannot be normalized.

    The result is null if the vector is null, has the wrong dimension, contains a null, NaN or
    infinite element, or is all zeros.
    """
    return F.expr(
        f"if(size({column}) = {dimensions}, aggregate({column}, 0D,"
        " (total, x) -> total + double(x) * double(x),"
        " total -> if(total > 0 AND total < double('Infinity'), sqrt(total), NULL)), NULL)"
    )


def divide_vector(column: str, divisor: str) -> Column:
    """Divide each element of a vector by the ``divisor`` column."""
    return F.expr(f"transform({column}, x -> double(x) / {divisor})")
