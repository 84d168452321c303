"""Declarative validation rules, each a name and a condition that valid rows satisfy.

A condition that evaluates to null counts as a failure, so every row is either accepted or rejected
and none is silently dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column | str]


def is_true(condition: Column | str) -> Column:
    """Evaluate a Column or SQL condition, treating null as false."""
    if isinstance(condition, str):
        return F.expr(f"coalesce({condition}, false)")
    return condition.eqNullSafe(True)


def failed_rules(rules: Rules) -> Column:
    """Return the names of all rules that a row fails, in ascending order."""
    names = (F.when(is_true(rules[name]), "").otherwise(name) for name in sorted(rules))
    return F.array_remove(F.array(*names), "")


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null; later rules are not evaluated."""
    return F.coalesce(
        *(F.when(~is_true(condition), name) for name, condition in rules.items())
    )
