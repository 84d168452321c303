"""Quarantine for extracts without a source sequence number. Rejected rows keep their raw values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardflow.operators.joins import lookup_join
from wardflow.operators.rules import Rules, first_failed_rule
from wardflow.storage.intermediates import materialize

ParseFn = Callable[[DataFrame], DataFrame]


def get_invalid_rows(
    raw: DataFrame, parse_fn: ParseFn, valid_condition: str, entity: str
) -> DataFrame:
    """Return raw rows that fail ``valid_condition`` after parsing, with reason ``INVALID_<entity>_DOMAIN``."""
    return _filter_rejected(
        _parse_with_raw_record(raw, parse_fn),
        {f"INVALID_{entity}_DOMAIN": valid_condition},
    )


def get_invalid_or_conflicting_rows(
    raw: DataFrame,
    parse_fn: ParseFn,
    valid_condition: str,
    clean: DataFrame,
    duplicate_keys: DataFrame,
    entity: str,
) -> DataFrame:
    """Return invalid rows, plus valid rows whose key is missing from ``clean`` as ``CONFLICTING_<entity>``.

    Only keys in ``duplicate_keys`` can conflict, and the conflicting keys are usually few enough to broadcast.
    """
    conflicting_keys = duplicate_keys.join(
        clean, duplicate_keys.columns, "left_anti"
    ).selectExpr("*", "true AS _lost")
    flagged = lookup_join(
        _parse_with_raw_record(raw, parse_fn),
        materialize(conflicting_keys),
        duplicate_keys.columns,
        "left",
    )
    rules = {
        f"INVALID_{entity}_DOMAIN": valid_condition,
        f"CONFLICTING_{entity}": "_lost IS NULL",
    }
    return _filter_rejected(flagged, rules)


def _parse_with_raw_record(raw: DataFrame, parse_fn: ParseFn) -> DataFrame:
    return parse_fn(raw.selectExpr("*", "struct(*) AS _delivered"))


def _filter_rejected(df: DataFrame, rules: Rules) -> DataFrame:
    with_reason = df.select(
        "_delivered.*", first_failed_rule(rules).alias("rejection_reason")
    )
    return with_reason.filter("rejection_reason IS NOT NULL")
