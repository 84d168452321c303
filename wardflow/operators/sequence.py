"""Skew-tolerant window functions: running aggregates, lead and lag over groups of any size.

A SQL window sorts each group in one task, which fails when one patient or model accounts for a third
of a table. Here each group is split into slices along its sort order: hours, score bins or hash prefixes.
Each slice is an ordinary window partition. A second window over the last row of each slice computes the
contribution of the other slices, which is then propagated to the slice's remaining rows. The plan is
lazy, scans its input once, has no join and does not depend on data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates for each step of computing a window function over slices.

    ``slice_summary`` only needs to be correct on the last row of a slice.
    """

    within_slice: str
    slice_summary: str
    from_other_slices: str
    combined: str


def running_sum(expr: str) -> WindowMeasure:
    """Return the cumulative sum of a non-null expression within the group, including the current row."""
    cumsum = f"sum({expr}) OVER ({{window}} {_RUNNING_FRAME})"
    return WindowMeasure(
        cumsum,
        cumsum,
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "{own} + coalesce({others}, 0)",
    )


def group_row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum("1L")


def running_max(expr: str) -> WindowMeasure:
    """Return the cumulative maximum within the group, ignoring nulls and including the current row."""
    return _max_measure(expr, _RUNNING_FRAME)


def preceding_max(expr: str) -> WindowMeasure:
    """Return the cumulative maximum within the group, ignoring nulls and excluding the current row."""
    return _max_measure(expr, _PRECEDING_FRAME)


def group_total(expr: str) -> WindowMeasure:
    """Return the sum of a non-null expression over the whole group."""
    cumsum = f"sum({expr}) OVER ({{window}} {_RUNNING_FRAME})"
    return WindowMeasure(
        cumsum, cumsum, f"sum({{summary}}) OVER ({{window}} {_FULL_FRAME})", "{others}"
    )


def lead_value(expr: str) -> WindowMeasure:
    """Return a non-null expression's value on the group's next row, or null on the last row."""
    return WindowMeasure(
        f"lead({expr}) OVER ({{window}})",
        f"first({expr}) OVER ({{window}} {_RUNNING_FRAME})",
        "lead({summary}) OVER ({window})",
        "coalesce({own}, {others})",
    )


def lag_value(expr: str) -> WindowMeasure:
    """Return a non-null expression's value on the group's previous row, or null on the first row."""
    return WindowMeasure(
        f"lag({expr}) OVER ({{window}})",
        expr,
        "lag({summary}) OVER ({window})",
        "coalesce({own}, {others})",
    )


def hourly_slices(timestamp_col: str, hours: int = 1) -> str:
    """Build a slice expression for a sort order whose leading column is a timestamp."""
    return f"unix_seconds({timestamp_col}) DIV {3600 * hours}"


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: str,
    only: str = "true",
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending ``order_by`` order.

    The ``order_by`` columns must uniquely identify rows within a group, and the SQL expression ``slice_expr``
    must be non-decreasing in that order. Without keys, all rows form one group. Per group, a task sorts at
    most a single slice, or one row from each slice. All rows contribute to the measures; the SQL predicate
    ``only`` filters the output, and most non-matching rows are dropped after the first shuffle.
    """
    slice_window = _window_spec([*keys, "_slice"], order_by)
    partials_df = df.selectExpr("*", f"{slice_expr} AS _slice").selectExpr(
        "*",
        f"lead(false, 1, true) OVER ({slice_window}) AS _is_last",
        *(
            f"{measure.within_slice.format(window=slice_window)} AS {name}"
            for name, measure in measures.items()
        ),
        *(
            f"{measure.slice_summary.format(window=slice_window)} AS _summary_{name}"
            for name, measure in measures.items()
        ),
    )
    cross_slice_window = _window_spec(
        [*keys, "_is_last", "if(_is_last, NULL, _slice)"], ["_slice"]
    )
    cross_slice_df = partials_df.filter(f"_is_last OR ({only})").selectExpr(
        *df.columns,
        "_slice",
        "_is_last",
        *measures,
        *(
            f"{measure.from_other_slices.format(summary=f'_summary_{name}', window=cross_slice_window)} AS _others_{name}"
            for name, measure in measures.items()
        ),
    )
    last_row_window = (
        f"OVER ({_window_spec([*keys, '_slice'], ['_is_last DESC'])} {_RUNNING_FRAME})"
    )
    return cross_slice_df.selectExpr(
        *df.columns,
        *(
            f"{measure.combined.format(own=name, others=f'first(_others_{name}) {last_row_window}')} AS {name}"
            for name, measure in measures.items()
        ),
    ).filter(only)


def _max_measure(expr: str, frame: str) -> WindowMeasure:
    return WindowMeasure(
        f"max({expr}) OVER ({{window}} {frame})",
        f"max({expr}) OVER ({{window}} {_RUNNING_FRAME})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "greatest({own}, {others})",
    )


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
