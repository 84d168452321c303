"""Ranking metrics: the precision-recall curve, average precision and ROC AUC.

All functions take scored rows with a ``risk_probability`` and counts of ``positives`` and
``negatives``, grouped by non-null ``keys``. Tied scores share one threshold. MLlib's evaluator is
not used because it bins scores and interpolates the curve, which does not give average precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import divide_or_zero
from wardflow.monitoring.thresholds import SQUARED_ERROR, best_thresholds
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    group_total,
    with_window_measures,
    group_row_number,
    running_sum,
)
from wardflow.storage.intermediates import materialize

# Window slices for a curve. They are narrower near zero, where scores for a rare outcome concentrate.
SCORE_BANDS = "-floor(sqrt(risk_probability) * 1000000)"
SKETCH_ERROR = 0.002
BATCHES_PER_SKETCH = 100


def curve_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one curve ``point`` per group and distinct score, numbered by descending score."""
    points_df = with_window_measures(
        _count_by_score(scored_df, keys).selectExpr(
            "*", "-risk_probability AS descent"
        ),
        keys,
        ["descent"],
        SCORE_BANDS,
        point=group_row_number(),
        true_positives=running_sum("positives"),
        false_positives=running_sum("negatives"),
        all_positives=group_total("positives"),
        all_negatives=group_total("negatives"),
    )
    return points_df.drop("descent").withColumns(
        {
            "precision": divide_or_zero(
                "true_positives", "true_positives + false_positives"
            ),
            "recall": divide_or_zero("true_positives", "all_positives"),
            "false_positive_rate": divide_or_zero("false_positives", "all_negatives"),
        }
    )


def curve_areas(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's row count, exact average precision (``pr_auc``) and exact ``roc_auc``."""
    return curve_points(scored_df, keys).groupBy(*keys).agg(*_auc_aggregates())


def estimate_curve_areas(
    scored_df: DataFrame, keys: Sequence[str], relative_error: float = SKETCH_ERROR
) -> DataFrame:
    """Approximate ``curve_areas`` to about ``relative_error`` in one pass that shuffles only sketches.

    The sketches are materialized because a retried task may read its rows in a different order.
    """
    return curve_areas(
        materialize(sketch_scores(scored_df, keys, relative_error)), keys
    )


def sketch_scores(
    scored_df: DataFrame, keys: Sequence[str], relative_error: float = SKETCH_ERROR
) -> DataFrame:
    """Summarize each partition as a few thousand weighted scores per group.

    In descending score order, adjacent scores merge only while their positive and negative counts are each
    below the fraction ``relative_error`` of the cumulative count above them. This bounds the relative error
    of both counts at any threshold, regardless of score distribution or ties, even when summed over partitions.
    """
    keys, count_cols = list(keys), ["positives", "negatives"]

    def sketch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, BATCHES_PER_SKETCH):
            score_counts = (
                pd.concat(chunk)
                .groupby([*keys, "risk_probability"], as_index=False)
                .sum()[::-1]
            )
            cumulative = score_counts.groupby(keys)[count_cols].cumsum()
            bounds = pd.concat(
                [cumulative, cumulative - score_counts[count_cols]],
                axis=1,
                ignore_index=True,
            )
            log_bins = np.log1p(bounds) // np.log1p(relative_error)
            grouped = score_counts.join(log_bins).groupby(
                [*keys, *log_bins], as_index=False
            )
            yield grouped.agg(
                {"risk_probability": "max", **dict.fromkeys(count_cols, "sum")}
            )[list(score_counts)]

    input_df = scored_df.select(
        *keys, "risk_probability", *(F.col(name).cast("bigint") for name in count_cols)
    )
    return input_df.mapInPandas(sketch_partition, input_df.schema)


def subgroup_performance(
    scored_df: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute ranking and classification metrics per dimension value, at the overall group's best threshold."""
    score_counts_df = materialize(_count_by_score(scored_df, [*keys, *dimensions]))
    thresholds_df = best_thresholds(score_counts_df, keys).select(
        *keys, "threshold_percent"
    )
    subgroup_keys = [*keys, "dimension", "group_value"]
    unpivoted_df = score_counts_df.unpivot(
        [*keys, "risk_probability", "positives", "negatives"],
        list(dimensions),
        *subgroup_keys[-2:],
    )
    points_df = lookup_join(
        curve_points(unpivoted_df, subgroup_keys), materialize(thresholds_df), keys
    )
    threshold_filter = "FILTER (WHERE risk_probability >= threshold_percent / 100D)"
    true_positives = f"sum(positives) {threshold_filter}"
    return points_df.groupBy(*subgroup_keys).agg(
        *_auc_aggregates(),
        divide_or_zero(
            true_positives, f"sum(positives + negatives) {threshold_filter}"
        ).alias("precision"),
        divide_or_zero(true_positives, "sum(positives)").alias("recall"),
        F.expr(f"sum({SQUARED_ERROR}) / sum(positives + negatives) AS brier_score"),
    )


def _count_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*keys, "risk_probability").agg(
        F.expr("sum(positives) AS positives"), F.expr("sum(negatives) AS negatives")
    )


def _auc_aggregates() -> list[Column]:
    concordant_pairs = "sum(negatives * (true_positives - positives / 2D))"
    return [
        F.expr("sum(positives + negatives) AS row_count"),
        F.expr("sum(positives) AS positives"),
        divide_or_zero("sum(positives * precision)", "sum(positives)").alias("pr_auc"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
    ]
