"""Decision thresholds, confusion matrix metrics and calibration.

All functions take scored rows with a ``risk_probability`` and counts of ``positives`` and
``negatives``. They first aggregate each group into at most 101 bins, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import divide_or_zero

LOWEST_PERCENT = 10
HIGHEST_PERCENT = 90
CALIBRATION_BANDS = 10
SQUARED_ERROR = (
    "positives * pow(1 - risk_probability, 2) + negatives * pow(risk_probability, 2)"
)
CONFUSION_METRICS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "precision",
    "recall",
    "specificity",
    "f1",
    "brier_score",
)


def evaluate_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``CONFUSION_METRICS`` and a ``chosen`` flag per group and ``threshold_percent``.

    The chosen threshold maximizes F1, compared as exact fractions. Ties go to the lowest threshold.
    """
    bins_df = scored_df.groupBy(*keys, _probability_bin(100).alias("percent")).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr(f"sum({SQUARED_ERROR}) AS squared_error"),
    )
    groups_df = bins_df.groupBy(*keys).agg(
        F.expr("collect_list(struct(percent, positives, negatives)) AS bands"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(squared_error) / sum(positives + negatives) AS brier_score"),
    )

    def sum_at_or_above_threshold(count_field: str) -> str:
        return f"aggregate(bands, 0L, (sum, band) -> sum + if(band.percent >= t, band.{count_field}, 0))"

    def cross_multiply_f1(left: str, right: str) -> str:
        denominator = f"{right}.true_positives + {right}.false_positives + positives"
        return f"cast({left}.true_positives AS decimal(18, 0)) * cast({denominator} AS decimal(18, 0))"

    candidates_df = groups_df.selectExpr(
        "*",
        f"transform(sequence({LOWEST_PERCENT}, {HIGHEST_PERCENT}), t -> struct("
        f"t AS threshold_percent, {sum_at_or_above_threshold('positives')} AS true_positives,"
        f" {sum_at_or_above_threshold('negatives')} AS false_positives)) AS trials",
    ).selectExpr(
        "*",
        "aggregate(trials, trials[0], (best, trial) -> if("
        f"{cross_multiply_f1('trial', 'best')} > {cross_multiply_f1('best', 'trial')}, trial, best)) AS best",
    )
    return (
        candidates_df.selectExpr("*", "inline(trials)")
        .withColumns(
            {
                "true_negatives": F.expr("negatives - false_positives"),
                "false_negatives": F.expr("positives - true_positives"),
                "precision": divide_or_zero(
                    "true_positives", "true_positives + false_positives"
                ),
                "recall": divide_or_zero("true_positives", "positives"),
                "specificity": divide_or_zero(
                    "negatives - false_positives", "negatives"
                ),
                "f1": divide_or_zero(
                    "2 * true_positives", "true_positives + false_positives + positives"
                ),
                "chosen": F.expr("threshold_percent = best.threshold_percent"),
            }
        )
        .select(*keys, "threshold_percent", *CONFUSION_METRICS, "chosen")
    )


def best_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best ``threshold_percent`` by F1, with its ``CONFUSION_METRICS``."""
    return evaluate_thresholds(scored_df, keys).filter("chosen").drop("chosen")


def calibration(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's predicted and observed rates in ten probability bins, including empty bins."""
    last_bin = CALIBRATION_BANDS - 1
    bins_df = scored_df.groupBy(
        *keys,
        F.least(_probability_bin(CALIBRATION_BANDS), F.lit(last_bin)).alias("band"),
    ).agg(
        F.expr("sum(positives + negatives) AS rows"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum((positives + negatives) * risk_probability) AS expected"),
    )
    groups_df = bins_df.groupBy(*keys).agg(
        F.expr(
            "map_from_entries(collect_list((band, (rows, positives, expected)))) AS bands"
        )
    )
    return groups_df.selectExpr(
        "*", f"explode(sequence(0, {last_bin})) AS band"
    ).selectExpr(
        *keys,
        "band",
        "coalesce(bands[band].rows, 0) AS row_count",
        "coalesce(bands[band].positives, 0) AS positives",
        "bands[band].expected / bands[band].rows AS mean_probability",
        "bands[band].positives / bands[band].rows AS observed_rate",
    )


def _probability_bin(num_bins: int) -> Column:
    """Return the largest k such that the probability is at least ``k / num_bins`` as a double.

    Flooring the product is subject to floating-point error: ``0.29 * 100`` is just below 29.
    """
    nearest = f"int(rint(risk_probability * {num_bins}))"
    return F.expr(f"{nearest} - int(risk_probability < {nearest} / {num_bins}D)")
