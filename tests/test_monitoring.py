"""Tests for monitoring metrics against hand-computed values, and approximations against exact results."""

from __future__ import annotations

import pytest

from tests.support import collect_by_key, run_sql
from wardflow.definitions import sql_definition
from wardflow.monitoring.queries import approx_ranking_metrics
from wardflow.monitoring.ranking import curve_areas, estimate_curve_areas
from wardflow.monitoring.thresholds import (
    best_thresholds,
    calibration,
    evaluate_thresholds,
)
from wardflow.session import create_literal_df


def make_scores_df(spark, **counts_by_model):
    rows = (
        {
            "model": model,
            "risk_probability": probability,
            "positives": positives,
            "negatives": negatives,
        }
        for model, score_counts in counts_by_model.items()
        for probability, positives, negatives in score_counts
    )
    return create_literal_df(
        spark,
        rows,
        "model string, risk_probability double, positives bigint, negatives bigint",
    )


def test_auc_groups_tied_scores_without_interpolation(spark):
    scores_df = make_scores_df(
        spark, wrong=[(0.9, 0, 1), (0.8, 1, 0)], tied=[(0.5, 1, 3)], none=[(0.5, 0, 2)]
    )
    auc_df = (
        curve_areas(scores_df, ["model"])
        .sort("model")
        .select("model", "pr_auc", "roc_auc")
    )
    assert auc_df.collect() == [
        ("none", 0.0, None),
        ("tied", 0.25, 0.5),
        ("wrong", 0.5, 0.0),
    ]


def test_threshold_comparison_is_inclusive(spark):
    scores_df = make_scores_df(
        spark, model=[(percent / 100, 1, 0) for percent in range(101)]
    )
    true_positives = collect_by_key(
        evaluate_thresholds(scores_df, ["model"]), "threshold_percent", "true_positives"
    )
    assert true_positives == {percent: 101 - percent for percent in range(10, 91)}
    assert collect_by_key(calibration(scores_df, ["model"]), "band", "row_count") == {
        **dict.fromkeys(range(9), 10),
        9: 11,
    }


def test_best_threshold_compares_f1_exactly_and_selects_lowest_on_tie(spark):
    n = 10**10
    # F1 is 2(n + 1) / (2n + 3) with the low score and 2n / (2n + 1) without; both round to the same double.
    near_tie_counts = [(0.8, n, 0), (0.4, 1, 1)]
    f1_drop_counts = [(0.8, n, n - 2), (0.4, 1, 2)]
    scores_df = make_scores_df(
        spark, close=near_tie_counts, worse=f1_drop_counts, hopeless=[(0.5, 0, 3)]
    )
    thresholds = collect_by_key(
        best_thresholds(scores_df, ["model"]), "model", "threshold_percent"
    )
    assert thresholds == {"close": 10, "worse": 41, "hopeless": 10}


def test_approx_auc_is_within_tolerance_across_score_distributions(spark):
    distributions = {
        "even": "u, noise < u",
        "crowded": "0.5 + u * 1e-9, noise < u",
        "tied": "if(u < 0.8, 0.3, u), noise < u * u",
        "rare": "u, u > 0.9999 AND noise < 0.7",
        "absent": "u, false",
    }
    stack_args = ", ".join(
        f"'{name}', {exprs}" for name, exprs in distributions.items()
    )
    scores_df = (
        spark.range(0, 60_000, 1, 4)
        .selectExpr("rand(1) AS u", "rand(2) AS noise")
        .selectExpr(
            f"stack({len(distributions)}, {stack_args}) AS (model, risk_probability, label)"
        )
        .selectExpr("*", "int(label) AS positives", "int(NOT label) AS negatives")
    )
    exact = collect_by_key(curve_areas(scores_df, ["model"]), "model")
    estimated = collect_by_key(estimate_curve_areas(scores_df, ["model"]), "model")
    assert estimated == {
        name: pytest.approx(row, abs=0.002) for name, row in exact.items()
    }


def test_approx_ranking_metrics_match_reference_sql(spark, small_dir, both_plans):
    exact = run_sql(
        small_dir, f"FROM ({sql_definition('ranking_metrics')}) ORDER BY ALL"
    ).to_pylist()
    estimated = [
        row.asDict()
        for row in sorted(approx_ranking_metrics(spark, small_dir).collect())
    ]
    assert estimated == [pytest.approx(row, abs=0.002) for row in exact]
