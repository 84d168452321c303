"""Impute, scale and encode the six model features using statistics from the training split only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.constants import lookup_constant
from wardflow.gold.readmission import LABEL
from wardflow.operators.sequence import group_total, with_window_measures, running_sum

# Model features: numeric columns mapped to their scaled column names, followed by categorical columns.
NUMERIC_FEATURES = {
    "age_at_admission": "age_scaled",
    "length_of_stay_days": "stay_scaled",
    "prior_admissions": "prior_scaled",
}
CATEGORICAL_FEATURES = ("gender", "admission_type", "insurance")
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
CONSTANTS_SCHEMA = (
    "feature string, null_values bigint, median double, mean double, scale double,"
    " fill_text string, categories array<string>"
)
PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000


def count_patterns(cohort: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per split and pattern (distinct combination of feature values).

    The features are low-cardinality integers and categories, so a large cohort has far fewer
    patterns than rows. Feature statistics, model fits and metrics based on these counts are exact.
    """
    return cohort.groupBy("split", *MODEL_FEATURES).agg(
        F.expr(f"sum({LABEL}) AS positives"), F.expr(f"sum(1 - {LABEL}) AS negatives")
    )


@dataclass(frozen=True)
class FeatureStats:
    """Training statistics for one feature. Numeric and categorical features populate different fields."""

    feature: str
    null_values: int
    median: float | None
    mean: float | None
    scale: float | None
    fill_text: str | None
    categories: list[str] | None

    @property
    def indicators(self) -> dict[str, str]:
        """Mapping from each category to its one-hot indicator name, ``feature=value``."""
        return {value: f"{self.feature}={value}" for value in self.categories or ()}


@dataclass(frozen=True)
class Preprocessing:
    """Median imputation and scaling for numeric features; mode imputation and one-hot encoding for categoricals."""

    constants: Mapping[str, FeatureStats]

    @classmethod
    def learn(cls, patterns: DataFrame) -> Preprocessing:
        """Fit the feature statistics on the training split of the ``count_patterns`` output."""
        rows = _compute_feature_stats(patterns.filter("split = 'train'")).collect()
        if not rows:
            raise ValueError("There are no training rows")
        stats_by_feature = {row.feature: FeatureStats(**row.asDict()) for row in rows}
        return cls({name: stats_by_feature[name] for name in MODEL_FEATURES})

    @property
    def indicators(self) -> list[str]:
        return [
            term
            for name in CATEGORICAL_FEATURES
            for term in self.constants[name].indicators.values()
        ]

    def scaled(self, name: str) -> Column:
        stats = self.constants[name]
        return (F.coalesce(name, F.lit(stats.median)) - stats.mean) / stats.scale

    def filled(self, name: str) -> Column:
        return F.coalesce(name, F.lit(self.constants[name].fill_text))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled numeric columns and an array of active ``indicators``, omitting unseen categories."""
        scaled_columns = {
            scaled_name: self.scaled(name)
            for name, scaled_name in NUMERIC_FEATURES.items()
        }
        indicators = F.array_compact(
            F.array(*map(self._indicator, CATEGORICAL_FEATURES))
        )
        return df.withColumns({**scaled_columns, "indicators": indicators})

    def _indicator(self, name: str) -> Column:
        return lookup_constant(
            self.filled(name), self.constants[name].indicators, "string"
        )


def class_weight(positives: int, negatives: int) -> Column:
    """Return the balanced class weight for a training row; each class's weights sum to half the row count."""
    class_count = F.when(F.col(LABEL) == 1, positives).otherwise(negatives)
    return F.try_divide(F.lit((positives + negatives) / 2), class_count)


def estimate_quantiles(features: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` for each numeric feature and class using mergeable quantile sketches."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    estimates = (
        features.unpivot([LABEL], list(NUMERIC_FEATURES), "feature", "value")
        .groupBy("feature", LABEL)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"percentile_approx(value, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
    )
    return estimates.selectExpr(
        "*",
        f"explode(map_from_arrays(array{PERCENTILES}, estimates)) AS (percent, estimate)",
    ).select("feature", LABEL, "percent", "row_count", "estimate")


def _compute_feature_stats(train_df: DataFrame) -> DataFrame:
    """Compute one ``FeatureStats`` row per feature from its value counts.

    The median is exact. It is derived from distributed cumulative counts, so no single task holds them all.
    """
    stack_args = [f"'{name}', double({name}), NULL" for name in NUMERIC_FEATURES]
    stack_args += [f"'{name}', NULL, {name}" for name in CATEGORICAL_FEATURES]
    value_counts = (
        train_df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, text)",
            "positives + negatives AS rows",
        )
        .groupBy("feature", "number", "text")
        .agg(F.expr("sum(rows) AS rows"))
        .selectExpr("*", "if(number IS NULL, 0, rows) AS counted")
    )
    cumulative_counts = with_window_measures(
        value_counts,
        ["feature"],
        ["number", "text"],
        "floor(number / 10000)",
        through=running_sum("counted"),
        total=group_total("counted"),
        amount=group_total("coalesce(number * rows, 0)"),
    )
    stddev_expr = "sqrt(sum(rows * pow(number - try_divide(amount, total), 2) / total))"
    return cumulative_counts.groupBy("feature").agg(
        F.expr("sum(if(number IS NULL AND text IS NULL, rows, 0)) AS null_values"),
        F.expr(
            "(min(number) FILTER (WHERE 2 * through >= total)"
            " + min(number) FILTER (WHERE 2 * through > total)) / 2 AS median"
        ),
        F.expr("try_divide(max(amount), max(total)) AS mean"),
        F.expr(f"if(min(number) = max(number), 1, {stddev_expr}) AS scale"),
        F.expr(
            "min(struct(-rows, text)) FILTER (WHERE text IS NOT NULL).text AS fill_text"
        ),
        F.expr(
            f"if(feature IN {CATEGORICAL_FEATURES}, sort_array(collect_list(text)), NULL) AS categories"
        ),
    )
