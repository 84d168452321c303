"""The class-balanced logistic model: fitted with MLlib, and scored as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.constants import lookup_constant
from wardflow.gold.readmission import LABEL
from wardflow.model.preprocessing import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Preprocessing,
    class_weight,
)
from wardflow.session import run_concurrently

MAX_ITERATIONS = 2000
# Leaves the objective within about 1e-11 of its minimum; below it the line search only stalls.
TOLERANCE = 1e-7
# Every iteration is a job of its own, so a task must have enough rows to be worth starting.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class ReadmissionModel:
    """Coefficients by numeric factor and by indicator, with all else that scoring needs."""

    run_id: str
    preprocessing: Preprocessing
    intercept: float
    coefficients: Mapping[str, float]
    c_value: float
    threshold: float = 0.5

    def contributions(self) -> dict[str, Column]:
        """What the intercept and each factor add to a row's log-odds; 0 for a new category."""
        terms = {"intercept": F.lit(self.intercept)}
        for name in NUMERIC_FEATURES:
            terms[name] = self.preprocessing.scaled(name) * self.coefficients[name]
        for name in CATEGORICAL_FEATURES:
            indicators = self.preprocessing.constants[name].indicators
            effects = {
                value: self.coefficients[term] for value, term in indicators.items()
            }
            terms[name] = F.coalesce(
                lookup_constant(self.preprocessing.filled(name), effects, "double"),
                F.lit(0.0),
            )
        return terms

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``risk_probability``, ``risk_level``, ``threshold`` and ``model_run_id``."""
        probability = 1 / (1 + F.exp(-sum(self.contributions().values())))
        return rows.withColumn("risk_probability", probability).withColumns(
            {
                "risk_level": risk_level(self.threshold),
                "threshold": F.lit(self.threshold),
                "model_run_id": F.lit(self.run_id),
            }
        )


def risk_level(threshold: float) -> Column:
    return F.when(F.col("risk_probability") >= threshold, "high").otherwise("lower")


def fit_models(
    train: DataFrame,
    preprocessing: Preprocessing,
    class_sizes: tuple[int, int],
    c_values: Sequence[float],
    run_id: str,
) -> list[ReadmissionModel]:
    """Fit one model per strength C on the training patterns, all at the same time.

    Each minimises half its squared coefficients plus C times the weighted log loss. MLlib averages
    the loss over the total weight, which is the number of rows, hence its ``regParam``.
    """
    classes = preprocessing.apply(train).selectExpr(
        *NUMERIC_FEATURES.values(),
        "indicators",
        f"stack(2, 1, positives, 0, negatives) AS ({LABEL}, rows)",
    )
    weighted = classes.filter("rows > 0").withColumn(
        "weight", F.col("rows") * class_weight(*class_sizes)
    )
    one_hot = CountVectorizerModel.from_vocabulary(
        preprocessing.indicators, "indicators", "one_hot"
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES.values(), "one_hot"], outputCol="features"
    )
    examples = assembler.transform(one_hot.transform(weighted)).coalesce(
        sum(class_sizes) // ROWS_PER_TASK + 1
    )

    def fit(c_value: float) -> ReadmissionModel:
        fitted = LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            regParam=1 / (c_value * sum(class_sizes)),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(examples)
        terms = [*NUMERIC_FEATURES, *preprocessing.indicators]
        coefficients = dict(
            zip(terms, fitted.coefficients.toArray().tolist(), strict=True)
        )
        return ReadmissionModel(
            run_id, preprocessing, fitted.intercept, coefficients, c_value
        )

    return run_concurrently(
        train.sparkSession, *(partial(fit, c_value) for c_value in c_values)
    )


def coefficient_table(model: ReadmissionModel, train: DataFrame) -> DataFrame:
    """Each term's coefficient, and the number of training rows that it rests on."""
    terms = F.concat(F.lit(["intercept", *NUMERIC_FEATURES]), "indicators")
    coefficient = lookup_constant(
        F.col("term"), {"intercept": model.intercept, **model.coefficients}, "double"
    )
    return (
        model.preprocessing.apply(train)
        .withColumn("term", F.explode(terms))
        .groupBy("term")
        .agg(F.expr("sum(positives + negatives) AS train_rows"))
        .select("term", coefficient.alias("coefficient"), "train_rows")
    )
