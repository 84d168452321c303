"""Single-node reference readmission model, fitted with Newton's method to validate the Spark implementation."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd

NUMERIC_FEATURES = ["age_at_admission", "length_of_stay_days", "prior_admissions"]
CATEGORICAL_FEATURES = ["gender", "admission_type", "insurance"]


class ReferenceModel:
    def __init__(self, train: pd.DataFrame, c_value: float) -> None:
        self.train, self.c_value = train, c_value
        self.inputs = self.prepare(train)
        self.labels = train["readmitted_30d"].to_numpy()
        self.weights = len(train) / (2 * np.bincount(self.labels)[self.labels])
        self.penalty = np.array([term != "intercept" for term in self.inputs], float)
        features = self.inputs.to_numpy()
        self.coefficients = np.zeros(len(self.penalty))
        for _ in range(30):
            probs = 1 / (1 + np.exp(-features @ self.coefficients))
            gradient = self.penalty * self.coefficients + c_value * features.T @ (
                self.weights * (probs - self.labels)
            )
            hessian = (
                np.diag(self.penalty)
                + c_value * (features.T * self.weights * probs * (1 - probs)) @ features
            )
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def prepare(self, df: pd.DataFrame) -> pd.DataFrame:
        features = {"intercept": 1.0}
        for name in NUMERIC_FEATURES:
            features[name] = (df[name] - self.train[name].mean()) / (
                self.train[name].std(ddof=0) or 1
            )
        for name in CATEGORICAL_FEATURES:
            imputed = df[name].fillna(self.train[name].mode()[0])
            features |= {
                f"{name}={value}": imputed == value
                for value in self.train[name].dropna().unique()
            }
        return pd.DataFrame(features).astype(float)

    def objective(self, coefficients: np.ndarray) -> float:
        logits = self.inputs.to_numpy() @ coefficients
        loss = self.weights @ (np.logaddexp(0, logits) - self.labels * logits)
        return self.penalty @ coefficients**2 / 2 + self.c_value * loss

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.prepare(df).to_numpy() @ self.coefficients))


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def best_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    def f1(threshold: float) -> Fraction:
        predicted_positive = scores >= threshold
        return Fraction(
            2 * int(labels[predicted_positive].sum()),
            int(predicted_positive.sum() + labels.sum()),
        )

    return max((percent / 100 for percent in range(10, 91)), key=f1)
