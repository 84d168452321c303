"""Score requests with an externally trained model."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.model.logistic import risk_level
from wardflow.model.preprocessing import MODEL_FEATURES
from wardflow.model.requests import validate_requests
from wardflow.storage.filesystem import FileSystem

MAX_MODEL_BYTES = 512 * 2**20


def score_with_saved_model(
    requests: DataFrame, path: str, threshold: float = 0.5
) -> DataFrame:
    """Return the probability and risk level for each valid request, using the model saved at ``path``.

    ``path`` is either an MLlib ``PipelineModel`` directory or a pickled estimator. Both take the six
    model features; the estimator's ``predict_proba`` must accept a pandas DataFrame and return one
    column per class. Unpickling can execute arbitrary code, so only load trusted files.
    """
    valid_df = validate_requests(requests).where("valid")
    fs = FileSystem(requests.sparkSession, path)
    if fs.exists(f"{path}/metadata"):
        predictions = PipelineModel.load(path).transform(valid_df)
        scored = predictions.withColumn(
            "risk_probability", vector_to_array("probability")[1]
        )
    elif not fs.exists(path):
        raise FileNotFoundError(f"No model is saved at {path}")
    elif fs.size(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    else:
        scored = _score_in_python(valid_df, fs.read_bytes(path))
    return scored.select(
        "request_id",
        "subject_id",
        "hadm_id",
        "risk_probability",
        risk_level(threshold).alias("risk_level"),
    )


def _score_in_python(requests: DataFrame, model_bytes: bytes) -> DataFrame:
    broadcast_model = requests.sparkSession.sparkContext.broadcast(model_bytes)

    @F.pandas_udf("double")
    def predict_proba_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = pickle.loads(broadcast_model.value)
        for batch in batches:
            probabilities = np.asarray(model.predict_proba(batch), dtype=float)[:, 1]
            if not ((probabilities >= 0) & (probabilities <= 1)).all():
                raise ValueError("The model returned a value that is not a probability")
            yield pd.Series(probabilities)

    return requests.withColumn(
        "risk_probability", predict_proba_udf(F.struct(*MODEL_FEATURES))
    )
