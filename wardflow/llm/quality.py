"""Document quality classifier: an additive model over features of the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from wardflow.llm.tasks import map_texts
from wardflow.llm.text_signals import SIGNALS, text_signals
from wardflow.llm.words import as_lists, flatten_lists
from wardflow.storage.intermediates import materialize

MIN_QUALITY_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels`` (doc_id, quality) from the texts in ``docs`` (doc_id, text).

    At most ``max_examples`` labeled documents are used, sampled by a hash of their id. This bounds both
    the broadcast ids and the features collected to the driver. Labels other than 0 and 1, and labels with
    no matching document, are ignored. Examples are deduplicated, and a document with both labels counts
    once per label. With no training examples, the model predicts 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    sampled = _sample_by_hash(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_examples,
    )
    labeled_docs = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    signals = map_texts(_signal_lists, "array<float>", "text").alias("signals")
    examples = _sample_by_hash(
        labeled_docs.select("doc_id", "quality", signals).distinct(), max_examples
    ).toArrow()
    features = (
        flatten_lists(examples["signals"])[0].to_numpy().reshape(-1, len(SIGNALS))
    )
    return fit_additive_model(features, examples["quality"].to_numpy(), boosting_params)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability of label 1, based only on the full text. Null is scored as an empty string."""
    return map_texts(
        lambda texts: pa.array(model.probabilities(text_signals(texts))), "double", text
    )


def keep_good_documents(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows that score at least ``min_score``. A model with no training examples keeps every row."""
    return (
        docs.filter(quality_score("text", model) >= min_score)
        if model.examples
        else docs
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes, prefiltering to about twice that many before sorting."""
    materialized = materialize(df)
    scaled_hash = F.xxhash64(*materialized.columns) / 2.0**64 + 0.5
    return (
        materialized.filter(scaled_hash * materialized.count() <= 2 * max_rows + 100)
        .orderBy(scaled_hash)
        .limit(max_rows)
    )


def _signal_lists(texts: pa.Array) -> pa.Array:
    return as_lists(
        text_signals(texts).ravel(), np.arange(len(texts) + 1) * len(SIGNALS)
    )
