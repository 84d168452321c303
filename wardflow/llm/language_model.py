"""Score whole documents with a gated recurrent language model trained on the corpus.

The network predicts the next token's symbol from all preceding tokens in the document. When several
words share a symbol, its probability is split in proportion to their smoothed corpus counts, so the
vocabulary grows with the corpus while the network stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.groups import with_row_id
from wardflow.llm.lexicon import PSEUDO_COUNT, Lexicon, build_lexicon, count_words
from wardflow.llm.recurrent import Architecture, Network, Trainer
from wardflow.llm.tasks import (
    select_with_carried,
    sanitize_text,
    map_texts_streaming,
    struct_of,
    text_slices,
)
from wardflow.llm.words import sizes_to_bounds, segment_sums

_SCORED_BYTES = 32 << 20
_PARTIAL_SCORE = "n_tokens long, n_listed long, log_counts double, unlisted array<string>, log_context double"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Texts are split across rounds in proportion to ``round_shares``, so each is trained on exactly once.
    In each round, every task trains a local replica with ``updates`` steps per Arrow batch over windows of
    ``window`` tokens, and the replicas' weights are averaged. Counts are broadcast for at most
    ``listed_words`` words of up to 64 bytes; all other counts are looked up with a join.
    """

    architecture: Architecture = Architecture()
    round_shares: tuple[int, ...] = (1, 2, 5)
    learning_rates: tuple[float, ...] = (0.02, 0.015, 0.008)
    window: int = 16
    updates: int = 128
    listed_words: int = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    lexicon: Broadcast[Lexicon]
    network: Network


def train_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Count words and train on each full ``text``. Nulls are treated as empty, and rows are not deduplicated."""
    word_counts = count_words(docs)
    lexicon = build_lexicon(
        word_counts, training.architecture.symbols, training.listed_words
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    network = Network.from_frequencies(training.architecture, lexicon.symbol_counts)
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(sum(training.round_shares)))
    bucket_ranges = pairwise(accumulate(training.round_shares, initial=0))
    for (low, high), rate in zip(bucket_ranges, training.learning_rates, strict=True):
        texts = docs.filter(hash_bucket.between(low, high - 1)).select(
            sanitize_text("text")
        )
        train_partition = partial(
            _train_local_model, broadcast_lexicon, network, rate, training
        )
        network = _average_weights(
            texts.mapInArrow(train_partition, "tokens long, weights array<float>"),
            network,
        )
    return LanguageModel(word_counts, broadcast_lexicon, network)


def score_documents(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, n_tokens, n_known, train_tokens, base_score, score and perplexity per row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the smoothed unigram
    baseline. A null or empty text consists of only the end token. A model trained on an empty corpus has
    no known tokens but still returns finite scores. Duplicate rows and null ids are scored normally.
    Other columns are ignored, and output columns overwrite ``carry`` columns of the same name.
    """
    lexicon = model.lexicon.value
    score_texts = partial(_score_texts, model.lexicon, model.network)
    partials = map_texts_streaming(score_texts, _PARTIAL_SCORE, "text", _SCORED_BYTES)
    rows = with_row_id(
        docs.select(F.struct(*carry).alias("carried"), partials.alias("it")).select(
            "carried", "it.*"
        )
    )
    rare_words = rows.select("row_id", F.explode("unlisted").alias("word")).join(
        model.counts, "word"
    )
    rare_word_stats = rare_words.groupBy("row_id").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT)).alias("log_rare"),
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    score = log_counts + F.col("log_context")
    log_total = math.log10(
        lexicon.tokens + PSEUDO_COUNT * (lexicon.distinct_tokens + 1)
    )
    return select_with_carried(
        rows.join(rare_word_stats, "row_id", "left"),
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_listed") + F.coalesce("n_rare", F.lit(0)),
        train_tokens=F.lit(lexicon.tokens).cast("long"),
        base_score=log_counts - F.col("n_tokens") * log_total,
        score=score,
        perplexity=F.pow(F.lit(10.0), -score / F.col("n_tokens")),
    )


def _train_local_model(
    lexicon: Broadcast[Lexicon],
    network: Network,
    rate: float,
    training: Training,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(network, rate)
    num_tokens = 0
    for batch in filter(len, batches):
        symbols = np.concatenate(
            [lexicon.value.read(texts).symbols for texts in text_slices(batch[0])]
        )
        trainer.learn(symbols, training.window, training.updates)
        num_tokens += len(symbols)
    if num_tokens:
        yield pa.record_batch(
            {"tokens": [num_tokens], "weights": [trainer.network.weights]}
        )


def _average_weights(replicas: DataFrame, previous: Network) -> Network:
    """Average the replicas' weights, weighted by token count. Return ``previous`` if no task had training data."""
    weights = replicas.select("tokens", F.posexplode("weights").alias("cell", "weight"))
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = (
        weights.groupBy("cell")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        Network(previous.architecture, means["mean"].to_numpy().astype(np.float32))
        if len(means)
        else previous
    )


def _score_texts(
    shared: Broadcast[Lexicon], network: Network, texts: pa.Array
) -> pa.Array:
    """Compute partial scores. Words outside the broadcast lexicon count as unseen until their counts are joined."""
    lexicon = shared.value
    log_mass = np.log10(lexicon.symbol_mass)
    symbols, log_mass_sums, stats_batches = [], [], []
    for tokenized in map(lexicon.read, text_slices(texts)):
        starts = tokenized.bounds[:-1]
        symbols.append(tokenized.symbols)
        log_mass_sums.append(np.add.reduceat(log_mass[tokenized.symbols], starts))
        slice_stats = {
            "n_tokens": np.diff(tokenized.bounds),
            "n_listed": segment_sums(tokenized.counts > 0, tokenized.bounds),
            "log_counts": np.add.reduceat(
                np.log10(tokenized.counts + PSEUDO_COUNT), starts
            ),
            "unlisted": tokenized.unlisted,
        }
        stats_batches.append(pa.record_batch(slice_stats))
    stats = pa.concat_batches(stats_batches)
    log_likelihoods = network.log_likelihoods(
        np.concatenate(symbols), sizes_to_bounds(stats["n_tokens"].to_numpy())
    )
    columns = dict(zip(stats.column_names, stats.columns, strict=True))
    return struct_of(
        **columns,
        log_context=log_likelihoods / math.log(10) - np.concatenate(log_mass_sums),
    )
