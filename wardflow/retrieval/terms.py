"""TF-IDF weights over unigrams and bigrams.

MLlib's transformers are not used: hashing causes term collisions, a fitted vocabulary has to fit in one
machine's memory, and its IDF gives zero weight to a term that occurs in every document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.constants import lookup_constant
from wardflow.functions.text import with_bigrams, words
from wardflow.operators.columns import compute_once
from wardflow.operators.joins import lookup_join
from wardflow.storage.intermediates import materialize

# Maximum number and length of the most common terms, whose IDF values are sent to every task.
COMMON_TERMS = 20_000
COMMON_TERM_LENGTH = 100


def compute_term_frequencies(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return ``keys`` and a ``tally`` array of terms and their counts for each row. The first key must be unique.

    Run-length encoding each row's sorted terms avoids the per-task hash table of all terms that a groupBy needs.
    """
    tokenized = df.select(*keys, words(text_col).alias("words")).withColumn(
        "terms", F.sort_array(with_bigrams("words"))
    )
    positions = "sequence(1, nullif(size(terms), 0))"
    run_ends = f"coalesce(filter({positions}, n -> terms[n - 1] IS DISTINCT FROM get(terms, n)), array())"
    entry = "struct(terms[last - 1] AS term, last - coalesce(get(ends, n - 1), 0) AS term_count)"
    return compute_once(tokenized, ends=F.expr(run_ends)).selectExpr(
        *keys, f"transform(ends, (last, n) -> {entry}) AS tally"
    )


def compute_term_statistics(
    term_frequencies: DataFrame, document_count: int
) -> DataFrame:
    """Compute each term's ``document_frequency``, ``occurrences`` and smoothed ``idf`` over the corpus."""
    counts = (
        term_frequencies.selectExpr("inline(tally)")
        .groupBy("term")
        .agg(
            F.count("*").alias("document_frequency"),
            F.sum("term_count").alias("occurrences"),
        )
    )
    return counts.selectExpr(
        "*", f"ln({1 + document_count} / (1 + document_frequency)) + 1 AS idf"
    )


class TfidfVectorizer:
    """Converts term frequencies to TF-IDF vectors using a stored vocabulary of any size.

    Common terms use a map-side IDF lookup. Only the remaining terms are joined to the vocabulary, so
    terms that occur in nearly every document are never shuffled.
    """

    def __init__(self, vocabulary: DataFrame) -> None:
        self._idf = vocabulary.select("term", "idf")
        short_terms = self._idf.filter(F.length("term") <= COMMON_TERM_LENGTH)
        self._common = dict(short_terms.sort("idf").take(COMMON_TERMS))

    def weigh(self, term_frequencies: DataFrame) -> DataFrame:
        """Replace ``tally`` with a ``vector`` of in-vocabulary terms, their counts and unnormalised weights."""

        def with_weight(entry: Column) -> Column:
            return entry.withField(
                "weight", entry["term_count"] * self._common_idf(entry["term"])
            )

        key = term_frequencies.columns[0]
        postings = term_frequencies.selectExpr(key, "inline(tally)").filter(
            self._common_idf(F.col("term")).isNull()
        )
        rare_terms = (
            lookup_join(postings, self._idf, ["term"])
            .groupBy(key)
            .agg(
                F.expr(
                    "collect_list(struct(term, term_count, term_count * idf AS weight)) AS rare"
                )
            )
        )
        common_terms = F.filter(
            F.transform("tally", with_weight), lambda entry: entry["weight"].isNotNull()
        )
        vector = F.concat(common_terms, F.coalesce("rare", F.array()))
        return (
            term_frequencies.join(materialize(rare_terms), key, "left")
            .withColumn("vector", vector)
            .drop("tally", "rare")
        )

    def _common_idf(self, term: Column) -> Column:
        return lookup_constant(term, self._common, "double")


def l2_normalise(vectors: DataFrame) -> DataFrame:
    """Scale each ``vector`` to unit L2 norm."""
    norm = F.expr(
        "sqrt(aggregate(vector.weight, 0D, (sum, weight) -> sum + weight * weight))"
    )
    normalised = F.transform(
        "vector",
        lambda entry: entry.withField("weight", entry["weight"] / F.col("norm")),
    )
    return (
        compute_once(vectors, norm=norm).withColumn("vector", normalised).drop("norm")
    )
