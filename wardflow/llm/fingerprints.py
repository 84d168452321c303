"""Weighted MinHash document fingerprints for estimating text similarity."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tasks import map_texts, sanitize_text, ship_package, text_slices
from wardflow.llm.weighted_sampling import weighted_samples
from wardflow.llm.words import as_lists, flatten_lists, from_bytes, shingle_bags

_DIGITS_PER_SAMPLE = 4


def fingerprint(
    text: Column | str, samples: int = 128, shingle_words: int = 2
) -> Column:
    """Compute a signature of the full text: ``samples`` consistent weighted samples, four hex digits each.

    Terms are shingles of ``shingle_words`` words, weighted by frequency. Case and whitespace are
    normalized. The signature depends only on the text, so it is stable across tables and runs.
    Null, empty and blank texts share one signature, and a text shorter than one shingle is treated
    as a single term. No shuffle is needed.
    """
    return map_texts(partial(_signatures, samples, shingle_words), "string", text)


def fingerprints(
    *texts: Column | str, samples: int = 128, shingle_words: int = 2
) -> Column:
    """Return an array with the ``fingerprint`` of each text column. Texts repeated in a batch are sampled once."""

    def compute_signatures(text_lists: pa.Array) -> pa.Array:
        flat_texts, offsets = flatten_lists(text_lists)
        encoded = flat_texts.dictionary_encode()
        signatures = pa.concat_arrays(
            _signatures(samples, shingle_words, batch)
            for batch in text_slices(encoded.dictionary)
        )
        return as_lists(signatures.take(encoded.indices), offsets)

    ship_package(SparkSession.active())
    return F.arrow_udf(compute_signatures, "array<string>").asNondeterministic()(
        F.array(*map(sanitize_text, texts))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null or lengths differ.

    The expected value is the generalised Jaccard similarity of the two texts' term counts. Different
    samples collide with probability 1/65,536.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.octet_length(left), F.lit(1)), F.lit(_DIGITS_PER_SAMPLE)
    )

    def samples_match(start: Column) -> Column:
        left_sample, right_sample = (
            F.substring(side.cast("binary"), start, _DIGITS_PER_SAMPLE)
            for side in (left, right)
        )
        return left_sample == right_sample

    return F.when(
        F.octet_length(left) == F.octet_length(right),
        F.size(F.filter(starts, samples_match)) / F.size(starts),
    )


def _signatures(samples: int, shingle_words: int, texts: pa.Array) -> pa.Array:
    sample_hashes = weighted_samples(shingle_bags(texts, shingle_words), samples)
    hex_digits = np.frombuffer(
        sample_hashes.astype(">u2").tobytes().hex().encode(), np.uint8
    )
    return from_bytes(
        hex_digits,
        np.arange(len(texts) + 1) * samples * _DIGITS_PER_SAMPLE,
        pa.string(),
    )
