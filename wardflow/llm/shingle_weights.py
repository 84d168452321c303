"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

Nearly all shingles occur once, so the frequency table is far too large to broadcast. Instead, texts are
hash-partitioned into blocks and shingles into buckets, both of bounded size. Counts are pre-aggregated
per block and summed per bucket, and only shingles found in more than one text are shuffled back to
their blocks. Even a shingle that appears in every text therefore costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tasks import ship_package
from wardflow.llm.words import (
    Bags,
    as_lists,
    as_objects,
    sizes_to_bounds,
    flatten_lists,
    shingle_bags,
)

_COUNTS_SCHEMA = "block long, shingles array<long>, counts array<long>"

BlockSummarizer = Callable[[pa.Array, Bags, np.ndarray], pa.Table]


@dataclass(frozen=True)
class TfIdf:
    """Smoothed TF-IDF weighting for shingles of ``width`` words.

    For N texts, the weight is tf * (1 + ln((k + N) / (k + df))), where k = 1 + smoothing * N.

    Without smoothing, the shingles of a text with a thousand near-duplicates get half the weight of the
    edited ones, so recall drops as the number of duplicates grows. With smoothing, a shingle is
    down-weighted only as df / N approaches ``smoothing``, which keeps weights consistent across corpus sizes.
    """

    width: int
    text_count: int
    smoothing: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        prior = 1 + self.smoothing * self.text_count
        return 1 + np.log((prior + self.text_count) / (prior + doc_freqs))


def summarize_weighted_texts(
    texts_df: DataFrame,
    tfidf: TfIdf,
    num_blocks: int,
    summarize: BlockSummarizer,
    schema: str,
) -> DataFrame:
    """Apply ``summarize(keys, bags, is_shared)`` to each block of TF-IDF weighted texts.

    ``texts_df`` must have ``key`` and ``text`` columns and is deduplicated by ``key``, so duplicates count
    as one text. ``is_shared`` is a mask of the bag entries whose shingle also occurs in another text.
    """
    ship_package(texts_df.sparkSession)
    by_block = (
        texts_df.select("key", "text")
        .mapInArrow(_deduplicate_partition, "key binary, text string")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(num_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "key"])
        .groupBy("block")
    )
    num_buckets = (num_blocks + 1) // 2
    counts_df = by_block.applyInArrow(
        lambda block: _count_block(block, tfidf, num_buckets),
        f"bucket long, {_COUNTS_SCHEMA}",
    )
    shared_freqs_df = counts_df.groupBy("bucket").applyInArrow(
        _shared_frequencies_by_block, _COUNTS_SCHEMA
    )
    return by_block.cogroup(shared_freqs_df.groupBy("block")).applyInArrow(
        lambda block, shared_freqs: summarize(
            *_apply_tfidf_weights(block, shared_freqs, tfidf)
        ),
        schema,
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by key within a partition to reduce the shuffle size for heavily duplicated texts."""
    seen_keys: set[bytes] = set()
    for batch in batches:
        new_key_indices = {
            key: index
            for index, key in enumerate(as_objects(batch["key"]))
            if key not in seen_keys
        }
        seen_keys.update(new_key_indices)
        yield batch.take(pa.array(new_key_indices.values(), pa.int64()))


def _block_shingle_bags(block: pa.Table, tfidf: TfIdf) -> Bags:
    return shingle_bags(block["text"].combine_chunks().cast(pa.string()), tfidf.width)


def _count_block(block: pa.Table, tfidf: TfIdf, num_buckets: int) -> pa.Table:
    shingles, counts = np.unique(
        _block_shingle_bags(block, tfidf).terms, return_counts=True
    )
    bucket_ids = ((shingles >> 32) * num_buckets + (num_buckets << 31)) >> 32
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    bounds = np.append(bucket_starts, len(shingles))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "shingles": as_lists(shingles, bounds),
            "counts": as_lists(counts, bounds),
        }
    )


def _shared_frequencies_by_block(bucket: pa.Table) -> pa.Table:
    shingles, bounds = flatten_lists(bucket["shingles"])
    counts = flatten_lists(bucket["counts"])[0].to_numpy()
    sorted_ids = np.sort(shingles.to_numpy())
    shared_ids = np.concatenate(
        [
            sorted_ids[1:][sorted_ids[1:] == sorted_ids[:-1]],
            shingles.to_numpy()[counts > 1],
        ]
    )
    match_indices = pc.index_in(shingles, pa.array(shared_ids))
    is_shared = as_objects(match_indices.is_valid())
    shared_indices = match_indices.drop_null().to_numpy()
    doc_freqs = np.bincount(shared_indices, counts[is_shared]).astype(np.int64)
    bounds = sizes_to_bounds(is_shared)[bounds]
    columns = {
        "block": bucket["block"],
        "shingles": as_lists(shared_ids[shared_indices], bounds),
        "counts": as_lists(doc_freqs[shared_indices], bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _apply_tfidf_weights(
    block: pa.Table, shared_freqs: pa.Table, tfidf: TfIdf
) -> tuple[pa.Array, Bags, np.ndarray]:
    bags = _block_shingle_bags(block, tfidf)
    match_indices = pc.index_in(
        pa.array(bags.terms), flatten_lists(shared_freqs["shingles"])[0]
    )
    doc_freqs = (
        flatten_lists(shared_freqs["counts"])[0]
        .take(match_indices)
        .fill_null(1)
        .to_numpy()
    )
    weights = bags.weights * tfidf.idf(doc_freqs)
    return (
        block["key"].combine_chunks(),
        Bags(bags.terms, weights.astype(np.float32), bags.bounds),
        doc_freqs > 1,
    )
