"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Two texts are linked if their signatures match on a whole band and their exact weighted Jaccard
similarity meets the threshold. A duplicate class is a connected component of these links. The result
accounts for every link, although few are actually computed:

1. A text can only have a match if the fraction of its weight in shingles shared with other texts
   meets the threshold. Signatures are computed only for these candidates.
2. In each LSH bucket, all members are compared with one pivot, which connects a group of near
   duplicates of any size in linear time. Members with too much unique content to match anything in
   the bucket are pruned first, which filters out texts that only share a template.
3. If a bucket still contains multiple classes, members of different classes are compared within tasks,
   in tiles of bounded size, and only links that merge two classes are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import LINK_SCHEMA, connected_components
from wardflow.llm.groups import first_per_group, with_row_id, with_group_aggregates
from wardflow.llm.shingle_weights import TfIdf, summarize_weighted_texts
from wardflow.llm.tasks import select_with_carried, sanitize_text, temp_column_name
from wardflow.llm.weighted_sampling import weighted_samples
from wardflow.llm.words import Bags, as_lists, flatten_lists, mix64
from wardflow.operators.membership import bloom_might_contain
from wardflow.storage.intermediates import materialize

# A candidate stores only its shared shingles; its unique shingles still count toward ``total``. ``own`` is
# the weight of those unique shingles, and ``tolerated`` is the maximum unique weight a match can have.
_CANDIDATE_SCHEMA = (
    "key binary, bands array<long>, own double, tolerated double, size long, "
    "total double, shingles array<long>, weights array<float>"
)
_BAG_COLUMNS = ("total", "shingles", "weights")
_ROUNDING_TOLERANCE = 1e-9
# Per-row overhead, measured in shingles, which bounds a tile's row count even when texts are very short.
_SHINGLES_PER_ROW = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity settings, and limits on the text bytes or shingles that one step holds in memory.

    With 25 bands of 5 samples, the false negative rate at similarity 0.8 is about 1 in 20,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 0.01
    bands: int = 25
    samples_per_band: int = 5
    block_bytes: int = 6 << 20
    tile_shingles: int = 400_000

    def reached_by(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * union


def mark_near_duplicates(
    docs: DataFrame,
    rule: NearDedupConfig = NearDedupConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, class_id, class_size and kept for each row of ``docs`` (doc_id, text).

    In each class, the row with the lowest doc_id (nulls last) is kept and provides the class_id; if that
    row is duplicated, exactly one copy is kept. Case and whitespace are normalized. A text with too few
    words becomes a single shingle, and null, empty and blank texts form one class. Texts are never truncated.
    Other columns are ignored, and output columns overwrite ``carry`` columns of the same name.
    """
    members = with_row_id(
        docs.select(F.struct(*carry).alias("carried"), "doc_id", *_key_and_size())
    )
    labeled = members.join(
        _find_duplicate_classes(docs, members, rule), "key", "left"
    ).withColumn("class", F.coalesce("class", "key"))
    with_class_stats = with_group_aggregates(
        labeled,
        ["class"],
        first=(F.min, _doc_id_sort_key(F.col("row_id"))),
        class_size=(F.sum, F.lit(1)),
    )
    return select_with_carried(
        with_class_stats,
        class_id=F.col("first.doc_id"),
        class_size=F.col("class_size"),
        kept=F.col("first.row_id") == F.col("row_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as kept, with all their columns."""
    members = materialize(docs.select(*_key_and_size()))
    classes = materialize(_find_duplicate_classes(docs, members, rule))
    duplicate_keys = members.groupBy("key").count().filter("count > 1").select("key")
    maybe_duplicate = bloom_might_contain(
        _content_key(),
        materialize(duplicate_keys.union(classes.selectExpr("stack(2, key, class)"))),
    )
    key_col = temp_column_name()
    class_col = temp_column_name()
    labeled = (
        docs.filter(maybe_duplicate)
        .withColumn(key_col, _content_key())
        .join(classes.toDF(key_col, class_col), key_col, "left")
    )
    deduplicated = first_per_group(
        labeled, F.coalesce(class_col, key_col), _doc_id_sort_key(F.col(key_col))
    )
    return docs.filter(~maybe_duplicate).union(deduplicated.drop(key_col, class_col))


def _content_key() -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _key_and_size() -> list[Column]:
    return [_content_key().alias("key"), F.octet_length("text").alias("bytes")]


def _doc_id_sort_key(tie_breaker: Column) -> Column:
    return F.struct(F.col("doc_id").isNull(), "doc_id", tie_breaker)


def _find_duplicate_classes(
    docs: DataFrame, members: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Map the ``key`` of each linked text to the representative key of its ``class``."""
    candidates = _find_candidates(docs, members, rule)
    bags = candidates.select(F.col("row_id").alias("node"), *_BAG_COLUMNS)
    bucket_members = _bucket_members(candidates)
    parents = connected_components(_links_to_pivots(bucket_members, bags, rule))
    labeled = bucket_members.join(parents, "node", "left").withColumn(
        "class", F.coalesce("parent", "node")
    )
    mixed_buckets = materialize(_multi_class_buckets(labeled, rule))
    if not mixed_buckets.isEmpty():
        parents = connected_components(
            parents.union(
                _links_across_classes(labeled.join(mixed_buckets, "band"), bags, rule)
            )
        )
    keys = candidates.select("row_id", "key")
    keyed = parents.join(keys.toDF("node", "key"), "node").join(
        keys.toDF("parent", "class"), "parent"
    )
    return keyed.select("key", "class")


def _find_candidates(
    docs: DataFrame, members: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    sizes_by_key = members.groupBy("key").agg(F.max("bytes").alias("bytes"))
    text_count, text_bytes = sizes_by_key.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    signature_bytes = text_count * rule.bands * rule.samples_per_band
    num_blocks = (
        text_bytes + signature_bytes
    ) // rule.block_bytes + docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select(
        _content_key().alias("key"), sanitize_text("text").alias("text")
    )
    weighting = TfIdf(rule.shingle_words, text_count, rule.idf_smoothing)
    summarize = partial(_compute_candidate_signatures, rule)
    with _shuffle_cleanup(docs.sparkSession):
        return with_row_id(
            summarize_weighted_texts(
                texts, weighting, num_blocks, summarize, _CANDIDATE_SCHEMA
            )
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _compute_candidate_signatures(
    rule: NearDedupConfig, keys: pa.Array, bags: Bags, is_shared: np.ndarray
) -> pa.Table:
    total_weight = np.add.reduceat(bags.weights, bags.bounds[:-1], dtype=np.float64)
    shared_weight = np.add.reduceat(
        bags.weights * is_shared, bags.bounds[:-1], dtype=np.float64
    )
    is_candidate = rule.reached_by(shared_weight, total_weight)
    signatures = weighted_samples(
        bags.only_texts(is_candidate), rule.bands * rule.samples_per_band
    )
    band_hashes = np.arange(rule.bands)
    for samples in np.split(signatures, rule.samples_per_band, axis=1):
        band_hashes = mix64(band_hashes + samples)
    shared_bags = bags.only_terms(is_shared).only_texts(is_candidate)
    return pa.table(
        {
            "key": keys.filter(is_candidate),
            "bands": as_lists(
                band_hashes.ravel(), np.arange(len(band_hashes) + 1) * rule.bands
            ),
            "own": (total_weight - shared_weight)[is_candidate],
            "tolerated": (
                shared_weight / (rule.threshold - _ROUNDING_TOLERANCE) - total_weight
            )[is_candidate],
            "size": np.diff(shared_bags.bounds) + _SHINGLES_PER_ROW,
            "total": total_weight[is_candidate],
            "shingles": as_lists(shared_bags.terms, shared_bags.bounds),
            "weights": as_lists(shared_bags.weights, shared_bags.bounds),
        }
    )


def _bucket_members(candidates: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members that could have a match in it. The pivot has the lowest unique weight."""
    bucket_members = candidates.select(
        "row_id", "own", "tolerated", "size", F.explode("bands").alias("band")
    )
    with_pivot = with_group_aggregates(
        bucket_members, ["band"], pivot=(F.min, F.struct("own", "row_id"))
    )
    eligible = with_pivot.filter("row_id != pivot.row_id AND pivot.own <= tolerated")
    return materialize(
        eligible.selectExpr("band", "size", "row_id AS node", "pivot.row_id AS pivot")
    )


def _links_to_pivots(
    bucket_members: DataFrame, bags: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    pivots = bags.toDF("pivot", *(f"pivot_{name}" for name in _BAG_COLUMNS))
    pairs = (
        bucket_members.select("node", "pivot")
        .distinct()
        .join(bags, "node")
        .join(pivots, "pivot")
    )
    return pairs.mapInArrow(partial(_verify_pairs, rule), LINK_SCHEMA)


def _verify_pairs(
    rule: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        overlap = np.fromiter(
            map(_overlap, _read_bags(pairs), _read_bags(pairs, "pivot_")), np.float64
        )
        union = pairs["total"].to_numpy() + pairs["pivot_total"].to_numpy() - overlap
        yield pa.record_batch({"node": pairs["node"], "parent": pairs["pivot"]}).filter(
            rule.reached_by(overlap, union)
        )


def _read_bags(rows: pa.RecordBatch | pa.Table, prefix: str = "") -> Bags:
    shingles, bounds = flatten_lists(rows[f"{prefix}shingles"])
    return Bags(
        shingles.to_numpy(),
        flatten_lists(rows[f"{prefix}weights"])[0].to_numpy(),
        bounds,
    )


def _overlap(
    one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> float:
    (terms, weights), (other_terms, other_weights) = one, other
    indices = np.searchsorted(other_terms[:-1], terms)
    return np.minimum(weights, other_weights[indices]).sum(
        where=other_terms[indices] == terms, dtype=np.float64
    )


def _multi_class_buckets(bucket_members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return buckets with multiple classes, with chunk counts for the largest class and for the rest combined."""
    class_sizes = bucket_members.groupBy("band", "class").agg(
        F.sum("size").alias("size")
    )
    return (
        class_sizes.groupBy("band")
        .agg(
            F.max(F.struct("size", "class"))["class"].alias("major"),
            F.ceil(F.max("size") / rule.tile_shingles).alias("major_chunks"),
            F.ceil((F.sum("size") - F.max("size")) / rule.tile_shingles).alias(
                "minor_chunks"
            ),
        )
        .filter("minor_chunks > 0")
    )


def _links_across_classes(
    bucket_members: DataFrame, bags: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Link classes by comparing each pair of a bucket's chunks as a tile, skipping pairs within its largest class."""
    chunked = bucket_members.selectExpr(
        "band",
        "node",
        "class",
        "if(class = major, minor_chunks + pmod(xxhash64(node), major_chunks), pmod(xxhash64(node), minor_chunks))"
        " AS chunk",
        "if(class = major, minor_chunks, minor_chunks + major_chunks) AS partners",
    )
    tiles = chunked.join(bags, "node").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    low = F.least("chunk", "partner").alias("low")
    high = F.greatest("chunk", "partner").alias("high")
    by_tile = tiles.select("band", low, high, "chunk", "class", *_BAG_COLUMNS).groupBy(
        "band", "low", "high"
    )
    return by_tile.applyInArrow(lambda tile: _link_classes(tile, rule), LINK_SCHEMA)


def _link_classes(tile: pa.Table, rule: NearDedupConfig) -> pa.Table:
    bags = _read_bags(tile)
    term_ids = (
        pa.array(bags.terms).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    bags = Bags(term_ids, bags.weights, bags.bounds)
    chunk = tile["chunk"].to_numpy()
    total = tile["total"].to_numpy()
    classes = tile["class"].to_numpy().copy()
    is_probe = chunk == tile["low"][0].as_py()
    is_target = chunk == tile["high"][0].as_py()
    targets = bags.only_texts(is_target)
    dense_weights = np.zeros(term_ids.max() + 1, np.float32)
    links = []
    for probe, (terms, weights) in zip(
        np.flatnonzero(is_probe), bags.only_texts(is_probe), strict=True
    ):
        is_other_class = classes[is_target] != classes[probe]
        if not is_other_class.any():
            continue
        dense_weights[terms] = weights
        min_weights = np.minimum(dense_weights[targets.terms], targets.weights)
        dense_weights[terms] = 0
        overlap = np.add.reduceat(min_weights, targets.bounds[:-1], dtype=np.float64)
        is_match = is_other_class & rule.reached_by(
            overlap, total[probe] + total[is_target] - overlap
        )
        for matched_class in set(classes[is_target][is_match].tolist()):
            links.append((matched_class, classes[probe]))
            classes[classes == matched_class] = classes[probe]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "parent": endpoints[:, 1]})
