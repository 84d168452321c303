"""Best-fit bin packing of documents into training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next round, which packs
several groups together, until a single group remains.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.chunks import read_tokenizer
from wardflow.llm.groups import with_row_id
from wardflow.llm.tasks import select_with_carried, ship_package, map_texts_streaming
from wardflow.llm.token_ids import TokenIds
from wardflow.llm.words import as_lists, sizes_to_bounds, from_bytes
from wardflow.storage.intermediates import materialize

_ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, items per group, merge fan-in, and the fill ratio at which a bin is final."""

    capacity: int = 2048
    group_items: int = 50_000
    fan_in: int = 16
    nearly_full: float = 0.99

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    config: PackingConfig = PackingConfig(),
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into rows of doc_id, piece, start, length and ids.

    ``eos_id`` is appended to each document, so a null or empty text yields only that id. Documents are split
    every ``capacity`` tokens. ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows and rows
    with a null id are processed normally, and other columns are ignored.
    """
    splitter = docs.sparkSession.sparkContext.broadcast(
        _DocumentSplitter(read_tokenizer(tokenizer_path), config.capacity, eos_id)
    )
    pieces = map_texts_streaming(
        lambda texts: splitter.value.cut(texts), "array<binary>", "text"
    )
    split_docs = docs.select("doc_id", pieces.alias("cut"))
    return split_docs.select(
        "doc_id", F.posexplode("cut").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * config.capacity).alias("start"),
        F.expr(f"octet_length(ids) DIV {_ID_BYTES}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece of ``length`` tokens a sequence_id and an offset, with no gaps between pieces.

    Every row, including duplicates, is assigned once. A row whose length is null, below 1 or above the
    capacity cannot be packed and gets nulls. The two output columns overwrite columns of the same names.
    """
    ship_package(pieces.sparkSession)
    rows = with_row_id(
        pieces.select(
            F.struct("*").alias("carried"), F.col("length").cast("long").alias("length")
        )
    )
    num_groups = rows.count() // config.group_items + 1
    items = rows.filter(F.col("length").between(1, config.capacity)).select(
        F.pmod(F.xxhash64("row_id"), F.lit(num_groups)).alias("group"),
        F.col("row_id").alias("item"),
        "length",
    )
    packed = rows.join(
        _assign_bins(items, num_groups, config).withColumnRenamed("item", "row_id"),
        "row_id",
        "left",
    )
    return select_with_carried(packed, sequence_id=F.col("bin"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus each piece's doc_id and offset for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin and offset.

    A bin is identified by the index of its first item. The bins' free space values are tracked in a
    bitmask, so the best fit is the lowest set bit at or above the item's length.
    """
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_space_mask = 0
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _assign_bins(items: DataFrame, num_groups: int, config: PackingConfig) -> DataFrame:
    """Pack each group, recursively merge underfull bins, and return each item's final bin and offset."""
    schema = "group long, item long, bin long, offset long, passed_on long"
    packed = items.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, config), schema
    )
    if num_groups == 1:
        return packed.select("item", "bin", "offset")
    packed = materialize(packed)
    underfull = packed.filter("passed_on > 0").selectExpr(
        f"group DIV {config.fan_in} AS group", "item", "passed_on AS length"
    )
    merged = _assign_bins(underfull, -(-num_groups // config.fan_in), config).toDF(
        "bin", "outer_bin", "outer_offset"
    )
    return packed.join(merged, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(outer_offset, 0) AS offset",
    )


def _pack_group(group: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one group. For each bin sent to the next round, its first item's ``passed_on`` holds the bin's load.

    Best fit leaves at most one bin that is half full or less, and every merge requires such a bin.
    Only the emptiest bins are therefore forwarded, and capping their number bounds the next group's size.
    """
    ordered = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = ordered["item"].to_numpy()
    lengths = ordered["length"].to_numpy()
    bins, offsets = best_fit(lengths.tolist(), config.capacity)
    bin_loads = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < config.nearly_full * config.capacity)
    )
    emptiest = underfull[np.argsort(bin_loads[underfull], kind="stable")][
        : config.group_items // config.fan_in
    ]
    forwarded_loads = np.zeros_like(bin_loads)
    forwarded_loads[emptiest] = bin_loads[emptiest]
    return pa.table(
        {
            "group": ordered["group"],
            "item": items,
            "bin": items[bins],
            "offset": offsets,
            "passed_on": forwarded_loads,
        }
    )


class _DocumentSplitter:
    def __init__(self, tokenizer_json: str, capacity: int, eos_id: int) -> None:
        self._tokens = TokenIds(tokenizer_json)
        self._capacity = capacity
        self._end_id = eos_id

    def cut(self, texts: pa.Array) -> pa.Array:
        tokens, bounds = self._tokens.encode(texts)
        ids = np.insert(tokens, bounds[1:], self._end_id).astype("<u4")
        text_bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(text_bounds) // self._capacity)
        piece_bounds = sizes_to_bounds(piece_counts)
        piece_indices = np.arange(piece_bounds[-1]) - np.repeat(
            piece_bounds[:-1], piece_counts
        )
        offsets = np.append(
            np.repeat(text_bounds[:-1], piece_counts) + piece_indices * self._capacity,
            len(ids),
        )
        return as_lists(
            from_bytes(ids.view(np.uint8), offsets * _ID_BYTES, pa.binary()),
            piece_bounds,
        )
