"""Best-fit packing of documents into training sequences, with lower bounds to verify optimality.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are assigned to
partitions of bounded size, and each is packed with best-fit decreasing. A partition that meets its
lower bound is provably optimal and is left unchanged. The others repack their unfilled sequences
together with those of neighbouring partitions. Repacking shuffles lengths, never token ids.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    text_udf,
)
from inktrail.llm.bins import best_fit_decreasing, bin_count_lower_bound
from inktrail.llm.columns import nest, text_or_empty, unnest
from inktrail.llm.staging import stage, with_exclusive_prefix_sums
from inktrail.llm.tokens import ID_TYPE, text_encoder

# Maximum number of consecutive partitions repacked together in one task.
NEIGHBOURS = 4

_LAYOUT_SCHEMA = "item long, length long, partition long, bin long, offset long, bins long, bound long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id` and split it into pieces of at most `capacity` tokens.

    Replaces `text` with `piece` (zero-based index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Existing columns with these names are overwritten
    and all others are preserved. A null or empty text yields only `eos_id`. Every row is treated
    as a separate document, including duplicates.
    """
    encode = text_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_batch(texts: pa.Array) -> pa.ListArray:
        ids, doc_offsets = encode(texts)
        piece_offsets = lengths_to_offsets(
            (np.diff(doc_offsets) + capacity - 1) // capacity
        )
        doc_indices = offsets_to_parent_indices(piece_offsets)
        starts = (
            doc_offsets[doc_indices]
            + (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        )
        pieces = from_byte_buffer(
            ids, np.append(starts, len(ids)) * ID_TYPE.itemsize, pa.binary()
        )
        return pa.ListArray.from_arrays(piece_offsets.astype(np.int32), pieces)

    encoded = nest(
        docs, pieces=text_udf(tokenize_batch, "array<binary>")(text_or_empty())
    )
    pieces = encoded.select(
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.posexplode_outer("pieces").alias("piece", "ids"),
    )
    return unnest(
        pieces,
        piece=F.col("piece"),
        start=F.col("piece").cast("bigint") * capacity,
        length=F.expr(f"length(ids) div {ID_TYPE.itemsize}"),
        ids=F.col("ids"),
    ).drop("text")


def _with_bin_stats(layout: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber each partition's bins from 0 and add its bin count and lower bound."""
    partitions = []
    for _, group in layout.groupby("partition"):
        bin_ids, bins = pd.factorize(group["bin"])
        bound = bin_count_lower_bound(
            np.bincount(group["length"], minlength=capacity + 1)
        )
        partitions.append(group.assign(bin=bin_ids, bins=len(bins), bound=bound))
    return pd.concat(partitions)


def _pack_items(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values("item")
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return items.assign(bin=bins, offset=offsets)


def _repack_unfilled_bins(layout: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the unfilled bins of several partitions together if that reduces the bin count.

    Each new bin is assigned to the partition of its longest piece.
    """
    is_full = (
        layout.groupby(["partition", "bin"])["length"].transform("sum") == capacity
    )
    unfilled = layout[~is_full]
    repacked = _pack_items(unfilled, capacity)
    longest = repacked[repacked["offset"] == 0].set_index("bin")
    if len(longest) >= (unfilled["offset"] == 0).sum():
        return layout
    repacked["partition"] = repacked["bin"].map(longest["partition"])
    repacked["bin"] += layout["bin"].max() + 1
    return _with_bin_stats(
        pd.concat([layout[is_full], repacked]).sort_values("item"), capacity
    )


def _assign_partitions(items: DataFrame, partition_pieces: int) -> DataFrame:
    """Split the items into evenly sized partitions by their `order` column."""
    n_items = max(items.count(), 1)
    size = math.ceil(n_items / math.ceil(n_items / partition_pieces))
    ranked = with_exclusive_prefix_sums(items, [], ["order", "item"], rank=F.lit(1))
    return ranked.select(
        "item", "length", F.expr(f"rank div {size}").alias("partition")
    )


def _build_layout(items: DataFrame, capacity: int, tolerance: float) -> DataFrame:
    exceeds_bound = F.col("bins") > F.col("bound")

    def pack(partition: pd.DataFrame) -> pd.DataFrame:
        return _with_bin_stats(_pack_items(partition, capacity), capacity)

    def repack(group: pd.DataFrame) -> pd.DataFrame:
        return _repack_unfilled_bins(group, capacity)

    def count_bins(layout: DataFrame) -> tuple[int, int, int]:
        """Count all bins, the bins in partitions above their lower bound, and those partitions."""
        bins = layout.where(F.col("offset") == 0)
        is_first_bin = F.col("bin") == 0
        return bins.agg(
            F.count("*"),
            F.count_if(exceeds_bound),
            F.count_if(exceeds_bound & is_first_bin),
        ).first()

    layout, finalized = (
        stage(items.groupBy("partition").applyInPandas(pack, _LAYOUT_SCHEMA), "layout"),
        [],
    )
    total_bins, pending_bins, pending_partitions = count_bins(layout)
    while pending_partitions > 1:
        shift = len(finalized) * NEIGHBOURS // 2
        finalized.append(layout.where(~exceeds_bound))
        groups = layout.where(exceeds_bound).groupBy(
            F.expr(f"(partition + {shift}) div {NEIGHBOURS}")
        )
        layout, bins_before = (
            stage(groups.applyInPandas(repack, _LAYOUT_SCHEMA), "layout"),
            pending_bins,
        )
        bins_after, pending_bins, pending_partitions = count_bins(layout)
        if bins_before - bins_after <= tolerance * total_bins:
            break
    return reduce(DataFrame.unionByName, finalized, layout)


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    order: Column | None = None,
    partition_pieces: int = 50_000,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Pack rows by their `length` into sequences of at most `capacity` tokens.

    Adds `sequence_id`, `offset` (contiguous from 0) and the optimality certificate of the
    sequence's partition: `partition_id`, `partition_sequences` and `partition_bound`. Existing
    columns with these names are overwritten and all others are preserved. Repacking stops when
    at most one partition exceeds its lower bound, or when an iteration saves no more than a
    `tolerance` fraction of all sequences.

    By default, partitions are random samples, which pack best. If `order` is given, they are
    contiguous ranges of it, so ascending sequence ids follow that order to within a few partitions.

    Duplicate rows are packed separately, and empty input yields empty output. A row whose length
    is null or outside 1 to `capacity` cannot be packed and gets nulls in the added columns.
    """
    item_id = F.monotonically_increasing_id()
    order = F.xxhash64(F.monotonically_increasing_id()) if order is None else order
    indexed = stage(nest(pieces, item=item_id, order=order), "pieces")
    items = indexed.select(
        "item", "order", F.col("row.length").cast("bigint").alias("length")
    )
    items = items.where(F.col("length").between(1, capacity))
    layout = _build_layout(
        _assign_partitions(items, partition_pieces), capacity, tolerance
    )
    return unnest(
        indexed.join(layout, "item", "left"),
        sequence_id=F.shiftleft("partition", 32) + F.col("bin"),
        offset=F.col("offset"),
        partition_id=F.col("partition"),
        partition_sequences=F.col("bins"),
        partition_bound=F.col("bound"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed_pieces.where(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
