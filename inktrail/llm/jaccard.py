"""Exact Jaccard similarity self-join on word shingles, using a count-vector R-tree.

A single corpus-wide tree cannot be built or searched in parallel, so two exact filters first
select the documents to compare:

1. A document cannot match any other if more than 1 - threshold of its shingles are exclusive to
   it. This prunes most of a corpus using only 32 bits per shingle.
2. Two matching sets share one of their rarest shingles (prefix filtering). For each such shingle,
   a set is assigned to the block of its *leader*, the smallest id containing that shingle.
   Near-duplicates have few distinct leaders.

In each tile of a block, an R-tree of count vectors bounds the overlaps, and the candidate pairs
are verified against their sets. A pair is counted only in the first block its two sets share.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.llm.columns import named, nest, text_or_empty, unnest
from inktrail.llm.count_tree import (
    bulk_load,
    count_vectors,
    intersection_sizes,
    meets_jaccard_threshold,
    iter_candidate_pairs,
)
from inktrail.llm.links import (
    PairFinder,
    Pairs,
    link_all,
    link_until_connected,
    with_components,
)
from inktrail.llm.shingles import count_exclusive_shingles, shingle_set
from inktrail.llm.staging import id_list, stage

# Approximate maximum number of shingles per slab, regardless of the number of sets.
SLAB_SHINGLES = 2**21


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return how many of a set's `size` shingles can be missing from a matching set."""
    return F.expr(
        f"size * {(1 - threshold).numerator} div {(1 - threshold).denominator}"
    )


def _candidate_sets(
    texts: DataFrame, counts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `shingles`, `size` and `content` digest of each `id` that may have a match."""
    may_match = (F.col("size") > 0) & (
        F.col("private") <= _max_missing_shingles(threshold)
    )
    candidate_ids = id_list(counts.where(may_match | (F.col("rows") > 1)).select("id"))
    candidates = (
        texts.join(candidate_ids, "id", "semi")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    sets = candidates.select("id", shingle_set(F.col("text"), width).alias("set"))
    return sets.select(
        "id", F.size("set.shingles").cast("bigint").alias("size"), "set.*"
    )


def _assign_blocks(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `block` and `id`, with the set's `size` and its `earlier` blocks.

    Shingles are ordered by document frequency, then by leader. Those found in only one set sort
    first and cannot produce a match, so they count toward the prefix but are not joined.
    """
    postings = distinct_sets.select("id", F.explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        *named(holders=F.count("*"), leader=F.min("id"))
    )
    # Staging makes both join inputs plain scans, so AQE can handle skew from common shingles.
    shared_shingles = stage(doc_freqs.where("holders > 1"), "shared-shingles")
    runs = (
        postings.join(shared_shingles, "shingle")
        .groupBy("id", "holders", "leader")
        .count()
    )
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    runs = runs.join(distinct_sets.select("id", "size"), "id")
    runs = runs.withColumn(
        "rarer", F.col("size") - F.sum("count").over(frequency_window)
    )
    prefixes = runs.where(F.col("rarer") <= _max_missing_shingles(threshold)).groupBy(
        "id", "size"
    )
    leaders = prefixes.agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    entries = leaders.select("*", F.posexplode("leaders").alias("place", "block"))
    earlier_blocks = F.slice("leaders", 1, F.col("place"))
    return entries.select("block", "id", "size", earlier_blocks.alias("earlier"))


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    return np.split(column.values.to_numpy(), column.offsets.to_numpy())[1:-1]


def _make_tree_pair_finder(threshold: Fraction, groups: int) -> PairFinder:
    def find_pairs(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray | None
    ) -> Pairs:
        sets = _to_numpy_arrays(tile["shingles"])
        earlier_blocks = _to_numpy_arrays(tile["earlier"])
        vectors = count_vectors(sets, groups)
        sizes = tile["size"].to_numpy()
        left_tree = bulk_load(vectors, left)
        right_tree = left_tree if right is None else bulk_load(vectors, right)
        for a, b in iter_candidate_pairs(vectors, left_tree, right_tree, threshold):
            is_new = intersection_sizes(earlier_blocks, a, b) == 0
            if is_new.any():
                a, b = a[is_new], b[is_new]
                is_match = meets_jaccard_threshold(
                    intersection_sizes(sets, a, b), sizes[a] + sizes[b], threshold
                )
                yield a[is_match], b[is_match]

    return find_pairs


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    groups: int = 128,
    slab_sets: int = 2048,
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the component's smallest id) for each `doc_id`.

    A document's shingles are the distinct sequences of `width` words in its full `text`, after
    splitting on ASCII whitespace and lowercasing A-Z; a shorter text is a single shingle. Two
    documents are linked if intersection / union >= `threshold`, with no false negatives.
    Shingles are compared by 64-bit hash. `groups` (the count vector dimension) and `slab_sets`
    (half the tile size) affect performance only.

    `count_links` adds `n_links`, the number of directly linked documents. This requires comparing
    near-duplicates already known to share a component, which is quadratic in their number.

    A text that is null or has no words has an empty set and no links. For duplicate ids the
    maximum text is used, and rows with a null id are excluded. Other columns are ignored.
    Empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "id", "text"
    )
    texts = texts.where(F.isnotnull("id"))
    counts = stage(count_exclusive_shingles(texts, width), "shingle-counts")
    sets = stage(_candidate_sets(texts, counts, width, exact_threshold), "shingle-sets")

    content_groups = sets.where(F.isnotnull("content")).groupBy("content")
    content_groups = content_groups.agg(*named(id=F.min("id"), copies=F.count("*")))
    distinct_sets = stage(
        sets.join(content_groups.drop("content"), "id"), "distinct-sets"
    )
    load = F.greatest(F.lit(1 / slab_sets), F.col("size") / SLAB_SHINGLES)
    entries = stage(
        _assign_blocks(distinct_sets, exact_threshold).withColumn("load", load),
        "entries",
    )
    find_links = link_all if count_links else link_until_connected
    links = find_links(
        entries,
        distinct_sets.select("id", "copies", "shingles"),
        _make_tree_pair_finder(exact_threshold, groups),
    )

    pruned = counts.join(sets, "id", "anti").select("id", "size")
    members = sets.select("id", "size", "content").unionByName(
        pruned, allowMissingColumns=True
    )
    components = with_components(members, distinct_sets, links)
    result = components.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest id in each `jaccard_join` component.

    All columns are preserved, and rows with a null id are kept.
    """
    duplicate_ids = (
        jaccard_join(docs, width, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return unnest(
        nest(docs, doc_id=F.col("doc_id")).join(
            id_list(duplicate_ids), "doc_id", "anti"
        )
    )
