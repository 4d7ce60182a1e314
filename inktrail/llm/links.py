"""Shared similarity join helpers: bounded-size tiling and connected components.

Exact duplicates are first collapsed into one representative with a `copies` count. Candidate
matches are grouped into *blocks*. A large block is hash-partitioned into *slabs*, and each pair of
slabs is a *tile*, processed by one call. A tile emits one row per linked item, with its link count
and the smallest id in its local component, so near-duplicate pairs are never materialized in Spark.

Processing every tile is quadratic in the block size. Two optimizations avoid this for large groups
of near-duplicates: component search skips pairs within a known component, and link counting skips
pairs within a verified clique.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.columns import named
from inktrail.llm.staging import shuffle_partitions, stage
from inktrail.operators.graphs import connected_components

# Size of the anchor slab in the first pass of `link_until_connected`, as a fraction of a full slab.
ANCHOR_SHARE = 1 / 16
# Blocks with more slabs than this are large enough to justify a clique search.
CROWDED_SLABS = 4

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]
# Takes a tile and the row indices of its two slabs (the second is None for a single-slab tile).
# Yields batches of linked row index pairs, emitting each pair once.
PairFinder = Callable[[pa.RecordBatch, np.ndarray, np.ndarray | None], Pairs]
# Takes items grouped by `clique` and returns a pairwise linked subset of each group.
CliqueFinder = Callable[[DataFrame], DataFrame]


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge pairs in a union-find forest where each node points to its component's minimum."""
    while (roots_differ := roots[a] != roots[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _summarize_tile_links(tile: pa.RecordBatch, pairs: Pairs) -> pa.Table:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for a, b in pairs:
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = _union_pairs(roots, a, b)
    linked = n_links > 0
    return pa.table(
        {"id": ids[linked], "root": ids[roots[linked]], "n_links": n_links[linked]}
    )


def _join_block_stats(entries: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Stage and join `block_stats`. With two plain scans as inputs, AQE can split skewed blocks."""
    return entries.join(stage(block_stats, "blocks"), "block")


def _hash_to_slab(n_slabs: Column | str) -> Column:
    return F.pmod(F.xxhash64("id"), n_slabs)


def _assign_slabs(entries: DataFrame, slab_load: float) -> DataFrame:
    """Add each entry's `slab` and its block's number of `slabs`, dropping single-item blocks."""
    block_sizes = entries.groupBy("block").agg(
        *named(items=F.count("*"), load=F.sum("load"))
    )
    n_slabs = F.least(F.ceil(F.col("load") / slab_load), "items").alias("slabs")
    plan = _join_block_stats(
        entries, block_sizes.where("items > 1").select("block", n_slabs)
    )
    return plan.withColumn("slab", _hash_to_slab("slabs"))


def _link_in_tiles(
    plan: DataFrame, items: DataFrame, find_pairs: PairFinder
) -> DataFrame:
    """Run `find_pairs` on each tile that includes one of its block's first `open_slabs` slabs."""

    def link_tile(table: pa.Table) -> pa.Table:
        (tile,) = table.sort_by("id").combine_chunks().to_batches()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left, right = (
            np.flatnonzero(tile["slab"].to_numpy() == slab) for slab in (low, high)
        )
        if not (len(left) and len(right)):
            return _summarize_tile_links(tile, [])
        return _summarize_tile_links(
            tile, find_pairs(tile, left, None if low == high else right)
        )

    paired_slabs = F.expr("sequence(0, if(slab < open_slabs, slabs, open_slabs) - 1)")
    tile_keys = {"low": F.least("slab", "other"), "high": F.greatest("slab", "other")}
    tiles = (
        plan.join(items, "id")
        .withColumn("other", F.explode(paired_slabs))
        .withColumns(tile_keys)
    )
    tiles = tiles.drop("other", "load", "slabs", "open_slabs")
    # Set the partition count explicitly, since a tile's cost grows faster than its size in bytes.
    tiles = tiles.repartition(
        shuffle_partitions(plan.sparkSession), "block", *tile_keys
    )
    links = tiles.groupBy("block", *tile_keys).applyInArrow(
        link_tile, "id long, root long, n_links long"
    )
    return stage(links, "links")


def link_all(entries: DataFrame, items: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Find all links in each block, returning `id`, `root` and `n_links` per tile and linked item.

    `entries` has `block`, `id` and `load`, the fraction of a slab that the item occupies.
    `items` has `id`, `copies` and the columns that `find_pairs` compares.
    """
    plan = _assign_slabs(entries, 1).withColumn("open_slabs", F.col("slabs"))
    return _link_in_tiles(plan, items, find_pairs)


def _find_roots(links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("id", "root").toDF("a", "b"))
    return roots.select(F.col("node").alias("id"), "root")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each `id`, defaulting to the id itself if it is missing from `roots`."""
    joined = df.join(roots.select("id", "root"), "id", "left")
    return joined.withColumn("root", F.coalesce("root", "id"))


def _plan_non_core_tiles(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Plan all tiles except those within a block's *core*, its largest known component."""
    entries_with_roots = stage(_with_roots(entries, roots), "classed-entries")
    components = entries_with_roots.groupBy("block", "root").agg(
        F.sum("load").alias("load")
    )
    block_stats = components.groupBy("block").agg(
        *named(
            classes=F.count("*"),
            load=F.sum("load"),
            core=F.max(F.struct("load", "root")),
        )
    )
    non_core_load = F.greatest(F.col("load") - F.col("core.load"), F.lit(ANCHOR_SHARE))
    n_core_slabs = F.ceil(F.col("core.load") / F.least(non_core_load, F.lit(1)))
    block_plans = block_stats.where("classes > 1").select(
        "block",
        *named(
            core=F.col("core.root"),
            open_slabs=F.ceil(non_core_load),
            closed=n_core_slabs,
        ),
    )
    core_slab = F.col("open_slabs") + _hash_to_slab("closed")
    slab = F.when(F.col("root") == F.col("core"), core_slab).otherwise(
        _hash_to_slab("open_slabs")
    )
    slab_columns = named(slab=slab, slabs=F.col("open_slabs") + F.col("closed"))
    return _join_block_stats(entries_with_roots, block_plans).select(
        *entries.columns, "open_slabs", *slab_columns
    )


def link_until_connected(
    entries: DataFrame, items: DataFrame, find_pairs: PairFinder
) -> DataFrame:
    """Find links that give the same components as `link_all`, but may undercount `n_links`.

    Each item is first compared with a small anchor slab of its block, which connects a group of
    near-duplicates in linear time. Pairs within the resulting component are then skipped.
    """
    plan = _assign_slabs(entries, ANCHOR_SHARE).withColumn("open_slabs", F.lit(1))
    links = _link_in_tiles(plan, items, find_pairs)
    remaining = plan.where("slabs > 1").select(entries.columns)
    if remaining.isEmpty():
        return links
    return links.union(
        _link_in_tiles(
            _plan_non_core_tiles(remaining, _find_roots(links)), items, find_pairs
        )
    )


def _clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        *named(root=F.min("id"), total=F.sum("copies"))
    )
    members = cliques.join(stage(totals, "clique-sizes"), "clique")
    return stage(members.selectExpr("id", "root", "total - copies AS n_links"), "links")


def link_with_clique_pruning(
    entries: DataFrame,
    items: DataFrame,
    find_pairs: PairFinder,
    find_cliques: CliqueFinder,
) -> DataFrame:
    """Like `link_all`, but count the links within a clique without pairwise comparisons.

    Near-duplicates inflate the blocks they share, so items with the same largest block are
    passed to `find_cliques` as one group.
    """
    block_loads = entries.groupBy("block").agg(F.sum("load").alias("crowd"))
    large_blocks = stage(block_loads.where(F.col("crowd") > CROWDED_SLABS), "crowds")
    if large_blocks.isEmpty():
        return link_all(entries, items, find_pairs)
    large_block_entries = stage(entries.join(large_blocks, "block"), "crowded-entries")
    largest_block = F.max(F.struct("crowd", "block"))["block"].alias("clique")
    candidates = stage(
        items.join(large_block_entries.groupBy("id").agg(largest_block), "id"),
        "crowded-items",
    )
    clique_links = _clique_links(
        stage(find_cliques(candidates).select("id", "copies", "clique"), "cliques")
    )

    def find_non_clique_pairs(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray | None
    ) -> Pairs:
        roots = tile["root"].to_numpy()
        for a, b in find_pairs(tile, left, right):
            roots_differ = roots[a] != roots[b]
            yield a[roots_differ], b[roots_differ]

    small_block_entries = _assign_slabs(entries.join(large_blocks, "block", "anti"), 1)
    plan = small_block_entries.withColumn("open_slabs", F.col("slabs")).unionByName(
        _plan_non_core_tiles(large_block_entries.drop("crowd"), clique_links)
    )
    return clique_links.union(
        _link_in_tiles(plan, _with_roots(items, clique_links), find_non_clique_pairs)
    )


def with_components(
    members: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `members`, which have an `id` and a `content` digest.

    `representatives` has the smallest `id` and the number of `copies` for each `content`, and
    `links` holds the links between them. Members with null content have no links.
    """
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    with_degrees = representatives.select("content", "id", "copies").join(
        degrees, "id", "left"
    )
    components = with_degrees.join(_find_roots(links), "id", "left").select(
        "content",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    components = stage(components.where("n_links > 0"), "classes")
    has_content = F.isnotnull("content")
    comparable = members.where(has_content).join(components, "content", "left")
    all_members = comparable.unionByName(
        members.where(~has_content), allowMissingColumns=True
    )
    defaults = {"n_links": F.lit(0), "component_id": F.col("id")}
    return all_members.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
