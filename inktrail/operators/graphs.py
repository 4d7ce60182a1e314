"""Find root nodes and connected components in a logarithmic number of iterations.

Each iteration is written to shared storage. This truncates the lineage, survives executor loss,
and gives every join plain scans with accurate size statistics, so adaptive query execution can
split partitions skewed by a high-degree vertex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.sources.tables import write_table


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Follow `(node, parent)` edges to each node's root using pointer doubling.

    Returns `node`, `root` and `depth`; the last two are null for nodes in or leading to a cycle.
    Every iteration resolves at least one node that has a root, so once an iteration resolves
    none, the remaining paths must be cyclic.
    """
    initial = edges.groupBy("node").agg(F.min("parent").alias("root"))
    initial = initial.withColumns(
        {"depth": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    paths = write_table(initial, "paths")
    is_done = F.col("done")
    unresolved_count = None
    resolved = paths.limit(0)
    while True:
        all_paths = resolved.unionByName(paths)
        next_hops = all_paths.select(
            F.col("node").alias("root"), F.struct("*").alias("ahead")
        )
        doubled = paths.join(next_hops, "root", "left").select(
            "node",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        updated = write_table(doubled, "paths")
        resolved = resolved.unionByName(updated.where(is_done))
        paths = updated.where(~is_done)
        previous_count = unresolved_count
        unresolved_count = paths.count()
        if unresolved_count in (0, previous_count):
            return resolved.drop("done").unionByName(
                paths.select("node"), allowMissingColumns=True
            )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("_moved"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return write_table(canonical.where(F.col("a") != F.col("b")).distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of undirected `(a, b)` edges to `root`, its component's smallest vertex.

    Roots themselves have no output row. Each iteration links every vertex to the minimum of its
    smaller neighbours and contracts the resulting trees to their roots. This at least halves
    the number of vertices that still have edges every two iterations.
    """
    edges = _deduplicate_edges(edges)
    labels = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        roots = trace_to_roots(edges.toDF("node", "parent")).drop("depth")
        labels = _relabel(labels, "root", roots).unionByName(roots)
        edges = _deduplicate_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
    return labels
