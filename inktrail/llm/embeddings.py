"""Near-duplicate vector detection using collision-counting LSH (after Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
*collide* in a projection if one lies in a window centred on the other. Similar vectors collide in
most projections and others in few, so cosine similarity is computed only for pairs that reach a
calibrated collision count.

Collisions are counted in tiles of bounded size. A label too large to tile cheaply is first
partitioned into cells (hash buckets) by several rounds of random hyperplane hashing. The
calibration covers both steps, so the same recall holds at every size.

Projections cannot split a large cluster of near-duplicates. However, by the triangle inequality,
vectors within half the threshold angle of a centroid form a clique, so their links are counted
without a pairwise search.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.columns import digest, named
from inktrail.llm.links import Pairs, link_with_clique_pruning, with_components
from inktrail.llm.staging import stage

_QUERY_BATCH_SIZE = 128
_COMPONENTS_PER_BATCH = 2**18
_MAX_CELL_BITS = 32
# Exceeds the cosine rounding error, so no clique contains a pair below the threshold.
_CLIQUE_MARGIN = 1e-9


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return rows scaled by powers of two, preserving cosines and avoiding overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector_col: str) -> Column:
    l2_norm = F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.zip_with(
        vector_col,
        F.array_repeat(l2_norm, F.size(vector_col)),
        lambda x, norm: x / norm,
    )


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at cosine similarity `threshold` with probability `recall`.

    Recall is higher for more similar pairs. `projections` is the number of random directions.
    The collision window's radius is `window` times the distance between a pair at the threshold.
    A tile holds about twice `slab_vectors` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 64
    window: float = 1.5
    slab_vectors: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff with a false-negative rate of at most (1 - `recall`) / 2.

        Under a Gaussian projection, a pair's difference is normally distributed with standard
        deviation equal to their distance, so the collision count at the threshold is binomial.
        """
        n = self.projections
        p = math.erf(self.window / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def dealings(self, num_bits: int) -> int:
        """Return the hash rounds needed for a false-negative rate of at most (1 - `recall`) / 2."""
        if num_bits == 0:
            return 1
        same_cell_probability = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-same_cell_probability)
        )

    def cell_bits(self, vector_count: Column) -> Column:
        """Return the number of hash bits that minimizes replication for a label of this size."""

        def replication_cost(num_bits: int) -> Column:
            copies = self.dealings(num_bits) * F.ceil(
                vector_count / (self.slab_vectors << num_bits)
            )
            return F.struct(*named(copies=copies, bits=F.lit(num_bits)))

        return F.least(*map(replication_cost, range(_MAX_CELL_BITS + 1)))["bits"]

    def cells(self, vectors: np.ndarray, num_bits: int) -> np.ndarray:
        """Return each vector's cell id for each hash round."""
        shape = (self.dealings(num_bits), vectors.shape[1], num_bits)
        planes_by_round = np.random.default_rng([self.seed, 1]).standard_normal(shape)
        bit_weights = 1 << np.arange(num_bits)
        return np.column_stack(
            [(vectors @ planes > 0) @ bit_weights for planes in planes_by_round]
        )

    def candidates(self, queries: np.ndarray, points: np.ndarray) -> Pairs:
        """Yield index pairs of unit `queries` and `points` that reach `min_collisions`."""
        shape = (self.projections, points.shape[1])
        directions = np.random.default_rng([self.seed, 0]).standard_normal(shape)
        radius = self.window * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(len(points))
        min_collisions = self.min_collisions
        windows = []
        for centres, values in zip(directions @ queries.T, directions @ points.T):
            order = np.argsort(values)
            start_rank = np.searchsorted(values[order], centres - radius)
            width = (
                np.searchsorted(values[order], centres + radius, "right") - start_rank
            )
            windows.append(
                [
                    array.astype(rank_dtype)
                    for array in (np.argsort(order), start_rank, width)
                ]
            )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            counts = np.zeros(
                (len(queries[batch]), len(points)), np.min_scalar_type(len(directions))
            )
            for ranks, start_rank, width in windows:
                # Ranks before a window wrap around to large unsigned numbers.
                counts += (ranks - start_rank[batch, None] < width[batch, None]).view(
                    np.uint8
                )
            i, j = np.nonzero(counts >= min_collisions)
            yield i + start, j

    def find_pairs(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray | None
    ) -> Pairs:
        """Yield a tile's matching pairs, skipping any that shared a cell in an earlier round."""
        vectors = _to_scaled_matrix(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        right_rows = left if right is None else right
        block = tile["block"][0].as_py()
        previous_cells = self.cells(vectors, block["bits"])[:, : block["dealing"]]
        batch_size = _COMPONENTS_PER_BATCH // (vectors.shape[1] + block["dealing"]) + 1
        for i, j in self.candidates(unit_vectors[left], unit_vectors[right_rows]):
            if right is None:
                i, j = i[i < j], j[i < j]
            for start in range(0, len(i), batch_size):
                a = left[i[start:][:batch_size]]
                b = right_rows[j[start:][:batch_size]]
                is_new = (previous_cells[a] != previous_cells[b]).all(axis=1)
                a, b = a[is_new], b[is_new]
                cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                    norms[a] * norms[b]
                )
                yield a[cosines >= self.threshold], b[cosines >= self.threshold]

    def find_cliques(self, groups_df: DataFrame) -> DataFrame:
        """Return the rows within half the threshold angle of their group's centroid."""
        normalized_df = stage(
            groups_df.withColumn("unit", _l2_normalize("vector")).drop("vector"),
            "unit-vectors",
        )
        components_df = normalized_df.select(
            "clique", F.posexplode_outer("unit").alias("axis", "value")
        )
        sums_df = components_df.groupBy("clique", "axis").agg(
            F.sum("value").alias("value")
        )
        centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
        centroids_df = stage(
            sums_df.groupBy("clique").agg(centroid.alias("centre")), "centres"
        )
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _CLIQUE_MARGIN
        norm_product = F.sqrt(_dot("unit", "unit") * _dot("centre", "centre"))
        # A norm below 1 means the vectors cancelled out, so the direction may be rounding noise.
        is_near_centroid = _dot("unit", "centre") > min_cosine * F.greatest(
            norm_product, F.lit(1)
        )
        return normalized_df.join(centroids_df, "clique").where(is_near_centroid)


def _fingerprint_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """Deduplicate by `id` and set `content` to a hash of the label and vector for valid rows."""
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    payload = F.struct("label", vector.alias("vector"))
    df = embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("id"), payload.alias("given")
    )
    df = df.where(F.isnotnull("id")).groupBy("id").agg(F.max("given").alias("given"))
    is_finite = F.forall(
        "given.vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("given.label")
        & is_finite
        & F.exists("given.vector", lambda x: x != 0)
    )
    content_hash = F.when(is_valid, digest(F.to_json("given")))
    space_hash = digest(F.to_json(F.struct("given.label", F.size("given.vector"))))
    return df.select(
        "id", "given.vector", *named(content=content_hash, space=space_hash)
    )


def _assign_blocks(distinct_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Assign each `id` one `block` per hash round within its `space` (label and dimension)."""

    @F.arrow_udf("array<bigint>")
    def hash_to_cells(vectors: pa.Array, num_bits: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [vectors.value_lengths().to_numpy(), num_bits.to_numpy()]
        )
        result = np.empty(len(vectors), object)
        for key in np.unique(group_keys, axis=0):
            rows = np.flatnonzero((group_keys == key).all(axis=1))
            for row, cell_ids in zip(
                rows, search.cells(_to_scaled_matrix(vectors.take(rows)), int(key[1]))
            ):
                result[row] = cell_ids
        return pa.array(result, pa.list_(pa.int64()))

    spaces_df = distinct_df.groupBy("space").count()
    spaces_df = stage(
        spaces_df.select("space", search.cell_bits(F.col("count")).alias("bits")),
        "spaces",
    )
    hashed_df = distinct_df.join(spaces_df, "space").withColumn(
        "cells", hash_to_cells("vector", "bits")
    )
    hashed_df = hashed_df.select(
        "*", F.posexplode_outer("cells").alias("dealing", "cell")
    )
    return hashed_df.select(
        "id", F.struct("space", "bits", "dealing", "cell").alias("block")
    )


def find_near_vectors(
    embeddings_df: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Find near-duplicate vectors and return `n_links`, `component_id` and `kept` per `vec_id`.

    Two rows are linked if they have the same `label` and the cosine similarity of their
    `embedding`, in double precision, is greater than or equal to the threshold. Identical vectors
    are always linked, and pairs below the threshold never are. The lowest id in each connected
    component is its `component_id` and is marked as kept.

    A row has no links if its label is null or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate ids resolve
    to the maximum (label, vector), and rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    vectors_df = stage(_fingerprint_embeddings(embeddings_df), "vectors")
    content_groups = vectors_df.where(F.isnotnull("content")).groupBy(
        "content", "space"
    )
    distinct_df = content_groups.agg(
        *named(id=F.min("id"), copies=F.count("*"), vector=F.first("vector"))
    )
    distinct_df = stage(distinct_df, "distinct-vectors")
    load_per_vector = F.lit(1 / search.slab_vectors)
    entries_df = stage(
        _assign_blocks(distinct_df, search).withColumn("load", load_per_vector),
        "entries",
    )
    items_df = distinct_df.select("id", "copies", "vector")
    links_df = link_with_clique_pruning(
        entries_df, items_df, search.find_pairs, search.find_cliques
    )
    components_df = with_components(
        vectors_df.select("id", "content"), distinct_df, links_df
    )
    return components_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )
