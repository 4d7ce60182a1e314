import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inktrail.llm.embeddings import CollisionSearch, find_near_vectors
from inktrail.llm.queries import similar_embeddings
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(ids, vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency, 1)))]
    )
    return sorted(
        (node, degree, root, node == root)
        for node, (root, degree) in components.items()
    )


def test_candidates_meet_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(9)
    search = CollisionSearch(recall=0.98)
    queries = unit(rng.standard_normal((2000, 256)))
    noise = rng.standard_normal((2000, 256))
    orthogonal = unit(noise - (noise * queries).sum(axis=1, keepdims=True) * queries)
    points = 0.93 * queries + math.sqrt(1 - 0.93**2) * orthogonal
    i, j = map(np.concatenate, zip(*search.candidates(queries, points)))
    shares_cell = (search.cells(queries, 8) == search.cells(points, 8)).any(axis=1)
    assert shares_cell[i[i == j]].sum() >= 0.97 * 2000
    assert (i != j).sum() < 100


@pytest.mark.parametrize("slab_vectors, has_cells", [(200, False), (12, True)])
def test_tile_and_cell_search_match_brute_force(spark, slab_vectors, has_cells):
    rng = np.random.default_rng(10)
    search = CollisionSearch(slab_vectors=slab_vectors)
    centroids = rng.standard_normal((200, 16))[rng.integers(-25, 200, 600).clip(0)]
    vectors = centroids + rng.standard_normal((600, 16)) * rng.choice(
        [0, 0.1, 0.25], (600, 1)
    )
    ids = rng.permutation(600).tolist()
    labels = (np.arange(600) % 10 == 0).astype(int)
    assert (
        spark.range(1).select(search.cell_bits(F.lit(420))).first()[0] > 0
    ) == has_cells
    df = make_df(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist()))
    assert collect_sorted(find_near_vectors(df, search)) == brute_force_clusters(
        ids, vectors, labels
    )


def test_near_duplicate_cluster_is_counted_without_all_pairs_search(spark):
    """The data includes exact duplicates, and outliers that match only part of the cluster."""
    pairs_searched = spark.sparkContext.accumulator(0)

    class CountingSearch(CollisionSearch):
        def candidates(self, queries, points):
            pairs_searched.add(len(queries) * len(points))
            return CollisionSearch.candidates(self, queries, points)

    rng = np.random.default_rng(11)
    noise_std = np.repeat([0, 0.05, 0.35, 10], [30, 1400, 40, 30])[:, None]
    vectors = rng.standard_normal(32) + noise_std * rng.standard_normal((1500, 32))
    ids = rng.permutation(1500).tolist()
    scales = rng.choice([1e-200, 1, 1e200], (1500, 1))
    df = make_df(
        spark, EMBEDDINGS_SCHEMA, zip(ids, (vectors * scales).tolist(), [1] * 1500)
    )
    result = find_near_vectors(df, CountingSearch(slab_vectors=200))
    assert collect_sorted(result) == brute_force_clusters(ids, vectors, np.ones(1500))
    assert 0 < pairs_searched.value < 1500 * 100


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (30, [-1.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(31, [1e300, 2e300], 1), (32, [1e-300, 2e-300], 1)]
    result = find_near_vectors(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22)]
    assert collect_sorted(result) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 1), (3, [4.0, -3.000001], 1)]
    result = find_near_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), CollisionSearch(threshold=0.8)
    )
    assert collect_sorted(result, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()


def test_sample_embeddings_match_brute_force(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    vectors = np.stack(embeddings.embedding).astype(float)
    expected = brute_force_clusters(
        embeddings.vec_id.tolist(), vectors, embeddings.label.to_numpy()
    )
    assert collect_sorted(similar_embeddings(spark, data_dir)) == expected
