import random
from fractions import Fraction
from functools import partial
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from inktrail.llm import count_tree
from inktrail.llm.jaccard import drop_near_duplicates, jaccard_join
from inktrail.llm.links import link_until_connected
from inktrail.llm.queries import read_corpus_table, similar_documents
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(texts, width, percent):
    def shingles(text):
        words = words_of(lower_ascii(text))
        starts = range(max(1, len(words) - width + 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    sets = {doc_id: shingles(text) for doc_id, text in texts}
    edges = [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    components = connected_components(sets, edges)
    return sorted((doc_id, len(sets[doc_id]), *components[doc_id]) for doc_id in sets)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def test_tree_candidates_match_brute_force_jaccard_upper_bound(monkeypatch):
    monkeypatch.setattr(count_tree, "LEAF_POINTS", 4)
    rng = np.random.default_rng(7)
    threshold = Fraction(3, 5)
    sets = [rng.choice(60, rng.integers(1, 40), replace=False) for _ in range(150)]
    points = count_tree.count_vectors(sets, 16)
    tree = count_tree.bulk_load(points, np.arange(150))
    candidates = []
    for a, b in count_tree.iter_candidate_pairs(points, tree, tree, threshold):
        expected_sizes = [len(np.intersect1d(sets[i], sets[j])) for i, j in zip(a, b)]
        assert count_tree.intersection_sizes(sets, a, b).tolist() == expected_sizes
        candidates += zip(np.minimum(a, b), np.maximum(a, b))
    assert sorted(candidates) == [
        (a, b)
        for a, b in combinations(range(150), 2)
        if 5 * np.minimum(points[a], points[b]).sum()
        >= 3 * np.maximum(points[a], points[b]).sum()
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_clusters_and_link_counts_match_brute_force(spark, width, percent):
    """Cover large groups of exact and near duplicates, a chain, ties and a shared passage."""
    rng = random.Random(8)
    hot_text = generate_prose(rng, 150)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [hot_text] * 40 + [
        apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(1, 30))}" for _ in range(60)
    ]
    numbers = [str(n) for n in range(200)]
    texts += [" ".join(numbers[start : start + 50]) for start in range(0, 60, 2)]
    texts += [" ".join(numbers[150 : 150 + length]) for length in range(1, 16)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = with_conflicting_columns(make_documents(spark, rows))
    run_join = partial(jaccard_join, docs, width, percent / 100, slab_sets=25)
    expected = brute_force_clusters(rows, width, percent)
    assert collect_sorted(run_join(count_links=True)) == expected
    assert collect_sorted(run_join()) == [row[:3] for row in expected]


def test_connects_near_duplicate_group_without_comparing_all_pairs(spark):
    def all_pairs(tile, left, right):
        pairs = list(combinations(left, 2) if right is None else product(left, right))
        return [np.array(pairs).T] if pairs else []

    items = spark.range(1000, numPartitions=2).selectExpr("id", "1L AS copies")
    entries = items.selectExpr("0 AS block", "id", "1 / 160 AS load")
    links = link_until_connected(entries, items, all_pairs).toPandas()
    assert links.id.nunique() == 1000 and links.n_links.sum() < 1000 * 50


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "z z"),
        (1, "a"),
        (2, "Z z"),
        (3, "own"),
        (3, "own"),
        (None, "own"),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, [*rows, (4, "")]))
    )
    assert collect_sorted(deduplicated, "doc_id", "id") == [
        (n, "id") for n in (None, 1, 1, 3, 3, 4, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    expected = brute_force_clusters(zip(docs.doc_id, docs.text), 3, 90)
    assert collect_sorted(similar_documents(spark, data_dir)) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted(jaccard_join(read_corpus_table(spark, data_dir), 3, 0.9, True))
        == expected
    )
