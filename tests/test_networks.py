"""Compare graph operators with brute-force results, using hubs large enough to be hot keys."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from inktrail.operators.graphs import connected_components, trace_to_roots
from inktrail.operators.pairs import pairs_within_groups, pairs_sharing_groups
from inktrail.reports.networks import rank_handoffs
from tests.builders import NOW, make_df, make_recipients, collect_sorted


def test_trace_to_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(1, 20)]
    cycle_edges = [(30, 31), (31, 32), (32, 30), (33, 30), (40, 41), (41, 40)]
    roots_df = trace_to_roots(
        make_df(spark, "node int, parent int", chain_edges + cycle_edges)
    )
    expected = [(n, 0, n) for n, _ in chain_edges] + [
        (n, None, None) for n, _ in cycle_edges
    ]
    assert collect_sorted(roots_df) == expected


def test_components_are_labelled_by_min_vertex_id(spark):
    path_nodes = random.Random(3).sample(range(20), 20)
    star_edges = [(90, leaf) for leaf in range(50, 70)]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*pairwise(path_nodes), *star_edges, *star_edges, (99, 99)],
    )
    expected = [(n, 0) for n in range(1, 20)] + [(n, 50) for n in [*range(51, 70), 90]]
    assert collect_sorted(connected_components(edges_df), "node", "root") == expected


def test_pairs_sharing_groups_matches_brute_force(spark, small_groups):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(50)) for _ in range(200)]
    rows += [(100, member) for member in range(80)] + [
        (101, member) for member in range(40, 60)
    ]
    rows += [(group, 0) for group in range(40)]
    groups = defaultdict(set)
    for group, member in rows:
        groups[member].add(group)
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= 2
    ]
    assert (
        collect_sorted(
            pairs_sharing_groups(make_df(spark, "group int, member int", rows))
        )
        == expected
    )


def test_large_group_pairs_are_distributed_across_partitions(spark):
    pairs_df = pairs_within_groups(
        spark.range(2000).selectExpr("1 AS group", "struct(id AS member) AS profile")
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1_999_000
        and len(partition_sizes) >= 4
        and max(partition_sizes) < 0.45 * sum(partition_sizes)
    )


def test_handoff_scores_match_closed_form_pagerank(spark, small_groups):
    """Cover a hub, a cycle, and two large overlapping routing steps with a duplicate address."""
    rng = random.Random(5)
    sequences = [[rng.choices(range(30), k=2) for _ in range(3)] for _ in range(15)]
    sequences += [[[0], [node]] for node in range(1, 40)]
    sequences += [
        [[50], [51], [50]],
        [[52]],
        [[53], [53]],
        [[*range(20), 15], range(15, 45)],
    ]
    nodes = sorted({node for steps in sequences for step in steps for node in step})
    weights = np.zeros((len(nodes), len(nodes)))
    for src_nodes, dst_nodes in (
        pair for steps in sequences for pair in pairwise(steps)
    ):
        for src, dst in product(src_nodes, dst_nodes):
            weights[nodes.index(src), nodes.index(dst)] += src != dst
    out_degree = weights.sum(axis=1, keepdims=True)
    uniform_prob = 1 / len(nodes)
    transition_matrix = np.where(
        out_degree > 0, weights / np.maximum(out_degree, 1), uniform_prob
    )
    expected_scores = (
        np.linalg.inv(np.eye(len(nodes)) - 0.85 * transition_matrix.T).sum(axis=1)
        * 0.15
        * uniform_prob
    )

    rows = [
        {
            "envelope_id": f"e{n}",
            "routing_order": 3 * order,
            "email": f" P{node:02}",
            "sent_at": NOW,
        }
        for n, steps in enumerate(sequences)
        for order, step in enumerate(steps)
        for node in step
    ]
    excluded_rows = [
        {"email": " ", "routing_order": 1, "sent_at": NOW},
        {"email": "unordered", "sent_at": NOW},
        {"email": "unsent", "routing_order": 1},
    ]
    ranked_df = rank_handoffs(make_recipients(spark, rows + excluded_rows))
    addresses, handoffs_in, handoffs_out, actual_scores = zip(
        *collect_sorted(ranked_df)
    )
    assert addresses == tuple(f"p{node:02}" for node in nodes)
    assert handoffs_in == tuple(weights.sum(axis=0))
    assert handoffs_out == tuple(weights.sum(axis=1))
    assert actual_scores == pytest.approx(expected_scores, rel=1e-7)
