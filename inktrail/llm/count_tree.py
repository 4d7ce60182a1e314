"""R-tree over count vectors for set similarity joins within a tile (after Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts.
Two sets share at most the smaller count in each bucket, so the sum of the element-wise minima
bounds their overlap. The same sum over two boxes' upper corners bounds it for all points inside.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 128
FANOUT = 4

_COLUMN_BATCH_SIZE = 2**13


class Box(NamedTuple):
    """An R-tree node: its subtree's `rows`, their per-bucket maxima and their set size range."""

    rows: np.ndarray
    corner: np.ndarray
    least_size: int
    greatest_size: int
    children: list["Box"]


def count_vectors(token_sets: Sequence[np.ndarray], num_buckets: int) -> np.ndarray:
    """Return one count vector per set of hashed tokens, using the smallest dtype that fits."""
    points = np.array(
        [
            np.bincount(tokens % num_buckets, minlength=num_buckets)
            for tokens in token_sets
        ]
    )
    return points.astype(np.min_scalar_type(points.max()))


def bulk_load(points: np.ndarray, rows: np.ndarray) -> Box:
    """Build an R-tree top-down, splitting each node along its widest dimension."""
    node_points = points[rows]
    sizes = node_points.sum(axis=1)
    corner = node_points.max(axis=0)
    children = []
    if len(rows) > LEAF_POINTS:
        order = np.lexsort(
            (sizes, node_points[:, np.argmax(corner - node_points.min(axis=0))])
        )
        num_children = min(FANOUT, (len(rows) + LEAF_POINTS - 1) // LEAF_POINTS)
        children = [
            bulk_load(points, child_rows)
            for child_rows in np.array_split(rows[order], num_children)
        ]
    return Box(rows, corner, int(sizes.min()), int(sizes.max()), children)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether overlap / union is at least `threshold`, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def iter_candidate_pairs(
    points: np.ndarray, a: Box, b: Box, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs from `a` and `b` not pruned by the overlap bound, one batch per leaf pair.

    In a self-join (`a` is `b`), each pair of distinct rows is yielded at most once.
    """
    max_overlap = min(
        int(np.minimum(a.corner, b.corner).sum()), a.greatest_size, b.greatest_size
    )
    if not meets_jaccard_threshold(
        max_overlap,
        max(a.least_size, max_overlap) + max(b.least_size, max_overlap),
        threshold,
    ):
        return
    if a.children or b.children:
        child_pairs = product(a.children or [a], b.children or [b])
        for left, right in (
            combinations_with_replacement(a.children, 2) if a is b else child_pairs
        ):
            yield from iter_candidate_pairs(points, left, right, threshold)
        return
    left = points[a.rows][:, None]
    right = points[b.rows][None]
    size_sum = left.sum(axis=2, dtype=np.int64) + right.sum(axis=2, dtype=np.int64)
    is_candidate = meets_jaccard_threshold(
        np.minimum(left, right).sum(axis=2, dtype=np.int64), size_sum, threshold
    )
    i, j = np.nonzero(np.triu(is_candidate, 1) if a is b else is_candidate)
    if len(i):
        yield a.rows[i], b.rows[j]


def intersection_sizes(
    token_sets: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the exact overlap of row pairs from two leaves by multiplying incidence matrices."""
    left, left_inverse = np.unique(a, return_inverse=True)
    right, right_inverse = np.unique(b, return_inverse=True)
    candidate_sets = [token_sets[row] for row in (*left, *right)]
    rows = np.repeat(
        np.arange(len(candidate_sets)), [len(tokens) for tokens in candidate_sets]
    )
    tokens, columns = np.unique(np.concatenate(candidate_sets), return_inverse=True)
    side_has_token = np.zeros((2, len(tokens)), bool)
    side_has_token[(rows >= len(left)).astype(np.intp), columns] = True
    is_common = side_has_token.all(axis=0)
    common_mask = is_common[columns]
    rows = rows[common_mask]
    columns = (np.cumsum(is_common) - 1)[columns[common_mask]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(is_common.sum())
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(candidate_sets), min(num_columns - start, _COLUMN_BATCH_SIZE)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps[left_inverse, right_inverse]
