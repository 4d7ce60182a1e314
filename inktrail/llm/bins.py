"""Bin packing within one task: best-fit decreasing, and a lower bound that can prove optimality."""

from bisect import bisect_left, insort

import numpy as np

# Evaluate the step functions u(1) to u(20) of Fekete and Schepers (2001).
_NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Ties keep input order."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if remaining := free_space - length:
            if remaining not in bins_by_free_space:
                insort(free_spaces, remaining)
            bins_by_free_space.setdefault(remaining, []).append(bin_id)
    return bins, offsets


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count for `counts[x]` items of length x, from 0 to capacity.

    A dual feasible function maps lengths to weights such that items that fit in a bin still do,
    so the total weight bounds the bin count. Each step function is composed with every threshold
    e, which drops items below e and assigns a full bin to those above capacity - e.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    weight_tables = [lengths]
    for k in range(1, _NUM_STEP_FUNCTIONS + 1):
        steps, remainder = np.divmod((k + 1) * lengths, capacity)
        weight_tables.append(np.where(remainder == 0, k, k + 1) * steps)
    cumulative_counts = np.cumsum(counts)
    dedicated_bins = cumulative_counts[-1] - cumulative_counts[capacity - thresholds]
    lower_bound = 0
    for weights in weight_tables:
        prefix_sums = np.concatenate([[0], np.cumsum(weights * counts)])
        shared_weight = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bin_weight = weights[capacity]
        lower_bound = max(
            lower_bound,
            int(
                (dedicated_bins + (shared_weight + bin_weight - 1) // bin_weight).max()
            ),
        )
    return lower_bound
