"""Bin packing within a partition: best-fit decreasing, and a lower bound for evaluating it."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Rounding functions with more steps give nearly the same bound as the unrounded total size.
ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (its bin's first item) and offset. Ties keep input order."""
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, item
        if (best_fit_idx := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function rescales items so that any set that fits in one bin still fits, so the
    rescaled total also bounds the bin count. This uses the rounding and threshold functions of
    Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001), as well
    as each threshold function followed by each rounding function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    size_mappings = [sizes]
    for steps in range(1, ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )

    # Items below the threshold count as zero; those above capacity - threshold count as a full bin.
    thresholds = np.arange(capacity // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for rescaled in size_mappings:
        prefix_sums = np.append(0, np.cumsum(counts * rescaled))
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int((n_large_items - (-medium_totals // rescaled[capacity])).max()),
        )
    return best_bound
