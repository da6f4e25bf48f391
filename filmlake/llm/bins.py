"""Bin packing within a task: best-fit decreasing, a lower bound to check optimality, and repacking to close the gap.

An item is an index into a list of sizes, each between 1 and the capacity. A bin is a list of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

Bin = list[int]

# The lower bound tries step functions with up to this many steps. Finer ones differ little from the plain sum.
_MAX_STEPS = 20


def best_fit_decreasing(
    items: Iterable[int], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Put each item into the fullest bin it fits in, largest item first, breaking ties by index."""
    bins: list[Bin] = []
    bins_by_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free, so the best fit is the lowest set bit at or above the item size.
    space_mask = 0
    for item in sorted(items, key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_space[free_space - size].append(best_bin)
        space_mask |= 1 << (free_space - size)
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales sizes so that items that fit in a bin still do; the sum of the rescaled sizes is
    therefore also a bound. This takes the best sum over two families and their compositions (Fekete and Schepers,
    "New classes of fast lower bounds for bin packing problems", 2001): one rounds sizes down with a step function, the
    other ignores items below a threshold and counts a full bin for items that leave less free space than the threshold.
    """
    unique_sizes, counts = np.unique(np.asarray(sizes, np.int64), return_counts=True)
    thresholds = np.unique(
        np.concatenate([[0], unique_sizes, capacity + 1 - unique_sizes])
    )
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    medium_start = np.searchsorted(unique_sizes, thresholds)
    large_start = np.searchsorted(unique_sizes, capacity - thresholds, side="right")
    num_large = counts.sum() - _prefix_sums(counts)[large_start]

    def compute_bound(scaled_sizes: np.ndarray, bin_size: int) -> int:
        sums = _prefix_sums(scaled_sizes * counts)
        return int(
            (
                num_large
                + (sums[large_start] - sums[medium_start] + bin_size - 1) // bin_size
            ).max()
        )

    def apply_step_function(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod((steps + 1) * unique_sizes, capacity)
        return np.where(remainder == 0, steps * unique_sizes, quotient * capacity)

    step_bounds = (
        compute_bound(apply_step_function(steps), steps * capacity)
        for steps in range(1, _MAX_STEPS + 1)
    )
    return max(compute_bound(unique_sizes, capacity), *step_bounds)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def repack_bins(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Repack the items of ``bins`` without increasing the number of bins.

    Items are regrouped to fill bins exactly where possible, and best-fit decreasing is rerun on the rest. This is tried
    on the partially filled bins and on all bins. Ties in bin count go to the most unevenly loaded packing, because
    concentrating free space in a few bins lets a later repack eliminate one.
    """

    def total_size(items: Bin) -> int:
        return sum(sizes[item] for item in items)

    full_bins = [items for items in bins if total_size(items) == capacity]
    partial_bin_items = [
        item for items in bins if total_size(items) < capacity for item in items
    ]
    candidates = [
        bins,
        full_bins + best_fit_decreasing(partial_bin_items, sizes, capacity),
    ]
    for fixed_bins, movable_items in (
        (full_bins, partial_bin_items),
        ([], [item for items in bins for item in items]),
    ):
        filled_bins, remaining_items = _find_exact_fills(movable_items, sizes, capacity)
        candidates.append(
            fixed_bins
            + filled_bins
            + best_fit_decreasing(remaining_items, sizes, capacity)
        )
    return min(
        candidates,
        key=lambda packing: (
            len(packing),
            -sum(total_size(items) ** 2 for items in packing),
        ),
    )


def _find_exact_fills(
    items: Iterable[int], sizes: Sequence[int], capacity: int
) -> tuple[list[Bin], list[int]]:
    """Return exactly filled bins, each seeded with the largest available item, and the items left unpacked."""
    items_by_size: dict[int, list[int]] = defaultdict(list)
    size_counts = np.zeros(capacity + 1, np.int64)
    for item in sorted(items, reverse=True):
        items_by_size[sizes[item]].append(item)
        size_counts[sizes[item]] += 1

    filled_bins, remaining_items = [], []
    for size in sorted(items_by_size, reverse=True):
        while size_counts[size]:
            size_counts[size] -= 1
            if (subset := _take_subset_sum(size_counts, capacity - size, size)) is None:
                remaining_items += items_by_size[size]
                size_counts[size] = 0
            else:
                filled_bins.append(
                    [items_by_size[item_size].pop() for item_size in (size, *subset)]
                )
    return filled_bins, remaining_items


def _take_subset_sum(
    size_counts: np.ndarray, target: int, max_size: int
) -> list[int] | None:
    """Take sizes that sum to ``target`` from ``size_counts``. If none are found, restore the counts and return None.

    Greedily takes the largest sizes until one or two more can fill the bin exactly. The most balanced pair is
    preferred, which reserves small items for bins that nothing else can fill.
    """
    subset: list[int] = []
    while target:
        available = np.flatnonzero(size_counts[: min(target, max_size) + 1])
        if not len(available):
            np.add.at(size_counts, np.array(subset, np.int64), 1)
            return None
        smaller = available[2 * available <= target]
        smaller = smaller[size_counts[target - smaller] > (2 * smaller == target)]
        next_sizes = (
            [available[-1]]
            if size_counts[target] or not len(smaller)
            else [target - smaller[-1], smaller[-1]]
        )
        for size in map(int, next_sizes):
            size_counts[size] -= 1
            target -= size
            subset.append(size)
    return subset
