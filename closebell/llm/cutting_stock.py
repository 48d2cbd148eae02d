"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go in one bin. A linear program chooses how often to use each pattern,
and a knapsack subproblem over its dual prices finds the next improving pattern. Runtime depends only on the capacity,
not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Column generation stops once the bin count is provably within this fraction of the optimum.
OPTIMALITY_GAP = 5e-4
# Iteration limit to guard against cycling. The solution is feasible after every pivot, so stopping early is safe.
PIVOTS_PER_SIZE = 100

_EPSILON = 1e-9

type Pattern = tuple[int, ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins per pattern (sizes in descending order), packing every item exactly once.

    The fractional solution is rounded down, then up where enough items remain, and the residual problem is solved
    again. The last few items, which complete no pattern, are packed with first-fit.
    """
    sizes = np.array(sorted(histogram, reverse=True), np.int64)
    remaining = np.array([histogram[size] for size in sizes], np.int64)
    plan: Counter[Pattern] = Counter()
    while remaining.any():
        sizes, remaining = sizes[remaining > 0], remaining[remaining > 0]
        patterns, usage = solve_relaxation(sizes, remaining, capacity)
        rounded_down = np.floor(usage + _EPSILON).astype(np.int64)
        rounded_up = [
            (index, 1)
            for index in np.argsort(rounded_down - usage, kind="stable")
            if usage[index] > rounded_down[index]
        ]
        bins_before = plan.total()
        for index, target_bins in [*enumerate(rounded_down), *rounded_up]:
            counts = patterns[:, index]
            num_bins = int(
                min(target_bins, (remaining[counts > 0] // counts[counts > 0]).min())
            )
            if num_bins > 0:
                plan[tuple(np.repeat(sizes, counts).tolist())] += num_bins
                remaining -= num_bins * counts
        if plan.total() == bins_before:
            return plan + _first_fit(np.repeat(sizes, remaining).tolist(), capacity)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets ``demand`` with the fewest bins.

    Uses the revised simplex method, starting from one pattern per size. Returns the patterns as columns of item
    counts, and the fractional usage of each.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / patterns.diagonal())
    # Perturb the demand slightly so the simplex method doesn't stall on degenerate pivots.
    usage = basis_inverse @ (demand + np.linspace(1e-6, 2e-6, len(sizes)))
    candidates = np.empty((0, len(sizes)))
    lower_bound = sizes @ demand / capacity
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (candidates @ dual_prices).max(initial=0) <= 1 + OPTIMALITY_GAP:
            candidates = find_best_patterns(sizes, dual_prices, capacity).astype(float)
            lower_bound = max(
                lower_bound, usage.sum() / (candidates @ dual_prices).max()
            )
        if usage.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        entering = candidates[np.argmax(candidates @ dual_prices)]
        direction = basis_inverse @ entering
        ratios = np.divide(
            usage,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _EPSILON,
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        basis_inverse[leaving], usage[leaving], patterns[:, leaving] = (
            pivot_row,
            ratios[leaving],
            entering,
        )
    return patterns, np.maximum(basis_inverse @ demand, 0)


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts of the highest-value pattern containing each size, using one unbounded knapsack table."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(dual_prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for sub_capacity in range(1, capacity + 1):
        candidate_values = best_value[:sub_capacity] + price_by_size[sub_capacity:0:-1]
        remainder = candidate_values.argmax()
        best_value[sub_capacity], last_size[sub_capacity] = (
            candidate_values[remainder],
            sub_capacity - remainder,
        )

    rows = np.arange(len(sizes))
    remaining_capacity = capacity - sizes
    counts = np.zeros((len(sizes), capacity + 1), np.int64)
    counts[rows, sizes] = 1
    while remaining_capacity.any():
        selected_sizes = last_size[remaining_capacity]
        # A size with a zero price represents unused capacity.
        counts[rows, selected_sizes] += price_by_size[selected_sizes] > 0
        remaining_capacity = remaining_capacity - selected_sizes
    return counts[:, sizes]


def _first_fit(items: list[int], capacity: int) -> Counter[Pattern]:
    bins: list[list[int]] = [[] for _ in items]
    remaining_capacity = np.full(len(items), capacity)
    for size in items:
        index = np.argmax(remaining_capacity >= size)
        bins[index].append(size)
        remaining_capacity[index] -= size
    return Counter(tuple(bin_items) for bin_items in bins if bin_items)
