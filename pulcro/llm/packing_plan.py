"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Each bin is one training sequence. Identical bins are stored as one ``BinGroup`` with a count, so time
and memory scale with the capacity rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Simplex stops at this optimality gap or pricing iteration limit. Every basis is a feasible packing.
_GAP, _MAX_PRICINGS = 5e-4, 2000
_EPSILON = 1e-7


@dataclass(frozen=True)
class BinGroup:
    """A group of ``count`` identical bins.

    ``content`` lists (length, chunks per bin) pairs, and ``room`` is each bin's remaining capacity.
    """

    content: tuple[tuple[int, int], ...]
    count: int
    room: int

    def plus(self, length: int, n_per_bin: int, n_bins: int) -> BinGroup:
        """Return a group of ``n_bins`` of these bins, each with ``n_per_bin`` more chunks of ``length``."""
        return BinGroup(
            (*self.content, (length, n_per_bin)), n_bins, self.room - length * n_per_bin
        )


def plan_bins(
    histogram: dict[int, int], capacity: int, n_groups: int, small_share: float
) -> list[BinGroup]:
    """Return bin groups that hold exactly the chunks in ``histogram``, a mapping of length to count."""
    large_counts = {
        length: n
        for length, n in histogram.items()
        if small_share * capacity < length < capacity
    }
    bin_groups, unassigned = [], sorted(large_counts.items())
    if rounded_counts := apply_linear_grouping(large_counts, n_groups):
        sizes, demand = np.array(list(rounded_counts.items())).T
        patterns = solve_cutting_stock(sizes, demand, capacity)
        for slot_sizes, n_bins in sorted(
            (sorted(sizes[indexes].tolist()), n_bins) for indexes, n_bins in patterns
        ):
            bin_groups += _fill_slots(
                BinGroup((), n_bins, capacity), slot_sizes, unassigned
            )
    remaining_counts = {
        length: n for length, n in histogram.items() if length not in large_counts
    } | dict(unassigned)
    return pack_best_fit_decreasing(
        [group for group in bin_groups if group.content], remaining_counts, capacity
    )


def _fill_slots(
    shelf: BinGroup, slot_sizes: list[int], unassigned: list[tuple[int, int]]
) -> Iterator[BinGroup]:
    """Fill each slot with the longest chunk that fits, removing it from ``unassigned``.

    Slack left by rounding carries over to the next slot.
    """
    n_bins = shelf.count
    while (
        slot_sizes
        and n_bins
        and (index := bisect_left(unassigned, (shelf.room - sum(slot_sizes[1:]) + 1,)))
    ):
        length, n_available = unassigned[index - 1]
        n_assigned = min(n_available, n_bins)
        unassigned[index - 1 : index] = (
            [(length, n_available - n_assigned)] if n_assigned < n_available else []
        )
        n_bins -= n_assigned
        yield from _fill_slots(
            shelf.plus(length, 1, n_assigned), slot_sizes[1:], unassigned
        )
    if n_bins:
        yield BinGroup(shelf.content, n_bins, shelf.room)


def apply_linear_grouping(histogram: dict[int, int], n_groups: int) -> dict[int, int]:
    """Split the histogram into equal-sized groups and round each length up to its group's maximum.

    No rounding is applied if there are at most ``n_groups`` distinct lengths.
    """
    if len(histogram) <= n_groups:
        return dict(sorted(histogram.items(), reverse=True))
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = list(accumulate(map(histogram.get, lengths)))
    group_size = -(-cumulative_counts[-1] // n_groups)
    rounded_counts = Counter()
    for start in range(0, cumulative_counts[-1], group_size):
        rounded_counts[lengths[bisect_right(cumulative_counts, start)]] += min(
            group_size, cumulative_counts[-1] - start
        )
    return rounded_counts


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern, as indexes into ``sizes``, with the number of bins that use it.

    Solves the cutting-stock LP using the simplex method with knapsack-based column generation
    (Gilmore and Gomory, 1961). Bin counts are rounded down, leaving a few chunks per size unassigned.
    """
    basis = [[index] * (capacity // size) for index, size in enumerate(sizes.tolist())]
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to avoid stalling on degenerate pivots.
    solution = basis_inverse @ (
        demand + np.random.default_rng(0).random(len(sizes)) / 1000
    )
    lower_bound = float(sizes @ demand.astype(float)) / capacity
    for _ in range(_MAX_PRICINGS):
        dual_prices = np.append(basis_inverse.sum(axis=0), 0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices[:-1], capacity)
        best_value = dual_prices[candidates].sum(axis=1).max()
        lower_bound = max(lower_bound, solution.sum() / best_value)
        if solution.sum() <= lower_bound * (1 + _GAP) + 0.5:
            break
        for _ in sizes:
            gains = dual_prices[candidates].sum(axis=1) - 1
            if gains.max() <= (best_value - 1) / 2:
                break
            entering = [
                index for index in candidates[gains.argmax()].tolist() if index >= 0
            ]
            direction = basis_inverse[:, entering].sum(axis=1)
            leaving = np.where(
                direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
            ).argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution -= step * direction
            dual_prices[:-1] -= gains.max() * pivot_row
            basis_inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering,
            )

    remaining_demand = demand.tolist()
    for pattern, fractional_bins in zip(basis, solution):
        size_counts = Counter(pattern)
        n_bins = min(
            int(fractional_bins + 0.01),
            *(remaining_demand[index] // n for index, n in size_counts.items()),
        )
        if n_bins > 0:
            for index, n in size_counts.items():
                remaining_demand[index] -= n_bins * n
            yield pattern, n_bins


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, as rows of indexes padded with -1."""
    min_size = int(sizes.min())
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value.take(remaining, mode="clip") + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    slots = [np.arange(len(sizes))]
    capacities = capacity - sizes
    while (selected := best_item[capacities]).max() >= 0:
        slots.append(selected)
        capacities = np.where(selected >= 0, capacities - sizes[selected], 0)
    return np.stack(slots, axis=1)


def pack_best_fit_decreasing(
    bin_groups: list[BinGroup], histogram: dict[int, int], capacity: int
) -> list[BinGroup]:
    """Assign each chunk, longest first, to the tightest bin that fits it, opening a new bin if none does."""
    bin_groups = sorted(bin_groups, key=_remaining_capacity)
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned:
            index = bisect_left(bin_groups, length, key=_remaining_capacity)
            group = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else BinGroup((), n_unassigned, capacity)
            )
            n_per_bin = min(group.room // length, n_unassigned)
            n_bins = min(group.count, n_unassigned // n_per_bin)
            insort(
                bin_groups,
                group.plus(length, n_per_bin, n_bins),
                key=_remaining_capacity,
            )
            if group.content and n_bins < group.count:
                insort(
                    bin_groups,
                    BinGroup(group.content, group.count - n_bins, group.room),
                    key=_remaining_capacity,
                )
            n_unassigned -= n_bins * n_per_bin
    return bin_groups


def _remaining_capacity(shelf: BinGroup) -> int:
    return shelf.room
