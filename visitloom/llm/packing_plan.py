"""Bin packing by linear grouping, following Fernandez de la Vega and Lueker (1981).

The plan is built from a histogram of piece lengths, so its size and cost depend on the sequence
capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Stop solving the linear program once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4


class Layout(NamedTuple):
    """A packing pattern: piece counts by length, number of sequences, and free space in each."""

    pieces: Counter[int]
    sequences: int
    room: int


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 64,
    small_fraction: float = 1 / 6,
) -> list[Layout]:
    """Return layouts that pack exactly the pieces in the length ``histogram``.

    Pieces longer than ``small_fraction * capacity`` are rounded up within ``groups`` groups of
    equal cardinality. A linear program selects configurations of the rounded sizes, which are then
    filled with actual pieces. The remaining pieces are packed using best-fit decreasing.
    """
    large = Counter(
        {n: count for n, count in histogram.items() if n > small_fraction * capacity}
    )
    remaining = Counter(histogram) - large
    # Exclude full-length pieces: they need no optimization and would only waste groups.
    remaining[capacity] += large.pop(capacity, 0)
    layouts = []
    if large:
        configurations = solve_configurations(
            round_up_in_groups(large, groups), capacity
        )
        layouts = _fill_configurations(configurations, large, capacity)
    return _best_fit_decreasing(layouts, remaining + large, capacity)


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> Counter[int]:
    """Split pieces, longest first, into equal groups and round lengths up to the group maximum."""
    lengths = sorted(histogram, reverse=True)
    cum_counts = np.cumsum([histogram[length] for length in lengths]).tolist()
    group_size = -(-cum_counts[-1] // groups)
    rounded = Counter()
    for start in range(0, cum_counts[-1], group_size):
        rounded[lengths[bisect_right(cum_counts, start)]] += min(
            group_size, cum_counts[-1] - start
        )
    return rounded


def solve_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return configurations and fractional usage counts that meet demand in the fewest sequences.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961).
    """
    sizes = np.array(sorted(demand, reverse=True))
    demand_vector = np.array([demand[size] for size in sizes], float)
    # Groups of equal cardinality make the LP degenerate. Perturb the demand to prevent cycling.
    demand_vector *= 1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    basis = np.diag(capacity // sizes)
    while True:
        inverse = np.linalg.inv(basis)
        usage, dual_prices = inverse @ demand_vector, inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            return [
                (np.repeat(sizes, counts).tolist(), n)
                for counts, n in zip(basis.T, usage)
            ]
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-9)
        basis[:, candidates[np.argmin(usage[candidates] / direction[candidates])]] = (
            entering
        )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the item count for each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        for low in range(size, capacity + 1, size):
            high = min(low + size, capacity + 1)
            candidate_value = best_value[low - size : high - size] + price
            last_item[low:high][candidate_value > best_value[low:high]] = index
            np.maximum(best_value[low:high], candidate_value, out=best_value[low:high])
    counts = np.zeros(len(sizes), np.int64)
    while (index := last_item[capacity]) >= 0:
        counts[index] += 1
        capacity -= sizes[index]
    return counts


def _fill_configurations(
    configurations: list[tuple[list[int], float]],
    unassigned: Counter[int],
    capacity: int,
) -> list[Layout]:
    """Fill each configuration's slots from ``unassigned``, decrementing its counts in place.

    Each slot gets the longest piece that leaves enough space for the remaining slots. Unused space
    carries over to the next slot, including one extra slot at the end. This recovers most of the
    capacity lost by rounding up.
    """
    lengths, layouts = sorted(unassigned), []
    for slots, usage in sorted(configurations, reverse=True):
        remaining = int(usage)
        while remaining > 0:
            pieces, free_space = Counter(), capacity - sum(slots)
            for slot in [*slots, 0]:
                free_space += slot
                for index in reversed(range(bisect_right(lengths, free_space))):
                    if pieces[length := lengths[index]] < unassigned[length]:
                        pieces[length] += 1
                        free_space -= length
                        break
            if not pieces:
                break
            num_sequences = min(
                remaining, *(unassigned[length] // n for length, n in pieces.items())
            )
            layouts.append(Layout(pieces, num_sequences, free_space))
            remaining -= num_sequences
            for length, per_sequence in pieces.items():
                unassigned[length] -= per_sequence * num_sequences
                if not unassigned[length]:
                    lengths.remove(length)
    return layouts


def _best_fit_decreasing(
    layouts: list[Layout], unassigned: Counter[int], capacity: int
) -> list[Layout]:
    """Pack pieces using best-fit decreasing, updating sequences with the same layout in bulk."""

    def get_free_space(layout: Layout) -> int:
        return layout.room

    layouts = sorted(layouts, key=get_free_space)
    for length, count in sorted(unassigned.items(), reverse=True):
        while count:
            best_index = bisect_left(layouts, length, key=get_free_space)
            fits = best_index < len(layouts)
            target = (
                layouts.pop(best_index) if fits else Layout(Counter(), count, capacity)
            )
            per_sequence = min(target.room // length, count)
            num_filled = min(target.sequences, count // per_sequence)
            count -= per_sequence * num_filled
            pieces = target.pieces + Counter({length: per_sequence})
            insort(
                layouts,
                Layout(pieces, num_filled, target.room - per_sequence * length),
                key=get_free_space,
            )
            if fits and num_filled < target.sequences:
                insort(
                    layouts,
                    target._replace(sequences=target.sequences - num_filled),
                    key=get_free_space,
                )
    return layouts
