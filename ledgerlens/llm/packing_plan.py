"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Sequences with the same piece lengths are handled as one pattern, so planning time and plan size depend on
the capacity and the number of groups, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICING_ROUNDS = 2000


class PackingPattern(NamedTuple):
    """The piece `lengths` that make up a sequence, and the number of `sequences` packed that way."""

    sequences: int
    lengths: tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, num_groups: int, large_fraction: float
) -> list[PackingPattern]:
    """Plan the packing of `histogram[length]` pieces of each length.

    Pieces longer than `large_fraction` of the capacity are treated as large and packed first.
    """
    large_histogram = {
        length: n
        for length, n in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    groups = _split_into_equal_groups(large_histogram, num_groups)
    rounded_sizes = np.array([group[0][0] for group in groups], np.int64)
    demand = np.array([sum(n for _, n in group) for group in groups], np.int64)
    patterns = [
        pattern
        for slots, num_sequences in _solve_cutting_stock(
            rounded_sizes, demand, capacity
        )
        for pattern in _fill_configuration_slots(groups, slots, num_sequences)
    ]
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_histogram}
    )
    for group in groups:
        remaining.update(dict(group))
    return _pack_best_fit_decreasing(patterns, remaining, capacity)


def _split_into_equal_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[deque]:
    """Split the pieces, longest first, into equal-sized groups, each a queue of (length, count)."""
    queue = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // num_groups)
    groups = []
    while queue:
        groups.append(deque(_take_pieces(queue, group_size)))
    return groups


def _take_pieces(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    while limit and queue:
        length, count = queue.popleft()
        taken = min(count, limit)
        if taken < count:
            queue.appendleft((length, count - taken))
        limit -= taken
        yield length, taken


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the cutting-stock LP and yield each configuration's group indices and rounded-down sequence count.

    Uses column generation (Gilmore and Gomory, 1961). Every basis is a valid packing, and pieces left over
    by rounding are packed later by best fit.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1.0 / np.diag(basis))
    # Perturb the demands: equal demands tie in the ratio test, which can make the simplex method cycle.
    solution = basis_inverse @ (
        demand / demand.max() + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        gains = candidates @ basis_inverse.sum(axis=0) - 1
        if gains.max() <= _TOLERANCE:
            break
        gain_threshold = max(gains.max() / 2, _TOLERANCE)
        while gains.max() > gain_threshold:
            entering = candidates[gains.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - direction * ratios[leaving], 0)
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
            gains = candidates @ basis_inverse.sum(axis=0) - 1
    remaining = demand.copy()
    for counts, fractional_sequences in zip(basis, basis_inverse @ demand, strict=True):
        num_sequences = min(
            int(fractional_sequences + 1e-3),
            int((remaining[counts > 0] // counts[counts > 0]).min()),
        )
        if num_sequences > 0:
            remaining -= num_sequences * counts
            yield np.repeat(np.arange(len(sizes)), counts), num_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using a single unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remainder = capacities[:, None] - sizes
        values = np.where(remainder >= 0, best_value[remainder] + prices, 0)
        best_value[capacities] = values.max(axis=1, initial=0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    counts = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_added[free_space] >= 0)):
        added = last_added[free_space[active_rows]]
        counts[active_rows, added] += 1
        free_space[active_rows] -= sizes[added]
    return counts


def _fill_configuration_slots(
    groups: list[deque], slots: np.ndarray, num_sequences: int
) -> list[PackingPattern]:
    """Fill a configuration's slots with actual piece lengths, consuming them from their groups."""
    patterns = [PackingPattern(num_sequences, ())]
    for group_index in slots:
        patterns = [
            PackingPattern(n, (*pattern.lengths, length))
            for pattern in patterns
            for length, n in _take_pieces(groups[group_index], pattern.sequences)
        ]
    return patterns


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, where it leaves the least free space, opening sequences as needed."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    sorted_patterns = sorted(
        [*patterns, PackingPattern(sum(histogram.values()), ())], key=free_space
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            pattern = sorted_patterns.pop(
                bisect_left(sorted_patterns, length, key=free_space)
            )
            per_sequence = min(free_space(pattern) // length, remaining)
            num_filled = min(pattern.sequences, remaining // per_sequence)
            insort(
                sorted_patterns,
                PackingPattern(num_filled, pattern.lengths + (length,) * per_sequence),
                key=free_space,
            )
            if num_filled < pattern.sequences:
                insort(
                    sorted_patterns,
                    PackingPattern(pattern.sequences - num_filled, pattern.lengths),
                    key=free_space,
                )
            remaining -= num_filled * per_sequence
    return [pattern for pattern in sorted_patterns if pattern.lengths]
