"""Bin packing from a histogram of lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with identical layouts are stored once with a count, so time and memory scale with the capacity rather
than the number of pieces.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# The linear programming solver stops once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
# Padding ratio at or below which a plan isn't worth optimizing further.
_PADDING = 1e-3


@dataclass(frozen=True)
class PackingLayout:
    """A layout shared by ``count`` sequences. ``contents`` holds (piece length, number of pieces) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()

    @property
    def used(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.contents)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack problem, returning the count of each size that maximizes one sequence's value."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + values, 0)
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        configuration[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return configuration


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and their fractional counts that meet ``demands`` in the fewest sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands would make most pivots degenerate, so perturb them slightly to break ties.
    amounts = basis_inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(100 * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            amounts, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        amounts = (amounts - ratios[leaving] * direction).clip(0)
        basis_inverse -= np.outer(direction, pivot_row)
        configurations[leaving], amounts[leaving], basis_inverse[leaving] = (
            entering,
            ratios[leaving],
            pivot_row,
        )
    return configurations, amounts


def _pack_large_pieces(counts: np.ndarray, groups: int) -> list[PackingLayout]:
    """Return layouts for nearly all pieces. Rounding down fractional configuration counts leaves the rest unpacked."""
    capacity = len(counts) - 1
    total_pieces = int(counts.sum())
    if not total_pieces:
        return []
    cumulative_counts = np.cumsum(counts[::-1])

    def get_lengths(positions: np.ndarray) -> np.ndarray:
        """Return the lengths at ``positions`` in the list of all pieces sorted by descending length."""
        return capacity - np.searchsorted(cumulative_counts, positions, "right")

    group_starts = np.arange(0, total_pieces, -(-total_pieces // groups))
    starts = group_starts[np.diff(get_lengths(group_starts), prepend=0) != 0]
    stops = np.append(starts[1:], total_pieces)
    configurations, amounts = solve_configurations(
        get_lengths(starts), stops - starts, capacity
    )

    layouts, cursors = [], starts.copy()
    for configuration, amount in zip(configurations, amounts):
        group_ids = np.repeat(np.arange(len(starts)), configuration)
        count = int(
            min(
                amount, ((stops - cursors)[group_ids] // configuration[group_ids]).min()
            )
        )
        positions = cursors[group_ids] + count * (
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
        )
        cursors += count * configuration
        breakpoints = np.union1d(
            (cumulative_counts[:, None] - positions).clip(0, count), [0, count]
        )
        for start, end in pairwise(breakpoints.tolist()):
            layouts.append(
                PackingLayout(
                    end - start,
                    tuple(
                        (length, 1)
                        for length in get_lengths(positions + start).tolist()
                    ),
                )
            )
    return layouts


def _best_fit_decreasing(
    layouts: list[PackingLayout], counts: np.ndarray
) -> list[PackingLayout]:
    """Add each piece, longest first, to the sequence with the least free space that still fits it."""
    capacity = len(counts) - 1
    by_free_space: list[list[PackingLayout]] = [[] for _ in counts]
    for layout in layouts:
        by_free_space[capacity - layout.used].append(layout)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            n_pieces = min(free_space // length, n_remaining)
            layout = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingLayout(n_remaining // n_pieces)
            )
            n_sequences = min(layout.count, n_remaining // n_pieces)
            if n_sequences < layout.count:
                by_free_space[free_space].append(
                    PackingLayout(layout.count - n_sequences, layout.contents)
                )
            by_free_space[free_space - length * n_pieces].append(
                PackingLayout(n_sequences, (*layout.contents, (length, n_pieces)))
            )
            n_remaining -= n_sequences * n_pieces
    return [layout for bucket in by_free_space for layout in bucket]


def _build_packing_plan(
    counts: np.ndarray, groups: int, small_share: float
) -> list[PackingLayout]:
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    layouts = _pack_large_pieces(
        np.where((lengths > small_share * capacity) & (lengths < capacity), counts, 0),
        groups,
    )
    remaining_counts = counts.copy()
    for layout in layouts:
        for length, n_pieces in layout.contents:
            remaining_counts[length] -= layout.count * n_pieces
    return _best_fit_decreasing(layouts, remaining_counts)


def _count_sequences(layouts: list[PackingLayout]) -> int:
    return sum(layout.count for layout in layouts)


def plan_layouts(
    counts: np.ndarray,
    groups: int = 400,
    small_shares: Sequence[float] = (1 / 3, 1 / 5),
) -> list[PackingLayout]:
    """Pack ``counts[n]`` pieces of each length ``n`` into sequences of ``len(counts) - 1`` tokens.

    Large pieces are sorted into equal-sized ``groups`` and rounded up to their group's maximum length. This leaves
    few enough distinct sizes to solve for the optimal mix of configurations. The actual pieces then replace the
    rounded ones, and small pieces are added by best-fit decreasing. Full-length pieces get their own sequences.

    A lower threshold for large pieces leaves fewer to the best-fit heuristic, but wastes more space on rounding. Each
    fraction of the capacity in ``small_shares`` is therefore tried as the threshold until a plan has almost no padding.
    """
    lower_bound = counts @ np.linspace(0, 1, len(counts))
    plans = []
    for small_share in small_shares:
        plans.append(_build_packing_plan(counts, groups, small_share))
        if _count_sequences(plans[-1]) <= (1 + _PADDING) * lower_bound + 1:
            break
    return min(plans, key=_count_sequences)
