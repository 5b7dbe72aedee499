"""Solve the cutting-stock problem on a length histogram using column generation (Gilmore and Gomory 1961).

A pattern gives the number of pieces of each width packed into one sequence. The linear program minimizes the number
of sequences needed to meet demand. It starts with one pattern per width, then solves a knapsack over the dual prices
to find improving patterns until none remain. The problem size depends only on the number of widths.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
# Stop generating columns once the solution is provably within this gap of the optimum. Every iterate is feasible.
_OPTIMALITY_GAP = 1e-3
_MAX_PRICINGS = 200
_PIVOTS_PER_PRICING = 100


def width_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending ``lengths`` up to at most ``max_classes`` widths with low waste. Return widths and demand."""
    widths, demand = lengths.copy(), counts.copy()
    while len(widths) > max_classes:
        merge_idx = int(np.argmin(demand[:-1] * np.diff(widths)))
        demand[merge_idx + 1] += demand[merge_idx]
        widths = np.delete(widths, merge_idx)
        demand = np.delete(demand, merge_idx)
    return widths, demand


def find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern for each width by solving an unbounded knapsack.

    Each pattern combines its width with widths that have a lower price per token. The result includes the best
    pattern overall, and is diverse enough for many patterns to enter the linear program at once.
    """
    value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1, np.int32)
    choices = np.empty((len(widths), capacity + 1), np.int32)
    for piece in np.argsort(prices / widths, kind="stable"):
        copies = 1
        while (size := copies * widths[piece]) <= capacity:
            value_with_piece = value[:-size] + copies * prices[piece]
            last_piece[size:][value_with_piece > value[size:]] = piece
            np.maximum(value[size:], value_with_piece, out=value[size:])
            copies *= 2
        choices[piece] = last_piece
    patterns = np.eye(len(widths), dtype=np.int64)
    remaining_capacity = capacity - widths
    while (pieces := choices[np.arange(len(widths)), remaining_capacity]).max() >= 0:
        rows = np.flatnonzero(pieces >= 0)
        patterns[rows, pieces[rows]] += 1
        remaining_capacity[rows] -= widths[pieces[rows]]
    return patterns


class _Simplex:
    """Revised simplex solver over the patterns generated so far. The basis always meets demand exactly."""

    def __init__(self, widths: np.ndarray, demand: np.ndarray, capacity: int):
        self.basis = np.diag(capacity // widths)
        self._inverse = np.diag(1 / np.diag(self.basis))
        self._demand = demand

    @property
    def times(self) -> np.ndarray:
        return np.maximum(self._inverse @ self._demand, 0)

    @property
    def prices(self) -> np.ndarray:
        return self._inverse.sum(axis=0)

    def improve(self, patterns: np.ndarray) -> None:
        """Pivot ``patterns`` into the basis using the steepest-edge rule while any reduces the sequence count."""
        tableau = np.hstack([self._inverse @ patterns.T, self._inverse])
        directions, self._inverse = np.hsplit(tableau, [len(patterns)])
        for _ in range(_PIVOTS_PER_PRICING):
            savings = (directions.sum(axis=0) - 1) / np.sqrt(
                1 + np.einsum("ij,ij->j", directions, directions)
            )
            if savings.max() <= _TOLERANCE:
                return
            direction = directions[:, savings.argmax()].copy()
            candidate_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving_row = candidate_rows[
                np.argmin(self.times[candidate_rows] / direction[candidate_rows])
            ]
            pivot_row = tableau[leaving_row] / direction[leaving_row]
            tableau -= np.outer(direction, pivot_row)
            tableau[leaving_row], self.basis[leaving_row] = (
                pivot_row,
                patterns[savings.argmax()],
            )


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, with their fractional usage counts."""
    simplex = _Simplex(widths, demand, capacity)
    lower_bound = widths @ demand / capacity
    for _ in range(_MAX_PRICINGS):
        n_sequences = simplex.times.sum()
        patterns = find_best_patterns(widths, simplex.prices, capacity)
        lower_bound = max(lower_bound, n_sequences / (patterns @ simplex.prices).max())
        if n_sequences <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        simplex.improve(patterns)
    return simplex.basis, simplex.times


def _find_fullest_pattern(
    widths: np.ndarray, remaining_demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that includes the widest remaining piece, preferring wider pieces."""
    pattern = np.zeros(len(widths), np.int64)
    pattern[np.flatnonzero(remaining_demand)[-1]] = 1
    free_space = int(capacity - widths @ pattern)
    pieces = np.repeat(
        np.arange(len(widths)),
        np.minimum(remaining_demand - pattern, free_space // widths),
    )[::-1]
    # Bit s of subset_sums[i] is set if a subset of the first i pieces sums to s.
    subset_sums = [1]
    for width in widths[pieces].tolist():
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << width) & ((2 << free_space) - 1)
        )
    target_sum = subset_sums[-1].bit_length() - 1
    for piece, sums_without_piece in zip(pieces[::-1], subset_sums[-2::-1]):
        if not sums_without_piece >> target_sum & 1:
            pattern[piece] += 1
            target_sum -= int(widths[piece])
    return pattern


def solve(widths: np.ndarray, demand: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern that exactly meets ``demand`` for ascending ``widths``.

    The LP solution is rounded down, then rounded up where enough pieces remain. Regardless of total demand, the
    remainder amounts to fewer sequences than there are widths, and is packed greedily one pattern at a time.
    """
    if not demand.any():
        return Counter()
    patterns, usage = solve_relaxation(widths, demand, capacity)
    plan, remaining_demand = Counter(), demand.copy()

    def allocate(pattern: np.ndarray, max_count: float) -> None:
        count = int(
            min(
                max_count, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min()
            )
        )
        plan[tuple(pattern.tolist())] += count
        remaining_demand[:] -= count * pattern

    for pattern, fractional_count in zip(patterns, usage):
        allocate(pattern, fractional_count)
    for pattern in patterns[np.argsort(-(usage % 1), kind="stable")][
        : np.count_nonzero(usage % 1 >= 0.5)
    ]:
        allocate(pattern, 1)
    while remaining_demand.any():
        allocate(_find_fullest_pattern(widths, remaining_demand, capacity), np.inf)
    return +plan
