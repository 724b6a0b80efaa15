"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

Runtime depends on the number of distinct sizes and the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Column generation stops once the linear program is provably within this relative gap of its optimum, or has
# improved by less than the gap over this many rounds.
OPTIMALITY_GAP, PATIENCE_ROUNDS = 0.001, 15
_EPSILON = 1e-9


def build_size_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up into at most `max_classes` size classes, and return each class's size and demand.

    Repeatedly merges the class that is cheapest to round up into the next larger one.
    """
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes]
    while len(sizes) > max_classes:
        merge_index = (demand[:-1] * np.diff(sizes)).argmin()
        demand[merge_index + 1] += demand[merge_index]
        sizes = np.delete(sizes, merge_index)
        demand = np.delete(demand, merge_index)
    return sizes, demand


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size (unbounded knapsack). `sizes` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for remaining in range(sizes[0], capacity + 1):
        candidate_values = (
            prices[: n_fitting[remaining]]
            + best_value[remaining - sizes[: n_fitting[remaining]]]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > _EPSILON:
            best_value[remaining], last_piece[remaining] = candidate_values[best], best
    patterns = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(unfilled := np.flatnonzero(last_piece[remaining] >= 0)):
        added = last_piece[remaining[unfilled]]
        patterns[unfilled, added] += 1
        remaining[unfilled] -= sizes[added]
    return patterns


def fractional_plan(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to near optimality, returning the patterns (one per row) and their fractional uses.

    The revised simplex method solves the restricted master problem, and its duals price new patterns.
    Warm-starting with the patterns of a greedy packing saves most of the rounds.
    """
    basis = np.diag(capacity // sizes).astype(float)
    pool = np.array(
        [pattern for pattern, _ in _greedy_plan(sizes, demand, capacity)], dtype=float
    )
    lower_bound = sizes @ demand / capacity
    objectives = [np.inf] * PATIENCE_ROUNDS
    n_initial_patterns = len(pool)
    while True:
        # Avoid `inv`: in OpenBLAS 0.3.30 its threads deadlock after a fork, such as the one that starts Spark's JVM.
        inverse = np.linalg.pinv(basis.T)
        uses = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        new_patterns = find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, uses.sum() / (new_patterns @ prices).max())
        objectives.append(uses.sum())
        if (
            min(
                objectives[-1] - lower_bound,
                objectives[-1 - PATIENCE_ROUNDS] - objectives[-1],
            )
            <= OPTIMALITY_GAP * objectives[-1]
        ):
            return basis.astype(np.int64), uses
        pool = np.vstack(
            [
                pool[:n_initial_patterns],
                pool[n_initial_patterns:][-len(sizes) :],
                new_patterns,
            ]
        )
        for _ in sizes:
            gains = pool @ inverse.sum(axis=0) - 1
            if gains.max() <= _EPSILON:
                break
            entering = pool[gains.argmax()]
            direction = inverse @ entering
            blocking = np.flatnonzero(direction > 1e-7)
            leaving = blocking[(uses[blocking] / direction[blocking]).argmin()]
            step = uses[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            uses = np.maximum(uses - step * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], uses[leaving], inverse[leaving] = entering, step, pivot_row


def _fullest_pattern(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the minimum-waste pattern containing the largest remaining piece, using a bitset subset sum."""
    pattern = np.zeros(len(sizes), dtype=np.int64)
    largest, *others = np.repeat(
        np.arange(len(sizes)), np.minimum(demand, capacity // sizes)
    )[::-1].tolist()
    pattern[largest] = 1
    capacity_mask = (2 << int(capacity - sizes[largest])) - 1
    reachable = [1]
    for size in sizes[others].tolist():
        reachable.append((reachable[-1] | reachable[-1] << size) & capacity_mask)
    total = reachable.pop().bit_length() - 1
    for piece, reachable_before in zip(reversed(others), reversed(reachable)):
        if not reachable_before >> total & 1:
            pattern[piece] += 1
            total -= int(sizes[piece])
    return pattern


def _max_pattern_uses(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())


def _greedy_plan(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while demand.any():
        pattern = _fullest_pattern(sizes, demand, capacity)
        yield pattern, (uses := _max_pattern_uses(pattern, demand))
        demand = demand - uses * pattern


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer use counts that meet the demand exactly.

    The fractional plan is rounded down, and the few remaining pieces are packed greedily.
    """
    plan, remaining_demand = [], demand
    for pattern, uses in (
        zip(*fractional_plan(sizes, demand, capacity)) if len(sizes) else ()
    ):
        if integer_uses := min(
            int(uses + 1e-6), _max_pattern_uses(pattern, remaining_demand)
        ):
            plan.append((pattern, integer_uses))
            remaining_demand = remaining_demand - integer_uses * pattern
    return [*plan, *_greedy_plan(sizes, remaining_demand, capacity)]
