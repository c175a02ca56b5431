"""The configuration linear program (LP) for bin packing, over a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the fractional
number of configurations needed to cover the histogram. It is solved with multiplicative weights:
each length has a price, a knapsack finds the highest-value configuration, a step of it is added to
the solution, and the prices of its lengths decay. Cost depends on the capacity, not the item count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import ceil

import numpy as np

Configuration = tuple[int, ...]

_SOLVER_STEPS = 12_000
_MAX_ROUNDS = 400
_DECAY = 0.02
_PRICING_SLACK = 0.004
_FIRST_PRICE_POWER = 1.02
_ROUNDING_FRACTIONS = (1.0, 0.7, 0.4)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the sequence count per configuration that packs exactly the items in ``histogram``.

    The configurations added last waste the most space. Rounding only a leading fraction of the
    solution lets best fit repack them, so several fractions are tried and the plan with the fewest
    sequences is returned.
    """
    solution = solve_fractional_cover(histogram, capacity)
    plans = (
        round_solution(solution, histogram, capacity, fraction)
        for fraction in _ROUNDING_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_fractional_cover(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal fractional cover of ``histogram``, with configurations in selection order."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    rounds = min(_MAX_ROUNDS, max(1, _SOLVER_STEPS // max(1, len(histogram))))
    # Approximate cap on the demand covered per length in one step, to keep price updates small.
    step_limit = np.maximum(demand / rounds, 1.0)
    prices = np.where(
        demand > 0, (np.arange(capacity + 1) / capacity) ** _FIRST_PRICE_POWER, 0.0
    )

    solution: Counter[Configuration] = Counter()
    best_values = solve_unbounded_knapsack(prices)
    while prices.any():
        # Prices only decrease, so a stale DP table is an upper bound. Reuse it while the gap is small.
        configuration = _backtrack_knapsack(prices, best_values)
        if prices[list(configuration)].sum() < (1 - _PRICING_SLACK) * best_values[-1]:
            best_values = solve_unbounded_knapsack(prices)
            configuration = _backtrack_knapsack(prices, best_values)
        length_counts = Counter(configuration)
        step = min(
            min(ceil(step_limit[length]), demand[length]) / n
            for length, n in length_counts.items()
        )
        solution[configuration] += step
        for length, n in length_counts.items():
            demand[length] -= n * step
            prices[length] *= np.exp(-_DECAY * n * step / step_limit[length])
            if demand[length] < 1e-9 * step_limit[length]:
                prices[length] = 0.0
    return solution


def solve_unbounded_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the maximum total price achievable at each capacity, allowing repeated lengths."""
    best_values = np.maximum.accumulate(prices)
    capacity = len(prices) - 1
    # The initial table covers a configuration's longest item. Any other is at most half the capacity.
    for length in np.flatnonzero(prices[: capacity // 2 + 1]).tolist():
        size, value = length, prices[length]
        if value < best_values[length]:
            continue
        while size + length <= capacity:
            np.maximum(
                best_values[size:], best_values[:-size] + value, out=best_values[size:]
            )
            size, value = 2 * size, 2 * value
    return best_values


def round_solution(
    solution: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    fraction: float = 1.0,
) -> dict[Configuration, int]:
    """Round the leading ``fraction`` of a solution to whole sequences and pack the rest by best fit."""
    remaining = Counter(histogram)
    plan: dict[Configuration, int] = {}
    budget = fraction * sum(solution.values())
    for configuration, amount in solution.items():
        length_counts = Counter(configuration)
        available = min(remaining[length] // n for length, n in length_counts.items())
        count = min(round(min(amount, budget)), available)
        budget -= amount
        if count > 0:
            plan[configuration] = count
            remaining.subtract(
                {length: n * count for length, n in length_counts.items()}
            )
    return best_fit_decreasing(plan, +remaining, capacity)


def best_fit_decreasing(
    plan: Mapping[Configuration, int], histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Add items to a plan, longest first, placing each in the fullest sequence it fits in."""
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            idx = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), num_items)
            )
            per_sequence = min(free_space // length, num_items)
            num_filled = min(count, num_items // per_sequence)
            num_items -= per_sequence * num_filled
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))
    merged: Counter[Configuration] = Counter()
    for _, lengths, count in groups:
        merged[tuple(sorted(lengths, reverse=True))] += count
    return dict(merged)


def _backtrack_knapsack(prices: np.ndarray, best_values: np.ndarray) -> Configuration:
    """Backtrack through the knapsack table from full capacity to recover the selected lengths."""
    selected, free_space = [], len(prices) - 1
    while True:
        candidate_prices = prices[: free_space + 1]
        length = int(
            np.where(
                candidate_prices > 0,
                candidate_prices + best_values[free_space::-1],
                0.0,
            ).argmax()
        )
        if not length:
            return tuple(sorted(selected, reverse=True))
        selected.append(length)
        free_space -= length
