"""Plan the bin packing of pieces into sequences using only the length histogram.

A *configuration* specifies how many pieces of each length go into one sequence. The linear program of Gilmore
and Gomory (1961) determines how often to use each configuration so that all pieces are covered by the fewest
sequences. It is solved here by multiplicative weights, following Young, "Sequential and Parallel Algorithms
for Mixed Packing and Covering", FOCS 2001. Runtime depends on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Neighbouring lengths are bucketed into classes for pricing when there are more distinct lengths than this.
MAX_LENGTH_CLASSES = 96

# Maximum fraction of a class's demand covered per step. Its price decays by at most ``_RATE`` times as much.
_STEP_SIZE = 0.04
_RATE = 0.5

Configuration = tuple[int, ...]


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths``, in descending order, shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that hold exactly ``histogram[n]`` pieces of each length ``n``.

    The capacity is the histogram's last index.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    classes = _build_length_classes(lengths, len(histogram) - 1)
    demand = np.array([histogram[class_lengths].sum() for class_lengths in classes])
    sizes = np.array(
        [
            int(np.average(class_lengths, weights=histogram[class_lengths]))
            for class_lengths in classes
        ]
    )
    return _round_solution(
        solve_configurations(sizes, demand, len(histogram) - 1), classes, histogram
    )


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal fractional cover, mapping configurations (tuples of item indices) to usage counts.

    Each step adds a small amount of the highest-value configuration at the current prices. An item's price
    decays multiplicatively as it is covered, so the knapsack favours items with lower coverage.
    """
    solution: dict[Configuration, float] = defaultdict(float)
    prices = sizes.astype(float)
    coverage = np.zeros(len(sizes))
    while prices.any():
        configuration = find_best_configuration(sizes, prices, capacity)
        fractions = np.bincount(configuration, minlength=len(sizes)) / demand
        step = (
            np.minimum(_STEP_SIZE, 1 - coverage)[fractions > 0]
            / fractions[fractions > 0]
        ).min()
        solution[configuration] += step
        coverage += step * fractions
        prices *= np.exp(-_RATE * step * fractions) * (coverage < 1 - 1e-9)
    return solution


def find_best_configuration(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Configuration:
    """Solve the unbounded knapsack problem for the highest-value configuration within ``capacity``."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    candidates = np.argsort(-prices / sizes, kind="stable")
    # Prune dominated items, for which others already give at least the same value in the same space.
    while len(
        candidates := candidates[prices[candidates] > best_value[sizes[candidates]]]
    ):
        item, candidates = candidates[0], candidates[1:]
        size = int(sizes[item])
        price = float(prices[item])
        while size <= capacity:
            value_with_item = best_value[:-size] + price
            last_item[size:][value_with_item > best_value[size:]] = item
            np.maximum(best_value[size:], value_with_item, out=best_value[size:])
            size, price = 2 * size, 2 * price
    selected = []
    while (item := int(last_item[capacity])) >= 0:
        selected.append(item)
        capacity -= sizes[item]
    return tuple(sorted(selected, reverse=True))


def _build_length_classes(lengths: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Bucket ascending lengths into classes, using narrower classes for the short lengths that fill gaps."""
    if len(lengths) <= MAX_LENGTH_CLASSES:
        return np.split(lengths, len(lengths))
    class_ids = np.floor(np.sqrt(lengths / capacity) * (MAX_LENGTH_CLASSES - 1))
    return np.split(lengths, np.flatnonzero(np.diff(class_ids)) + 1)


def _round_solution(
    solution: dict[Configuration, float],
    classes: list[np.ndarray],
    histogram: np.ndarray,
) -> list[PackingPattern]:
    """Round the fractional solution down to integer counts and pack the remaining pieces by best fit.

    Classes are processed from longest to shortest, so that short pieces remain available to fill gaps.
    """
    remaining = histogram.astype(np.int64)
    patterns = []

    def add_patterns(slots: list[np.ndarray], max_sequences: int) -> None:
        while max_sequences and remaining[slots[0]].any():
            selected = _fill_sequence(slots, remaining)
            copies = int(
                min(
                    max_sequences,
                    *(remaining[length] // count for length, count in selected.items()),
                )
            )
            for length, count in selected.items():
                remaining[length] -= count * copies
            patterns.append(
                PackingPattern(tuple(sorted(selected.elements(), reverse=True)), copies)
            )
            max_sequences -= copies

    for class_id in reversed(range(len(classes))):
        for configuration in sorted(
            (config for config in solution if config[0] == class_id), reverse=True
        ):
            add_patterns(
                [classes[item] for item in configuration],
                int(solution[configuration] + 1e-6),
            )
        add_patterns([classes[class_id]], int(remaining.sum()))
    return patterns


def _fill_sequence(slots: list[np.ndarray], remaining: np.ndarray) -> Counter[int]:
    """Assign each slot the longest piece of its class that fits, then fill the free space by best fit.

    With multiple slots, the shortest is treated as free space to compensate for the others' exact lengths.
    """
    remaining, selected, free_space = remaining.copy(), Counter(), len(remaining) - 1

    def add_pieces(length: int, count: int) -> None:
        nonlocal free_space
        selected[length] += count
        remaining[length] -= count
        free_space -= length * count

    for class_lengths in slots[:-1] or slots:
        if len(
            candidates := class_lengths[
                (remaining[class_lengths] > 0) & (class_lengths <= free_space)
            ]
        ):
            add_pieces(int(candidates[-1]), 1)
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        add_pieces(length, int(min(remaining[length], free_space // length)))
    return selected
