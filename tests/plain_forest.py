"""Recursive reference implementation of isolation forest, following the paper, used to validate the detector."""

import math
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np

# Approximate score variation between forests trained with different random seeds.
TOLERANCE = 0.05


def point(bar):
    """Return a bar's feature vector (close, total volume), replacing nulls and NaNs with zero."""
    values = (bar["close"], bar["total_volume"])
    return tuple(
        0.0 if value is None or math.isnan(value) else value for value in values
    )


def is_finite(bar):
    return all(map(math.isfinite, point(bar)))


def group_by_symbol(bars):
    """Group bars by non-null symbol, ordered by window start and commit version."""
    groups = defaultdict(list)
    for bar in sorted(
        bars, key=lambda bar: (bar["window_start"], bar.get("commit_version"))
    ):
        if bar["symbol"] is not None:
            groups[bar["symbol"]].append(bar)
    return groups


def can_fit(bars):
    return len(bars) >= 10 and all(map(is_finite, bars))


def compute_scores_and_threshold(training, scored, n_trees=150):
    """Fit a forest on ``training`` and return the scores for ``scored`` and the anomaly threshold."""
    scores = _compute_scores(
        tuple(map(point, training)), tuple(map(point, scored)), n_trees
    )
    return scores[len(training) :], np.percentile(scores[: len(training)], 95)


def allowed_flags(score, threshold):
    """Return the acceptable anomaly flags for a score. Both are accepted within ``TOLERANCE`` of the threshold."""
    return (
        {True, False}
        if abs(score - threshold) <= TOLERANCE
        else {bool(score > threshold)}
    )


def allowed_latest_flags(bars):
    """Return the acceptable anomaly flags for a symbol's latest bar."""
    if not can_fit(bars) or len(set(map(point, bars))) == 1:
        return {False}
    scores, threshold = compute_scores_and_threshold(bars, bars)
    return allowed_flags(scores[-1], threshold)


@cache
def _compute_scores(training, scored, n_trees):
    rng = Random(1)
    sample_size = min(256, len(training))
    points = np.array(training + scored)
    path_lengths = np.zeros(len(points))

    def add_path_lengths(sample, indices, depth):
        ranges = [
            (axis, min(values), max(values)) for axis, values in enumerate(zip(*sample))
        ]
        ranges = [axis_range for axis_range in ranges if axis_range[1] < axis_range[2]]
        if not ranges or depth == math.ceil(math.log2(sample_size)):
            path_lengths[indices] += depth + _average_path_length(len(sample))
            return
        axis, low, high = rng.choice(ranges)
        split = rng.uniform(low, high)
        left_mask = points[indices, axis] <= split
        add_path_lengths(
            [row for row in sample if row[axis] <= split], indices[left_mask], depth + 1
        )
        add_path_lengths(
            [row for row in sample if row[axis] > split], indices[~left_mask], depth + 1
        )

    for _ in range(n_trees):
        add_path_lengths(rng.sample(training, sample_size), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / n_trees / _average_path_length(sample_size))


def _average_path_length(n):
    return (
        max(n - 1, 0)
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    )
