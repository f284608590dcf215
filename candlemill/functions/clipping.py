"""Iterative sigma clipping on a histogram with a count, mean, variance and range per bin."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_LIMIT_TOLERANCE = 1 + 1e-12


def sigma_clip_histogram(bins: pd.DataFrame, n_sigma: float) -> dict[str, float]:
    """Iteratively remove values more than ``n_sigma`` standard deviations from the mean.

    Returns ``settled=True`` on convergence. Stops with ``settled=False`` if a bound falls inside a bin,
    because an exact result then requires a finer histogram of the values from ``low`` to ``high``.
    """
    remaining_bins = bins.sort_values("low")[
        ["count", "mean", "variance", "low", "high"]
    ].to_numpy()
    clip_iterations = 0
    while True:
        counts, means, variances, lows, highs = remaining_bins.T
        mean = np.clip(np.average(means, weights=counts), lows[0], highs[-1])
        stddev = np.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
        max_deviation = n_sigma * stddev * _LIMIT_TOLERANCE
        low = max(lows[0], mean - max_deviation)
        high = min(highs[-1], mean + max_deviation)
        converged = low == lows[0] and high == highs[-1]
        clip_iterations += not converged
        overlapping = (highs >= low) & (lows <= high)
        contained = (lows >= low) & (highs <= high)
        if converged or (overlapping != contained).any():
            state = {"low": low, "high": high, "count": int(counts.sum()), "mean": mean}
            return {**state, "removals": clip_iterations, "settled": converged}
        remaining_bins = remaining_bins[contained]
