"""Market regimes: symbol-hours clustered by volatility and relative volume."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import HOUR, period_start
from candlemill.operators.bars import filter_valid_bars
from candlemill.operators.skew import join_lookup
from candlemill.sources.scratch import truncate_lineage

N_REGIMES = 4
MIN_BARS_PER_HOUR = 5

_AXES = {"x": "volatility", "y": "relative_volume"}
_SEED = 42
_RESTARTS = 40

# K-means has converged once at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.001

# Grid cells per standard deviation near the mean. Cells widen in proportion to their distance from
# the mean, so even a trillion points occupy at most a few thousand cells.
_GRID_RESOLUTION = 6


def compute_hourly_features(bars: DataFrame) -> DataFrame:
    """Compute each symbol-hour's volatility and its mean volume relative to the symbol's overall mean."""
    log_return = F.log(F.col("close") / F.col("open"))
    hourly = truncate_lineage(
        filter_valid_bars(bars, "open", "close", "total_volume")
        .groupBy("symbol", period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_bars"),
            F.sum("total_volume").alias("volume"),
            F.sqrt(F.avg(log_return * log_return)).alias("volatility"),
        )
    )
    baseline = hourly.groupBy("symbol").agg(
        (F.sum("volume") / F.sum("n_bars")).alias("usual_volume")
    )
    relative_volume = F.col("volume") / F.col("n_bars") / F.col("usual_volume")
    return join_lookup(
        hourly.filter(F.col("n_bars") >= MIN_BARS_PER_HOUR), baseline, ["symbol"]
    ).select(
        "symbol", "hour_start", "volatility", relative_volume.alias("relative_volume")
    )


def with_regime(features: DataFrame, n_regimes: int = N_REGIMES) -> DataFrame:
    """Add ``regime``, the k-means cluster of the standardised features, numbered by ascending volatility.

    Both features are heavy-tailed, so the single random initialisation of MLlib's k-means often converges
    to a poor local optimum. Instead, run many restarts on a coarse grid of counts, then refine the best
    result on all points in Spark.
    """
    features = truncate_lineage(features)
    points = _standardise_features(features)
    cells = _aggregate_grid_cells(points, n_regimes)
    if not len(cells):
        return features.withColumn("regime", F.lit(0))
    centres = _choose_initial_centres(
        cells[:, :2], cells[:, 2], min(n_regimes, len(cells))
    )
    centres, means = _refine_centres(points, centres)
    sorted_centres = centres[np.lexsort(means.T[::-1])]
    return points.select(
        *features.columns, _nearest_centre_index(sorted_centres).alias("regime")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add the features' z-scores as ``x`` and ``y``, using 0 for a constant feature."""
    moments = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _AXES.values())
    )
    return features.withColumns(
        {
            axis: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for (axis, name), (mean, stddev) in zip(_AXES.items(), moments.first())
        }
    )


def _aggregate_grid_cells(points: DataFrame, n_regimes: int) -> np.ndarray:
    """Return ``x, y, count`` per non-empty grid cell, or the most frequent points if cells are too few."""
    cell_key = [F.floor(F.asinh(axis) * _GRID_RESOLUTION) for axis in _AXES]
    cells = sorted(
        points.groupBy(*cell_key).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    )
    if len(cells) < n_regimes:
        points_by_frequency = (
            points.groupBy(*_AXES).count().orderBy(F.desc("count"), *_AXES)
        )
        cells = points_by_frequency.take(100 * n_regimes)
    return np.array([row[-3:] for row in cells], dtype=float)


def _choose_initial_centres(
    cells: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    """Run k-means++ several times on the weighted cells and return the centres with the lowest inertia."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, weights = np.empty((0, 2)), counts
        for _ in range(k):
            centres = np.vstack([centres, rng.choice(cells, p=weights / weights.sum())])
            weights = counts * squared_distances(centres).min(axis=1)
        while True:
            membership = counts * (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            )
            sizes = membership.sum(axis=1, keepdims=True)
            means = np.where(
                sizes > 0, membership @ cells / np.maximum(sizes, 1), centres
            )
            if np.allclose(means, centres):
                return means
            centres = means

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centres: counts @ squared_distances(centres).min(axis=1)
    )


def _refine_centres(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points and return the centres and the means of their clusters."""
    previous = None
    while True:
        reassigned = (
            F.lit(True)
            if previous is None
            else _nearest_centre_index(previous) != F.col("cluster")
        )
        clusters = (
            points.withColumn("cluster", _nearest_centre_index(centres))
            .groupBy("cluster")
            .agg(
                F.avg("x"),
                F.avg("y"),
                F.count("*").alias("n"),
                F.count_if(reassigned).alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.n for row in clusters
        ):
            return previous, centres
        previous, centres = centres, centres.copy()
        for cluster, x, y, *_ in clusters:
            centres[cluster] = x, y


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centres.tolist())
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
