"""Edge-case tests for the volume, regime and incident models."""

from random import Random
from statistics import fmean, pstdev

import pytest

from candlemill.models import incidents, regimes, volume
from tests.support import assert_rows, bar, create_bars_df, table, collect_tuples


def reference_sigma_clip(volumes):
    n_iterations = 0
    while True:
        mean, max_deviation = fmean(volumes), 3 * pstdev(volumes)
        inliers = [value for value in volumes if abs(value - mean) <= max_deviation]
        if len(inliers) == len(volumes):
            return len(inliers), n_iterations, mean, max(inliers)
        volumes, n_iterations = inliers, n_iterations + 1


@pytest.mark.parametrize("cells", [4, volume.HISTOGRAM_CELLS], ids=["coarse", "fine"])
def test_sigma_clipping_is_exact_regardless_of_histogram_resolution(spark, cells):
    rng = Random(2)
    volumes = {
        "TAILED": [rng.lognormvariate(0, 0.6) for _ in range(300)],
        "BOTH_SIDES": [1.0, 300.0, *(rng.gauss(100, 1) for _ in range(100))],
        "ON_THE_LIMIT": [1.0] * 9 + [11.0],
        "FLAT": [0.5] * 12,
    }
    rows = [
        bar(n, 1.0, symbol, value)
        for symbol, values in volumes.items()
        for n, value in enumerate(values)
    ]
    expected = [
        (symbol, len(values), *reference_sigma_clip(values))
        for symbol, values in volumes.items()
    ]
    assert_rows(
        volume.compute_clipped_baseline(create_bars_df(spark, rows), cells), expected
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 1.0)],
        [(0.1, 1.0), (0.2, 1.0)],
        [(0.1, 1.0), (0.1001, 1.0), (0.1002, 1.0), (9.0, 1.0)],
    ],
    ids=["constant", "two", "crowded"],
)
def test_few_distinct_points_get_separate_regimes_ordered_by_volatility(spark, points):
    hourly_df = table(spark, "volatility double, relative_volume double", points * 3)
    assert_rows(
        regimes.with_regime(hourly_df),
        [(*point, regime) for regime, point in enumerate(points)] * 3,
    )


def create_labeled_df(spark, rows):
    return table(
        spark,
        "move double, move_surprise double, volume_surge double, label boolean",
        rows,
    )


def test_probability_is_one_half_for_single_class_training_data(spark):
    train_df = create_labeled_df(spark, [(1.0, 2.0, 3.0, True), (0.0, 0.0, 1.0, True)])
    scored_df = incidents.with_incident_probability(
        train_df, incidents.fit_incident_model(train_df)
    )
    assert_rows(scored_df, [(0.5,), (0.5,)], "probability")


def test_only_predictive_features_get_nonzero_weights(spark):
    rng = Random(7)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(300)]
    volume_labeled_df = create_labeled_df(
        spark, [(*point, point[2] > 0.7) for point in points]
    )

    weights = incidents.fit_incident_model(volume_labeled_df).first()

    assert weights.volume_surge > 1 and weights.move == weights.move_surprise == 0


def test_flipped_labels_reverse_ranking(spark):
    def rank_by_probability(flip_labels):
        train_df = create_labeled_df(
            spark, [(n / 50, 0.0, 0.0, (n > 35) != flip_labels) for n in range(50)]
        )
        scored_df = incidents.with_incident_probability(
            train_df, incidents.fit_incident_model(train_df)
        )
        return [move for _, move in collect_tuples(scored_df, "probability", "move")]

    assert (
        rank_by_probability(False)
        == rank_by_probability(True)[::-1]
        == [n / 50 for n in range(50)]
    )


def test_incident_features_have_no_lookahead_bias(spark):
    rng = Random(4)
    rows = [
        bar(n, rng.uniform(9, 11), volume=rng.uniform(1, 9), open=10.0)
        for n in range(-40, 40)
    ]
    prefix_features = collect_tuples(
        incidents.compute_incident_features(create_bars_df(spark, rows[:50]))
    )
    assert (
        collect_tuples(
            incidents.compute_incident_features(create_bars_df(spark, rows))
        )[:50]
        == prefix_features
    )
