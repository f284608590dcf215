"""Validate fitted models against reference implementations and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from candlemill.plans.moments import CUTOFF
from candlemill.schemas import BAR_MEASURES
from tests.plain_forest import (
    TOLERANCE,
    group_by_symbol,
    can_fit,
    is_finite,
    allowed_latest_flags,
    compute_scores_and_threshold,
)
from tests.support import assert_rows, collect_by_key


def assert_mostly_close(pairs):
    mismatches = [abs(actual - expected) > TOLERANCE for actual, expected in pairs]
    assert sum(mismatches) <= 0.01 * len(mismatches)


def get_incident_labels(sql):
    label_rows = sql(
        "FROM bar_labels WHERE is_incident IS NOT NULL ORDER BY reviewed_at, label_id"
    )
    return {
        (row["symbol"], row["window_start"]): row["is_incident"] for row in label_rows
    }


def test_stream_refit_alerts(result_of, sql):
    bars = sql(
        "SELECT *, committed_at::DATE AS day FROM gold_bars JOIN gold_commits USING (commit_version)"
    )
    alerts = collect_by_key(result_of("stream_refit_alerts"), "symbol", "window_start")
    matched_keys = set()
    for day in sorted({bar["day"] for bar in bars}):
        for symbol, history in group_by_symbol(
            bar for bar in bars if bar["day"] <= day
        ).items():
            key = symbol, history[-1]["window_start"]
            if key not in matched_keys:
                alerted_on_day = key in alerts and alerts[key]["alert_date"] == day
                assert alerted_on_day in allowed_latest_flags(history)
                if alerted_on_day:
                    assert alerts[key]["price"] == pytest.approx(
                        history[-1]["close"], nan_ok=True
                    )
                    matched_keys.add(key)
    assert matched_keys == set(alerts)


def test_anomaly_walk_forward(result_of, sql):
    rows = collect_by_key(result_of("anomaly_walk_forward"), "symbol", "bar_date")
    pairs = []
    for symbol, bars in group_by_symbol(
        filter(is_finite, sql("FROM {{current_bars}}"))
    ).items():
        for day in {bar["window_start"].date() for bar in bars}:
            train_bars = [bar for bar in bars if bar["window_start"].date() < day]
            if can_fit(train_bars):
                row = rows.pop((symbol, day))
                scores, threshold = compute_scores_and_threshold(
                    train_bars,
                    [bar for bar in bars if bar["window_start"].date() == day],
                )
                assert (row["n_train"], row["n_scored"]) == (
                    len(train_bars),
                    len(scores),
                )
                assert (
                    sum(scores > threshold + TOLERANCE)
                    <= row["n_flagged"]
                    <= sum(scores > threshold - TOLERANCE)
                )
                pairs += [(row["cut"], threshold), (row["mean_score"], scores.mean())]
    assert not rows
    assert_mostly_close(pairs)


def test_anomaly_holdout_evaluation(result_of, sql):
    rows = collect_by_key(result_of("anomaly_holdout_evaluation"), "symbol")
    labels = get_incident_labels(sql)
    for symbol, bars in group_by_symbol(
        filter(is_finite, sql("FROM {{current_bars}}"))
    ).items():
        train_bars = [bar for bar in bars if bar["window_start"] < CUTOFF]
        holdout_bars = [
            bar
            for bar in bars[len(train_bars) :]
            if (symbol, bar["window_start"]) in labels
        ]
        if not (can_fit(train_bars) and holdout_bars):
            continue
        # A single bar can determine these bounds, so its expected score needs a precise estimate.
        row, (scores, threshold) = rows.pop(symbol), compute_scores_and_threshold(
            train_bars, holdout_bars, n_trees=450
        )
        y_true = np.array([labels[symbol, bar["window_start"]] for bar in holdout_bars])
        assert (row["n_labelled"], row["n_incidents"]) == (len(y_true), y_true.sum())
        true_positives = row["true_positives"]
        false_positives = row["false_positives"]
        for count, class_scores in (
            (true_positives, scores[y_true]),
            (false_positives, scores[~y_true]),
        ):
            assert (
                sum(class_scores > threshold + TOLERANCE)
                <= count
                <= sum(class_scores > threshold - TOLERANCE)
            )
        assert row["precision"] == (
            true_positives / (true_positives + false_positives)
            if true_positives + false_positives
            else None
        )
        assert row["recall"] == (
            true_positives / y_true.sum() if y_true.any() else None
        )
    assert not rows


def test_incident_classifier(result_of, sql):
    bars = sql('FROM {{closes}} WHERE isfinite("open") AND "open" > 0')
    abs_log_returns = {
        (bar["symbol"], bar["window_start"]): abs(math.log(bar["close"] / bar["open"]))
        for bar in bars
        if bar["window_start"] >= CUTOFF
    }
    rows = collect_by_key(result_of("incident_classifier"), "symbol", "window_start")
    labels = get_incident_labels(sql)
    assert set(rows) == set(abs_log_returns)
    assert all(
        row["label"] == labels.get(key) and 0 <= row["probability"] <= 1
        for key, row in rows.items()
    )

    def compute_roc_auc(score_fn):
        positive_scores, negative_scores = (
            [score_fn(key) for key in rows if labels.get(key) is label]
            for label in (True, False)
        )
        return (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2

    class_counts = Counter(row["label"] for row in rows.values())
    if min(class_counts[True], class_counts[False]) >= 20:
        assert (
            compute_roc_auc(lambda key: rows[key]["probability"])
            >= compute_roc_auc(abs_log_returns.get) - 0.05
        )


def test_market_regimes(result_of, sql):
    hourly_features = sql("""
        SELECT symbol, date_trunc('hour', window_start) AS hour_start,
               sqrt(avg(ln("close" / "open") ** 2)), avg(total_volume / usual)
        FROM (
            SELECT *, avg(total_volume) OVER (PARTITION BY symbol) AS usual FROM {{volumes}}
            WHERE isfinite("open") AND "open" > 0 AND isfinite("close") AND "close" > 0
        )
        GROUP BY ALL
        HAVING count(*) >= 5
        """)
    result = result_of("market_regimes")
    assert_rows(
        result,
        [tuple(row.values()) for row in hourly_features],
        *result.schema.names[:4]
    )
    if not hourly_features:
        return
    points = np.column_stack([result["volatility"], result["relative_volume"]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    regimes = result["regime"].to_numpy()

    def compute_centroids(assignments):
        return np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(regimes) == {0, 1, 2, 3}
    assert (np.diff(compute_centroids(regimes)[:, 0]) > 0).all()
    assert (
        compute_squared_distances(compute_centroids(regimes)).argmin(axis=1) == regimes
    ).mean() >= 0.99
    rng = np.random.default_rng(0)
    for _ in range(50):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        assert (
            (points - compute_centroids(regimes)[regimes]) ** 2
        ).sum() <= 1.1 * compute_squared_distances(centroids).min(axis=1).sum()
