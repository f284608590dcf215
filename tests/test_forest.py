"""Tests for anomaly detection and score invariance."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from candlemill.jobs.serving import serve_status
from candlemill.models.evaluation import evaluate_walk_forward
from candlemill.streaming.followers import start_scoring
from tests.support import assert_rows, timestamp_at, bar, create_bars_df, collect_tuples


def generate_normal_bars(count, symbol="AAA", step=1):
    rng = Random(symbol)
    return [
        bar(step * n, rng.gauss(100, 1), symbol, rng.lognormvariate(0, 1))
        for n in range(count)
    ]


def test_status_request_alerts_once_and_tolerates_alert_write_failure(
    caplog, spark, lake
):
    rows = [
        *generate_normal_bars(50),
        bar(50, 1e6),
        *generate_normal_bars(50, "UNASKED"),
        bar(50, 1e6, "UNASKED"),
    ]
    lake.gold.append(create_bars_df(spark, rows))
    wrong_schema_table = lake.table("numbers").create(spark.range(0).schema)
    for alerts_table in (wrong_schema_table, lake.alerts, lake.alerts):
        assert (
            serve_status(lake.gold, ["aaa"], alerts_table)
            .first()
            .ai_analysis.anomaly_detected
        )

    assert caplog.text.count("Could not record alerts") == 1
    assert_rows(
        lake.alerts.read(), [("AAA", 1e6, 1)], "symbol", "price", "commit_version"
    )
