"""End-to-end tests of every CLI command against a small shared deployment."""

import json
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import pytest

from candlemill.cli import WINDOW_STREAMS, main
from tests.odd_archive import write_archive
from tests.support import timestamp_at, bar, event


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def run(spark, home):
    """Return a CLI runner that captures stdout. The lake is seeded with 31 bars, the last an outlier."""

    def run_command(command):
        argv = command.format(
            home=home, lake=f"--lake {home}/lake", topic=f"--topic {home}/bronze"
        ).split()
        with redirect_stdout(StringIO()) as stdout:
            main(argv, spark)
        return [
            json.loads(line) if line.startswith("{") else line
            for line in stdout.getvalue().splitlines()
        ]

    rng = Random(1)
    frames = [
        event(60 * n, rng.gauss(100, 1), n, q=str(rng.uniform(1, 2))) for n in range(30)
    ]
    frames += [event(1800, 500, 30, q="90"), event(1900, 100, 31), event(1900, 100, 31)]
    (home / "frames").mkdir()
    (home / "frames" / "first.txt").write_text("\n".join(frames))
    run_command(
        "ingest --frames {home}/frames --frame-format text --subscribe AAA {topic} {lake} --once"
    )
    run_command("backfill {topic} {lake} --once")
    run_command("stream {topic} {lake} --once")
    return run_command


def test_status_versions_and_history(run):
    [status] = run("status {lake} --symbols aaa")
    [versions] = run("versions {lake}")
    [history] = run(f"history {{lake}} --version {versions['latest_version']}")

    assert status["ai_analysis"] == {
        "anomaly_detected": True,
        "status": "Warning: Unusual Activity!",
    }
    assert len(run("versions {lake} --all")) == versions["latest_version"] + 1
    assert (
        run(f"headlines {{lake}} --version {versions['latest_version']}")[0][
            "price_text"
        ]
        == "$500.00"
    )
    assert history["data"][-1] == {
        "time": "12:30 AM",
        "price": status["metrics"]["close"],
    }


def test_chain_resumes_from_standalone_jobs(run):
    rows = run(
        "chain --frames {home}/frames --frame-format text --subscribe AAA BBB {topic} {lake}"
    )
    assert {row["symbol"]: row["n_bars"] for row in rows} == {"AAA": 31, "BBB": 0}


def test_alerting_commands_detect_outlier_bar(run):
    for command in (
        "alert {lake}",
        "train {lake}",
        "score {lake} --once",
        "refit {lake} --once",
    ):
        run(command)
    assert [row["price"] for row in run("show alerts {lake}")].count(500) == 1
    assert [row["price"] for row in run("show refit_alerts {lake}")] == [500]


@pytest.mark.parametrize("kind", WINDOW_STREAMS)
def test_window_streams_write_to_separate_tables(run, kind):
    expected_counts = dict(
        running_bars=32,
        upserted_bars=32,
        deduplicated_bars=26,
        ticker=31,
        silence_alerts=0,
    )
    run(f"windows {kind} {{lake}} --once")
    assert len(run(f"show {kind} {{lake}}")) == expected_counts[kind]


def test_charts_update_from_gold(run):
    run("charts {lake} --once")
    [chart] = run("show charts {lake}")
    assert [point["price"] for point in chart["points"]] == [500]


def test_deduplicate_removes_duplicate_trade(run):
    run("deduplicate {lake}")
    assert len(run("show silver_deduplicated {lake}")) == 32


def test_validate_quarantines_late_arriving_trades(run):
    assert [(row["verdict"], row["n_trades"]) for row in run("validate {lake}")] == [
        ("bad_time", 33)
    ]
    assert [
        len(run(f"show {name} {{lake}}"))
        for name in ("silver_clean", "silver_quarantine")
    ] == [0, 33]


def test_load_and_maintenance_commands_on_second_lake(run):
    lake_args = "--lake {home}/other --table gold {home}/elsewhere"
    run("show gold {lake} --output {home}/exported")
    run(f"load gold {{home}}/exported {lake_args}")
    run(f"replay {{topic}} {lake_args}")
    run(f"repair {lake_args}")
    assert [
        len(run(f"show gold {lake_args} --as-of {version}")) for version in (0, 1, 2)
    ] == [0, 31, 32]

    run(f"rebuild {{topic}} {lake_args} --width 3600")
    superseded_dirs = run(f"compact gold {lake_args} --version 3")
    assert len(superseded_dirs) == 4 and all(
        "/elsewhere/" in path for path in superseded_dirs
    )
    run(f"pack {lake_args}")
    assert len(run(f"show gold {lake_args}")) == 1

    assert len(run(f"archive {lake_args} --before 9999-01-01")) == 2
    assert [
        len(run(f"show {name} {lake_args}")) for name in ("silver", "silver_archive")
    ] == [0, 33]


def test_report_warns_when_output_is_truncated(run, tmp_path, capsys):
    archive = write_archive(
        tmp_path, {"gold_bars": [bar(minute, 1.0) for minute in range(3)]}
    )
    assert len(run(f"report recent_closes {archive} --show 2")) == 2
    assert "--output" in capsys.readouterr().err


def test_report_splits_archive_at_given_timestamp(run, tmp_path):
    bars = [bar(version, 1.0, version=version) for version in (1, 2)]
    commits = [(version, timestamp_at(minutes=version), "append") for version in (1, 2)]
    archive = write_archive(tmp_path, {"gold_bars": bars, "gold_commits": commits})

    [added_row] = run(f"report gold_version_diff {archive} --split-at 2025-01-01T00:02")

    assert added_row["commit_version"] == 2
    with pytest.raises(SystemExit, match="does not divide"):
        run(f"report recent_closes {archive} --split-at 2025-01-01")
