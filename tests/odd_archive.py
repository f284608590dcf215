"""Generate a small synthetic test archive with ties, duplicates, nulls and malformed payloads.

Its rows span the day, hour and version block boundaries that the library uses to partition its work.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.plans.moments import CUTOFF, HANDOVER
from candlemill.sources.archive import ARCHIVE_SCHEMAS, archive_path
from tests.support import INF, NAN

SYMBOLS = [
    "HOTUSDT",
    "AUSDTUSDT",
    "B2USDT",
    "hotusdt",
    "PAD ",
    "",
    "007",
    "a/b=c%",
    "ÄÖ延迟",
    "L" * 300,
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.0]
EDGE_CASE_PRICES = [None, "", "1,5", " 9.5 ", "1e1", "NaN", 7.25, True]
VERSIONS = [0, *range(3950, 4250)]


def write_archive(archive_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of three Parquet files. Omitted tables are written empty."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        path = Path(archive_path(str(archive_dir), name))
        path.mkdir()
        for part in range(3):
            # Disable Parquet statistics: they exclude NaN, which would mislead DuckDB's optimizer.
            part_table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema))
            pq.write_table(
                part_table, path / f"part-{part}.parquet", write_statistics=False
            )
    return str(archive_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    bars = _make_bars(rng)
    tables = {
        "feed_frames": _make_frames(rng),
        "feed_subscriptions": [
            (connection_id, HANDOVER, symbol)
            for connection_id in (1, 1, 2, 9)
            for symbol in ("hotusdt", "ausdtusdt", "B2USDT", "silent", "007")
        ],
        "bronze_records": _make_bronze_records(rng),
        "silver_trades": _make_silver_trades(rng),
        "gold_bars": bars,
        "gold_commits": [
            (
                version,
                CUTOFF + timedelta(minutes=version - 4100 + rng.choice([0, 0, 0, -3])),
                "append",
            )
            for version in VERSIONS
            if rng.random() > 0.05
        ],
        "api_requests": [
            (
                request_id,
                CUTOFF + timedelta(seconds=30 * rng.randint(-400, 400)),
                rng.choice(["status", "timetravel", "versions"]),
                rng.choice([*SYMBOLS, None, "unknown", "HotUsdt"]),
                rng.choice([None, -1, 4096, 9999, *rng.sample(VERSIONS, 9)]),
            )
            for request_id in range(400)
        ],
        "status_responses": _make_responses(rng),
        "bar_labels": [
            (
                label_id,
                symbol,
                window_start,
                rng.choice([True, False, False, None]),
                CUTOFF,
            )
            for label_id, (window_start, symbol, *_) in enumerate(
                rng.choices(bars, k=600)
            )
            if symbol is not None
        ],
    }
    return tables | {"audit_trades": tables["silver_trades"], "audit_bars": bars}


def _pick_symbol(rng: Random) -> str | None:
    return rng.choice([*SYMBOLS, None, *["HOTUSDT"] * 6])


def _maybe_inject_edge_case(
    rng: Random, default, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _event(rng: Random, sent_at) -> str:
    event_ms = (
        int(sent_at.timestamp() - _maybe_inject_edge_case(rng, 0, [9, 70, 900], 0.2))
        * 1000
    )
    event = {
        "e": _maybe_inject_edge_case(rng, "trade", ["TRADE", "ticker", 5]),
        "E": _maybe_inject_edge_case(
            rng, event_ms, [None, str(event_ms), event_ms // 1000, 1.5, [1]]
        ),
        "s": _maybe_inject_edge_case(rng, _pick_symbol(rng), [7, {"s": "HOTUSDT"}]),
        "t": _maybe_inject_edge_case(rng, rng.randint(1, 200), [None, "3", 2.5, 2**63]),
        "p": _maybe_inject_edge_case(rng, str(rng.randint(8, 12)), EDGE_CASE_PRICES),
        "q": _maybe_inject_edge_case(
            rng, str(rng.randint(1, 9)), [None, "?", "-1", 2, {"q": "1"}]
        ),
        "m": _maybe_inject_edge_case(rng, rng.random() < 0.5, [None, 1, "true"]),
        "M": True,
    }
    keys = rng.sample(list(event), _maybe_inject_edge_case(rng, 8, [7, 6], 0.1))
    text = json.dumps(
        {key: event[key] for key in keys}, ensure_ascii=rng.random() < 0.5
    )
    single_quoted = text.replace('"', "'")
    edge_cases = [
        text[:-9],
        f"{text} x",
        text + text,
        f"[{text}]",
        f" {text}\n",
        single_quoted,
        "",
        "7",
    ]
    return _maybe_inject_edge_case(rng, text, edge_cases, 0.1)


def _make_frames(rng: Random) -> list[tuple]:
    frames = []
    for frame_id in range(900):
        sent_at = HANDOVER + timedelta(seconds=5 * rng.randint(-200, 200))
        event = _event(rng, sent_at)
        envelope = f'{{"stream": "x", "data": {event}}}'
        edge_cases = [
            None,
            "null",
            '{"data": null}',
            json.dumps({"data": event}),
            f'{{"data": {envelope}}}',
        ]
        payload = _maybe_inject_edge_case(
            rng, rng.choice([event, envelope]), edge_cases
        )
        frames.append(
            (frame_id, rng.choice([1, 1, 2, 3]) if frame_id else 4, sent_at, payload)
        )
    return frames


def _make_bronze_records(rng: Random) -> list[tuple]:
    records = []
    for offset in rng.sample(range(2**18 - 500, 2**18 + 500), 900):
        sent_at = HANDOVER + timedelta(seconds=5 * rng.randint(-150, 150))
        payload = _maybe_inject_edge_case(
            rng, _event(rng, sent_at).encode(), [None, b'{"s": "\xff", "t": 1}'], 0.02
        )
        partition = rng.choice([0, 0, 0, 1])
        records.append(
            (
                partition,
                offset * _maybe_inject_edge_case(rng, 1, [1000], 0.01),
                sent_at,
                payload,
            )
        )
    return records


def _make_silver_trades(rng: Random) -> list[tuple]:
    trades = []
    for _ in range(2000):
        event_time = CUTOFF + timedelta(
            days=rng.choice([0, 1]), seconds=5 * rng.randint(-250, 250)
        )
        lag = timedelta(
            seconds=_maybe_inject_edge_case(
                rng, 5, [-15, -10, 75, 400, 5000, 86_400, 86_405], 0.15
            )
        )
        trades.append(
            (
                _maybe_inject_edge_case(
                    rng, event_time, [None, event_time.replace(year=1970)], 0.03
                ),
                _pick_symbol(rng),
                _maybe_inject_edge_case(
                    rng, rng.randint(80, 125) / 4, [*EDGE_CASE_NUMBERS, 300.0, 2.0]
                ),
                _maybe_inject_edge_case(
                    rng,
                    rng.choice([0.015625, 1.0, 40.0, 150.0, 900.0]),
                    EDGE_CASE_NUMBERS,
                ),
                rng.choice([True, False, None]),
                _maybe_inject_edge_case(
                    rng, 2**18 + rng.randint(-400, 400), [None, None, -5]
                ),
                event_time + lag,
            )
        )
    return trades + rng.choices(trades[:20], k=400)


def _make_bars(rng: Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.012) for _ in range(300)]
    bars = {}
    for symbol_index, symbol in enumerate([*SYMBOLS, None]):
        close, minute = 1234.5, 0
        while minute < len(market_returns):
            open_price = close
            if symbol != "007":
                close = round(
                    close
                    * (
                        1
                        + market_returns[minute] * (symbol_index % 3 > 0)
                        + rng.gauss(0, 0.007)
                    ),
                    1,
                )
            edge_cases = (
                EDGE_CASE_NUMBERS if symbol_index % 4 == 3 else [None, NAN, 0.0]
            )
            for _ in range(_maybe_inject_edge_case(rng, 1, [2, 3])):
                volume = (
                    5.0 if symbol == "007" else round(rng.lognormvariate(3, 1.2), 2)
                )
                ohlcv = [
                    open_price,
                    max(open_price, close),
                    min(open_price, close),
                    close,
                    volume,
                ]
                version = (
                    3950
                    + 2 * (minute // 2)
                    + _maybe_inject_edge_case(rng, 0, [1, 2, 70, -40], 0.2)
                )
                values = (
                    ohlcv
                    if symbol == "007"
                    else [
                        _maybe_inject_edge_case(rng, value, edge_cases, 0.02)
                        for value in ohlcv
                    ]
                )
                window_start = CUTOFF + timedelta(minutes=minute - 150)
                bars[symbol, minute, version] = (window_start, symbol, *values, version)
            minute += _maybe_inject_edge_case(
                rng, 1, [2, 2, 3, 6, 6, 61, 62], 0.6 if symbol == "B2USDT" else 0.03
            )
    return [*bars.values(), (CUTOFF, "UNKNOWN", 1.0, 1.0, 1.0, 1.0, 1.0, 4000)]


def _make_responses(rng: Random) -> list[tuple]:
    responses = []
    for response_id in range(900):
        viewer_id = rng.choice([1, 1, 1, 2, 3, 4])
        poll_index = rng.randint(-60, 25)
        received_at = CUTOFF + timedelta(seconds=30 * poll_index)
        payload_time = received_at + timedelta(
            days=_maybe_inject_edge_case(rng, 0, [1])
        )
        body = {
            "timestamp": _maybe_inject_edge_case(
                rng,
                f"{payload_time:%Y-%m-%d %H:%M}:00",
                [None, "soon", "2025-13-01 00:00:00"],
            ),
            "metrics": {
                "close": _maybe_inject_edge_case(
                    rng, rng.randint(1, 99) / 2, [None, 0, "5", 7], 0.1
                )
            },
            **_maybe_inject_edge_case(rng, {}, [{"status": "waiting"}, {"status": 1}]),
        }
        text = json.dumps(body)
        symbol = (
            "other"
            if viewer_id == 2
            and poll_index % 20 == 0
            or viewer_id == 3
            and poll_index > 10
            else "HOTUSDT"
        )
        payload = _maybe_inject_edge_case(
            rng, text, [None, text[:-1], "<html>", f"{text}}}"]
        )
        http_status = _maybe_inject_edge_case(rng, 200, [None, 299, 300])
        responses.append(
            (response_id, viewer_id, received_at, symbol, http_status, payload)
        )
    return responses
