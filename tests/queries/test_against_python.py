"""Test queries against Python references where SQL cannot express their JSON text, timing or version numbers."""

import json
from collections import Counter, defaultdict

import pytest
from candlemill.plans.medallion.queries import bronze_to_gold_stream
from candlemill.schemas import BAR_MEASURES, BARS_SCHEMA
from tests.plain_forest import group_by_symbol, allowed_latest_flags
from tests.support import collect_by_key, collect_tuples


def events_by_frame(sql):
    events = {}
    for frame in sql("FROM feed_frames"):
        try:
            payload = json.loads(frame["payload"] or "")
        except ValueError:
            continue
        if isinstance(payload, dict) and "data" in payload:
            payload = payload["data"]
        if isinstance(payload, dict):
            events[frame["frame_id"]] = payload
    return events


def published_by_frame(sql):
    subscribed_symbols = {row["symbol"] for row in sql("FROM feed_subscriptions")}
    return {
        frame_id: event
        for frame_id, event in events_by_frame(sql).items()
        if event.get("e") == "trade"
        and (only(str, event, "s") is None or event["s"].lower() in subscribed_symbols)
    }


def only(expected_type, event, key):
    return event[key] if type(event.get(key)) is expected_type else None


def test_unwrapped_events(result_of, sql):
    rows = collect_by_key(result_of("unwrapped_events"), "frame_id")
    assert {
        frame_id: json.loads(row["event"]) for frame_id, row in rows.items()
    } == events_by_frame(sql)


def test_trade_events(result_of, sql):
    expected = {
        frame_id
        for frame_id, event in events_by_frame(sql).items()
        if event.get("e") == "trade"
    }
    assert set(collect_by_key(result_of("trade_events"), "frame_id")) == expected


def test_subscribed_trade_events(result_of, sql):
    assert set(collect_by_key(result_of("subscribed_trade_events"), "frame_id")) == set(
        published_by_frame(sql)
    )


def test_ingest_frames_to_bronze(result_of, sql):
    actual = Counter(
        (json.dumps(json.loads(event), sort_keys=True), *fields)
        for event, *fields in collect_tuples(result_of("ingest_frames_to_bronze"))
    )
    assert actual == Counter(
        (
            json.dumps(event, sort_keys=True),
            only(str, event, "s"),
            only(int, event, "E"),
            trade_id,
        )
        for event in published_by_frame(sql).values()
        for trade_id in [None if event.get("t") == 2**63 else only(int, event, "t")]
    )


def test_frames_to_market_status(result_of, sql):
    def parse_float(event, key):
        try:
            return float(str(event.get(key)))
        except ValueError:
            return None

    def event_sort_key(event):
        trade_id = only(int, event, "t")
        price = parse_float(event, "p")
        has_id = trade_id is not None and trade_id < 2**63
        return (
            event["E"],
            has_id,
            has_id and trade_id,
            price is not None,
            price != price,
            price or 0,
        )

    timestamped_events = [
        event
        for event in published_by_frame(sql).values()
        if only(int, event, "E") is not None
    ]
    events_by_window = defaultdict(list)
    for event in sorted(timestamped_events, key=event_sort_key):
        events_by_window[only(str, event, "s"), event["E"] // 60_000].append(event)
    watermark = max((event["E"] for event in timestamped_events), default=0) - 10_000
    bars = []
    for (symbol, minute), events in events_by_window.items():
        volumes = [
            parse_float(event, "q")
            for event in events
            if parse_float(event, "q") is not None
        ]
        measures = {
            "close": parse_float(events[-1], "p"),
            "total_volume": sum(volumes) if volumes else None,
        }
        if (minute + 1) * 60_000 <= watermark:
            bars.append({"symbol": symbol, "window_start": minute * 60, **measures})

    rows = collect_by_key(result_of("frames_to_market_status"), "symbol")
    bars_by_symbol = group_by_symbol(bars)
    assert set(rows) == {
        row["symbol"].upper() for row in sql("FROM feed_subscriptions")
    }
    for symbol, row in rows.items():
        history = bars_by_symbol[symbol]
        if len(history) < 2:
            assert list(row.values()) == [
                symbol,
                len(history),
                "waiting",
                None,
                None,
                None,
                None,
            ]
            continue
        assert (row["n_bars"], row["status"]) == (len(history), "ready")
        actual = [row["window_start"].timestamp(), row["close"], row["volume"]]
        expected = [
            history[-1][name] for name in ("window_start", "close", "total_volume")
        ]
        assert actual == pytest.approx(expected, rel=1e-12, nan_ok=True)
        assert row["anomaly_detected"] in allowed_latest_flags(history)


def test_price_history(result_of, sql):
    bars_by_symbol = group_by_symbol(
        sql("FROM gold_bars WHERE commit_version <= {{cutoff_version}}")
    )
    rows = collect_by_key(result_of("price_history"), "symbol")
    assert set(rows) == set(bars_by_symbol)
    for symbol, row in rows.items():
        points, bars = json.loads(row["data"]), bars_by_symbol[symbol][-20:]
        assert [point["time"] for point in points] == [
            f"{bar['window_start']:%I:%M %p}" for bar in bars
        ]
        prices = [point["price"] and float(point["price"]) for point in points]
        assert prices == pytest.approx([bar["close"] for bar in bars], nan_ok=True)
