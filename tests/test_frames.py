"""Tests for feed frame processing. The malformed payloads are synthetic."""

import json
from decimal import Decimal

from candlemill import schemas
from candlemill.operators import frames
from tests.support import assert_rows, timestamp_at, event, records, table

TRADE = event(1, 2.5, 7)
COMBINED_STREAM_PAYLOAD = f'{{"stream": "aaa@trade", "data": {TRADE}}}'


def create_frames_df(spark, payloads):
    rows = [
        (frame_id, 1, timestamp_at(frame_id), payload)
        for frame_id, payload in enumerate(payloads)
    ]
    return table(spark, schemas.FRAMES_SCHEMA, rows)


def create_subscriptions_df(spark, symbols, connection_id=1):
    return table(
        spark,
        schemas.SUBSCRIPTIONS_SCHEMA,
        [(connection_id, timestamp_at(), symbol) for symbol in symbols],
    )


def trade_events(spark, payloads):
    return frames.filter_trade_events(
        frames.unwrap_frames(frames.parse_frames(create_frames_df(spark, payloads)))
    )


def test_rejects_malformed_frames_with_original_payload_and_reason(spark):
    payloads_by_reason = {
        "invalid_json": [
            None,
            "",
            " ",
            "{x",
            TRADE[:-1],
            "{'e': 'trade'}",
            f"{TRADE} x",
            "1,2",
            "1]",
            "NaN",
        ],
        "not_object": ["[1]", '"text"', "7", "true", "null", '[{"data": {}}]'],
        "data_not_object": [
            json.dumps({"e": "trade", "data": data}) for data in (None, "{}", [{}], 1)
        ],
    }
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    valid_payloads = [
        TRADE,
        COMBINED_STREAM_PAYLOAD,
        f" \n{TRADE}\t",
        "{}",
        '{"Data": 1}',
        '{"data": {"data": null}}',
    ]

    parsed_df = frames.parse_frames(
        create_frames_df(spark, valid_payloads + [payload for payload, _ in expected])
    )

    assert_rows(frames.rejected_frames(parsed_df), expected, "payload", "reason")
    assert frames.unwrap_frames(parsed_df).count() == len(valid_payloads)


def test_trade_events_preserve_all_keys_with_or_without_envelope(spark):
    payload = event(
        1, "x", note={"text": 'é "quoted"\n', "list": [1, None]}, empty=None
    )
    events_df = trade_events(spark, [payload, f'{{"data": {payload}}}'])
    assert [json.loads(row["event"]) for row in records(events_df)] == [
        json.loads(payload)
    ] * 2


def test_trade_filter_requires_exact_event_type_after_unwrapping(spark):
    non_trade_payloads = [
        '{"e": "TRADE"}',
        '{"E": "trade"}',
        f'{{"data": {COMBINED_STREAM_PAYLOAD}}}',
        '{"e": "trade", "data": {}}',
    ]
    assert_rows(
        trade_events(spark, [COMBINED_STREAM_PAYLOAD, *non_trade_payloads]),
        [(0,)],
        "frame_id",
    )


def test_subscription_filter_matches_lowercase_and_keeps_events_without_symbol(spark):
    symbols = ["AAA", "aaa", None, 5, "AAA ", "BBB", "CCC"]
    events_df = trade_events(spark, [event(1, 1, symbol=symbol) for symbol in symbols])
    subscription_lookup = frames.build_subscription_lookup(
        create_subscriptions_df(spark, ["aaa", "aaa", "BBB"])
    )
    assert_rows(
        frames.filter_subscribed_symbols(events_df, subscription_lookup),
        [(0,), (1,), (2,), (3,)],
        "frame_id",
    )


def test_subscription_coverage_reports_reason_for_missing_trades(spark):
    events_df = trade_events(
        spark, [event(1, 1, symbol=symbol) for symbol in ("AAA", "BBB", "DDD")]
    )
    coverage_df = frames.compute_subscription_coverage(
        events_df, create_subscriptions_df(spark, ["aaa", "BBB", "ccc"])
    )
    subscribed = [("aaa", "ok"), ("BBB", "wrong_case"), ("ccc", "silent")]
    unsubscribed = [("bbb", "unsubscribed"), ("ddd", "unsubscribed")]
    assert_rows(coverage_df, subscribed + unsubscribed, "stream", "verdict")


def test_longest_silence_is_null_below_two_frames_and_zero_for_equal_timestamps(spark):
    arrivals = [(1, 0), (2, 5), (2, 5), (3, 0), (3, 1), (3, 7200.0019)]
    rows = [
        (frame_id, connection_id, timestamp_at(second), TRADE)
        for frame_id, (connection_id, second) in enumerate(arrivals)
    ]
    health_df = frames.compute_connection_health(
        table(spark, schemas.FRAMES_SCHEMA, rows),
        create_subscriptions_df(spark, ["aaa"], 4),
    )
    expected = [(1, 1, None), (2, 2, 0), (3, 3, 7_199_001), (4, 0, None)]
    assert_rows(health_df, expected, "connection_id", "n_frames", "longest_silence_ms")


def test_unwrapping_preserves_numeric_precision(spark):
    flat = (
        '{"e": "trade", "p": 12345678901.123456789, "q": 1e400, "note": "a \\" } 1.10"}'
    )
    long_text = "\\n" * 9_000
    nested = (
        '{"e": "trade", "x": {"y": [-0.10000000000000000001, true, "7", 1E-400]}, "z": "%s"}'
        % long_text
    )
    envelopes = [
        '{"stream": "a", "data": %s}',
        '{"id": 1.5, "x": {"data": {}}, "d\\u0061ta":\n%s, "n": 2}',
    ]
    cases = [
        (payload, envelope % payload)
        for payload in (flat, nested)
        for envelope in envelopes
    ]

    rows = records(
        trade_events(spark, [frame for _, frame in cases]).orderBy("frame_id")
    )

    def parse_with_decimals(text):
        return json.loads(text, parse_float=Decimal)

    assert [parse_with_decimals(row["event"]) for row in rows] == [
        parse_with_decimals(payload) for payload, _ in cases
    ]
