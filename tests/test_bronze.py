"""Tests for decoding Bronze records. The malformed payloads are synthetic."""

from itertools import pairwise
from random import Random

from candlemill import schemas
from candlemill.operators import bronze
from tests.support import INF, NAN, assert_rows, timestamp_at, event, table

VALID_PAYLOAD = {
    "timestamp": timestamp_at(1),
    "symbol": "AAA",
    "price": 2.5,
    "volume": 1.0,
    "m": False,
    "trade_id": 7,
}


def create_bronze_df(spark, payloads):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return table(
        spark,
        schemas.BRONZE_SCHEMA,
        [
            (0, offset, timestamp_at(offset), payload)
            for offset, payload in enumerate(encoded)
        ],
    )


def decode_to_silver(spark, payloads):
    return bronze.to_silver(
        bronze.decode_trades(create_bronze_df(spark, payloads)), "record_offset"
    )


def test_parses_fields_independently_and_nulls_invalid_values(spark):
    cases = [
        ({"T": 5, "M": True, "S": "other", "extra": {"p": "9"}}, {}),
        ({"E": "1000"}, {"timestamp": None}),
        ({"E": 1.5}, {"timestamp": None}),
        ({"E": 2**62}, {"timestamp": None}),
        ({"s": 7}, {"symbol": None}),
        ({"s": " a}é "}, {"symbol": " a}é "}),
        ({"p": "12d", "q": "12f"}, {"price": None, "volume": None}),
        ({"p": "0x1p3", "q": "+.5E1"}, {"price": None, "volume": 5.0}),
        ({"p": 0.0006}, {"price": 0.0006}),
        ({"p": " 1e3 "}, {"price": 1000.0}),
        ({"p": "1,5"}, {"price": None}),
        ({"p": "NaN", "q": "-Infinity"}, {"price": NAN, "volume": -INF}),
        ({"q": None}, {"volume": None}),
        ({"m": 1}, {"m": None}),
        ({"t": 2**63}, {"trade_id": None}),
        ({"t": [7]}, {"trade_id": None}),
    ]
    trades_df = decode_to_silver(
        spark, [event(1, 2.5, 7, **overrides) for overrides, _ in cases]
    )
    assert_rows(
        trades_df,
        [
            (*{**VALID_PAYLOAD, **expected}.values(), offset)
            for offset, (_, expected) in enumerate(cases)
        ],
    )


def test_malformed_or_non_object_payload_decodes_to_nulls(spark):
    payload = event(1, 2.5, 7)
    invalid_utf8 = payload.encode().replace(b"AAA", b"\xff")
    malformed = [
        None,
        "",
        "null",
        payload[:-1],
        payload[:-20],
        payload + payload,
        payload + "}",
        f"[{payload}]",
        invalid_utf8,
    ]
    assert_rows(
        decode_to_silver(spark, malformed),
        [(*[None] * 6, offset) for offset in range(len(malformed))],
    )


def test_schema_drift_distinguishes_key_case_and_json_type(spark):
    payloads = [
        '{"e": "a", "E": 1, "x": {"e": 1}}',
        '{"E": 1.5, "x": {"y": []}}',
        '{"E": "1", "x": null}',
    ]
    expected = [
        ("e", "string", 1, True),
        ("E", "number", 2, True),
        ("E", "string", 1, False),
        ("x", "object", 2, False),
        ("x", "null", 1, False),
    ]
    drift_df = bronze.detect_schema_drift(create_bronze_df(spark, [*payloads, "[]"]))
    assert_rows(drift_df, expected, "field", "json_type", "n_records", "expected")


def test_offset_gaps_match_pairwise_reference(spark):
    rng = Random(1)
    dense_offsets = [
        offset
        for offset in range(-300, 300)
        if offset not in (-65, -64, -1, 64, 127, 129)
    ]
    sparse_offsets = [-(2**63), -(2**62), 0, 2**40, 2**63 - 2, 2**63 - 1]
    offsets_by_partition = dict(
        enumerate(
            [dense_offsets, sorted(rng.sample(range(900), 500)), sparse_offsets, [5]]
        )
    )
    rows = [
        (partition, offset, timestamp_at(n), None)
        for partition in offsets_by_partition
        for n, offset in enumerate(offsets_by_partition[partition])
    ]
    expected = [
        (
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            timestamp_at(n),
            timestamp_at(n + 1),
        )
        for partition, offsets in offsets_by_partition.items()
        for n, (low, high) in enumerate(pairwise(offsets))
        if high - low > 1
    ]
    assert_rows(
        bronze.find_offset_gaps(table(spark, schemas.BRONZE_SCHEMA, rows)), expected
    )
