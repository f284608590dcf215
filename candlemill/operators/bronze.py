"""Decode Bronze records into typed trades and audit them for offset gaps and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.payloads import (
    parse_double,
    variant_as_string,
    get_json_value,
    json_type,
    with_json_struct,
    with_json_variant,
)
from candlemill.operators.gaps import find_sequence_gaps
from candlemill.schemas import TRADE_EVENT_SCHEMA

# Trade event keys, grouped by the JSON type expected from the feed.
EXPECTED_KEYS = {
    "string": ("e", "s", "p", "q"),
    "number": ("E", "T", "t"),
    "boolean": ("m", "M"),
}

# The range of a Spark timestamp (years 1 to 9999) in epoch milliseconds.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def decode_trades(records: DataFrame) -> DataFrame:
    """Parse each ``payload`` and add its ``s, E, p, q, m, t`` fields, for batch or streaming input.

    ``p`` and ``q`` may be decimal strings or numbers. A missing or mistyped field becomes null without
    affecting the others. A payload that is not a complete JSON object yields all nulls. No records are
    dropped.
    """
    fields = [F.col("_event")[key].alias(key) for key in TRADE_EVENT_SCHEMA.names]
    decoded = with_json_struct(records, "payload", TRADE_EVENT_SCHEMA, "_event").select(
        *records.columns, *fields
    )
    amounts = {key: parse_double(F.col(key)) for key in ("p", "q")}
    return decoded.withColumns({"s": variant_as_string(F.col("s")), **amounts})


def to_silver(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rename and cast decoded fields to the Silver trade columns, followed by ``passthrough_cols``."""
    event_ms = F.when(F.col("E").between(*_VALID_EPOCH_MS_RANGE), F.col("E"))
    return decoded.select(
        F.timestamp_millis(event_ms).alias("timestamp"),
        F.col("s").alias("symbol"),
        F.col("p").alias("price"),
        F.col("q").alias("volume"),
        "m",
        F.col("t").alias("trade_id"),
        *passthrough_cols,
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each topic partition."""
    return find_sequence_gaps(records, "partition_id", "record_offset", "appended_at")


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count records by top-level key and JSON type, and flag whether each combination is expected.

    Values are pre-aggregated by SQL type, so only those few rows need mapping to a JSON type name.
    """
    entries = F.explode(get_json_value("_event", "$", "map<string, variant>")).alias(
        "field", "value"
    )
    by_sql_type = (
        with_json_variant(records, "payload", "_event")
        .select("appended_at", entries)
        .groupBy("field", F.schema_of_variant("value").alias("sql_type"))
        .agg(
            F.count("*").alias("n"),
            F.min("appended_at").alias("first"),
            F.max("appended_at").alias("last"),
        )
    )
    expected_pairs = [
        f"{type_name} {key}"
        for type_name, keys in EXPECTED_KEYS.items()
        for key in keys
    ]
    return (
        by_sql_type.groupBy("field", json_type("sql_type").alias("json_type"))
        .agg(
            F.sum("n").alias("n_records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "expected", F.concat_ws(" ", "json_type", "field").isin(expected_pairs)
        )
    )
