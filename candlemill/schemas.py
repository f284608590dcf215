"""Declared schemas of the tables that Candlemill reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


BAR_KEY = ("symbol", "window_start")
BAR_PRICES = ("open", "high", "low", "close")
BAR_MEASURES = (*BAR_PRICES, "total_volume")

FRAMES_SCHEMA = build_schema(
    frame_id=LongType(),
    connection_id=LongType(),
    received_at=TimestampType(),
    payload=StringType(),
)

SUBSCRIPTIONS_SCHEMA = build_schema(
    connection_id=LongType(),
    subscribed_at=TimestampType(),
    symbol=StringType(),
)

BRONZE_SCHEMA = build_schema(
    partition_id=LongType(),
    record_offset=LongType(),
    appended_at=TimestampType(),
    payload=BinaryType(),
)

# Trade event fields that Silver needs: symbol, event time in epoch milliseconds, price, quantity,
# buyer-is-maker flag and trade id. The symbol must be a variant so non-string values can be detected.
TRADE_EVENT_SCHEMA = build_schema(
    s=VariantType(),
    E=LongType(),
    p=StringType(),
    q=StringType(),
    m=BooleanType(),
    t=LongType(),
)

TRADES_SCHEMA = build_schema(
    timestamp=TimestampType(),
    symbol=StringType(),
    price=DoubleType(),
    volume=DoubleType(),
    m=BooleanType(),
    trade_id=LongType(),
)

SILVER_SCHEMA = StructType(
    [*TRADES_SCHEMA, StructField("ingested_at", TimestampType())]
)

BARS_SCHEMA = build_schema(
    window_start=TimestampType(),
    symbol=StringType(),
    **dict.fromkeys(BAR_MEASURES, DoubleType()),
)

VERSIONED_BARS_SCHEMA = StructType(
    [*BARS_SCHEMA, StructField("commit_version", LongType())]
)

COMMITS_SCHEMA = build_schema(
    commit_version=LongType(),
    committed_at=TimestampType(),
    commit_kind=StringType(),
)

ALERTS_SCHEMA = build_schema(
    symbol=StringType(),
    window_start=TimestampType(),
    price=DoubleType(),
    status=StringType(),
    message=StringType(),
)

REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    endpoint=StringType(),
    symbol=StringType(),
    commit_version=LongType(),
)

RESPONSES_SCHEMA = build_schema(
    response_id=LongType(),
    viewer_id=LongType(),
    received_at=TimestampType(),
    symbol=StringType(),
    http_status=IntegerType(),
    payload=StringType(),
)

LABELS_SCHEMA = build_schema(
    label_id=LongType(),
    symbol=StringType(),
    window_start=TimestampType(),
    is_incident=BooleanType(),
    reviewed_at=TimestampType(),
)
