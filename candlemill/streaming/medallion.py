"""The medallion pipeline: feed frames to Bronze events, Silver trades and finalised Gold bars."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.clock import SECOND, add_duration
from candlemill.jobs.alerting import record_alerts
from candlemill.operators.bronze import decode_trades, to_silver
from candlemill.operators.frames import (
    parse_frames,
    filter_subscribed_symbols,
    filter_trade_events,
    rejected_frames,
    build_subscription_lookup,
    unwrap_frames,
)
from candlemill.operators.skew import repartition_small_scan
from candlemill.operators.status import market_status, status_alerts
from candlemill.schemas import SILVER_SCHEMA
from candlemill.sources.lakehouse import Lakehouse
from candlemill.sources.scratch import truncate_lineage
from candlemill.sources.tables import Table
from candlemill.sources.topics import (
    PART_COLUMN,
    StartingOffsets,
    Topic,
    split_batch_by_limit,
)
from candlemill.streaming.bars import GOLD_TRIGGER, start_final_bars
from candlemill.streaming.control import Streams
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER, start_foreach_batch

SILVER_TRIGGER = 5 * SECOND
BACKFILL_TRIGGER = 2 * SECOND
BACKFILL_RECORDS = 1000


def start_ingest(
    frames: DataFrame,
    topic: Topic,
    subscriptions: DataFrame,
    quarantine: Table,
    checkpoint: str,
    trigger: timedelta = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Publish the full trade events of subscribed symbols, and quarantine malformed frames."""
    subscription_lookup = build_subscription_lookup(subscriptions)

    def route_frames(batch: DataFrame, tag: str) -> None:
        # Parse once for both writes. Keep the raw payload only for rejected frames, so no text is cached twice.
        rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        parsed = (
            parse_frames(repartition_small_scan(batch))
            .withColumn("payload", rejected_payload)
            .persist()
        )
        try:
            quarantine.append(rejected_frames(parsed), tag)
            topic.publish(
                filter_subscribed_symbols(
                    filter_trade_events(unwrap_frames(parsed)), subscription_lookup
                ),
                tag,
            )
        finally:
            parsed.unpersist()

    return start_foreach_batch(frames, route_frames, checkpoint, trigger)


def start_silver(
    topic: Topic,
    silver: Table,
    checkpoint: str,
    starting_offsets: StartingOffsets = "latest",
    trigger: timedelta = SILVER_TRIGGER,
    max_records: int | None = None,
) -> StreamingQuery:
    """Append one typed trade to Silver per Bronze record, with the batch timestamp as ``ingested_at``."""
    silver.create(SILVER_SCHEMA)
    records = topic.stream(checkpoint, starting_offsets, max_records)
    timestamped = records.withColumn("ingested_at", F.current_timestamp())

    def append_trades(batch: DataFrame, tag: str) -> None:
        parts, n_parts = split_batch_by_limit(
            batch if max_records else repartition_small_scan(batch), max_records
        )
        trades = to_silver(decode_trades(parts), "ingested_at", PART_COLUMN)
        if n_parts == 1:
            silver.append(trades.drop(PART_COLUMN), tag)
        else:
            tags = [tag, *(f"{tag}.{part_index}" for part_index in range(1, n_parts))]
            silver.append_parts(trades, PART_COLUMN, tags, trigger)

    return start_foreach_batch(timestamped, append_trades, checkpoint, trigger)


def start_backfill(
    topic: Topic,
    silver: Table,
    checkpoint: str,
    max_records: int = BACKFILL_RECORDS,
    trigger: timedelta = BACKFILL_TRIGGER,
) -> StreamingQuery:
    """Backfill Silver from the earliest offsets, in batches small enough not to starve live queries."""
    return start_silver(topic, silver, checkpoint, "earliest", trigger, max_records)


def start_medallion(
    topic: Topic,
    lake: Lakehouse,
    starting_offsets: StartingOffsets = "latest",
    silver_trigger: timedelta = SILVER_TRIGGER,
    gold_trigger: timedelta = GOLD_TRIGGER,
    max_lead: timedelta | None = None,
) -> Streams:
    """Run the Bronze-to-Silver and Silver-to-Gold queries concurrently, coupled only by the Silver table.

    Missing tables are created. Both queries resume from existing checkpoints, including open bar state.
    ``max_lead`` excludes trades from Gold whose event time is more than this far ahead of their ingestion
    time; a single one could advance the watermark so far that all subsequent trades are dropped as late.
    """
    silver_query = start_silver(
        topic, lake.silver, lake.checkpoint("silver"), starting_offsets, silver_trigger
    )
    try:
        checkpoint = lake.checkpoint("gold")
        trades = lake.silver.stream(checkpoint)
        if max_lead is not None:
            trades = trades.filter(
                F.col("timestamp") <= add_duration("ingested_at", max_lead)
            )
        gold_query = start_final_bars(trades, lake.gold, checkpoint, gold_trigger)
    except BaseException:
        silver_query.stop()
        raise
    return Streams(silver_query, gold_query)


def catch_up_medallion(topic: Topic, lake: Lakehouse) -> None:
    """Run the Silver and Gold queries until all available records are processed, then stop them."""
    with start_medallion(
        topic, lake, "earliest", IMMEDIATE_TRIGGER, IMMEDIATE_TRIGGER
    ) as queries:
        queries.catch_up()


def run_frames_to_status(
    frames: DataFrame, subscriptions: DataFrame, topic: Topic, lake: Lakehouse
) -> DataFrame:
    """Process all available frames through every stage and return each subscribed symbol's status.

    Anomalous latest bars are recorded as alerts. A rerun resumes from the existing checkpoints.
    """
    checkpoint = lake.checkpoint("ingest")
    with Streams(
        start_ingest(frames, topic, subscriptions, lake.rejected_frames, checkpoint)
    ) as ingest:
        ingest.catch_up()
    catch_up_medallion(topic, lake)
    status = truncate_lineage(market_status(lake.gold.read(), subscriptions))
    record_alerts(lake.alerts, status_alerts(status))
    return status
