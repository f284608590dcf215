"""Idempotent jobs that rebuild, repair and clean up the Silver and Gold tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.clock import MINUTE, utc_date
from candlemill.operators.bars import current_bars, build_ohlcv_bars
from candlemill.operators.bronze import decode_trades, to_silver
from candlemill.operators.gold import measures_match
from candlemill.operators.silver import (
    TRADE_KEY,
    deduplicate,
    deduplicate_trades,
    has_trade_key,
    count_verdicts,
    with_verdict,
)
from candlemill.operators.skew import join_lookup, repartition_small_scan
from candlemill.sources.scratch import truncate_lineage
from candlemill.sources.tables import BarTable, Table

_RECORD_ORDER = ("appended_at", "partition_id", "record_offset")


def rebuild(
    records: DataFrame, silver: Table, gold: BarTable, width: timedelta = MINUTE
) -> None:
    """Overwrite Silver and Gold from Bronze records. No watermark applies, so late trades and open bars are included."""
    silver.replace(_to_silver_rows(records))
    gold.replace(build_ohlcv_bars(silver.read(), width))


def replay_into_silver(records: DataFrame, silver: Table, quarantine: Table) -> int:
    """Insert trades missing from Silver, for example after a lost checkpoint, and return the new version.

    Duplicates resolve to the earliest appended record. Records without a symbol or trade ID have
    no join key, so ``quarantine`` is overwritten with them, including their payloads and offsets.
    """
    decoded = _to_silver_rows(records, *schemas.BRONZE_SCHEMA.names)
    decoded = truncate_lineage(
        decoded.withColumn("payload", F.when(~has_trade_key(), F.col("payload")))
    )
    quarantine.replace(
        decoded.filter(~has_trade_key()).select(schemas.BRONZE_SCHEMA.names)
    )

    # Silver may be much larger than the topic, so shuffle only the IDs within the replayed ranges.
    id_ranges = decoded.groupBy("symbol").agg(
        F.min("trade_id").alias("first"), F.max("trade_id").alias("last")
    )
    silver_keys = join_lookup(silver.read().select(*TRADE_KEY), id_ranges, ["symbol"])
    existing_keys = (
        silver_keys.filter("trade_id BETWEEN first AND last")
        .select(*TRADE_KEY)
        .distinct()
    )
    trades = deduplicate_trades(decoded.drop("payload"), _RECORD_ORDER)
    return silver.append(
        trades.join(existing_keys, list(TRADE_KEY), "left_anti").select(
            schemas.SILVER_SCHEMA.names
        )
    )


def _to_silver_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert Bronze records to Silver rows, using append time as ingestion time so reruns are deterministic."""
    decoded = decode_trades(repartition_small_scan(records)).withColumn(
        "ingested_at", F.col("appended_at")
    )
    return to_silver(decoded, "ingested_at", *extra_cols)


def write_deduplicated(trades: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the first occurrence of each trade, so duplicates do not inflate volume."""
    target.replace(deduplicate(trades.select(schemas.SILVER_SCHEMA.names)))


def split_by_quality(trades: DataFrame, clean: Table, quarantine: Table) -> DataFrame:
    """Overwrite ``clean`` with valid trades and ``quarantine`` with the rest; return row counts per verdict."""
    validated = with_verdict(trades)
    is_valid = F.col("verdict") == "ok"
    clean.replace(validated.filter(is_valid).drop("verdict"))
    quarantine.replace(validated.filter(~is_valid))
    written = (
        clean.read().withColumn("verdict", F.lit("ok")).unionByName(quarantine.read())
    )
    return count_verdicts(written)


def repair_gold(gold: BarTable, trades: DataFrame) -> DataFrame:
    """Upsert the trades' minute bars by symbol and window as one new version, with null-safe key matching.

    From that version on, each of these bars has exactly one row. Only new, changed or duplicated bars
    are written. Returns the merged table with each bar's ``action``: updated, inserted or kept.
    """
    key = F.struct(*schemas.BAR_KEY).alias("key")
    measures = F.struct(*schemas.BAR_MEASURES)
    existing_bars = (
        gold.read()
        .groupBy(key)
        .agg(
            F.max_by(measures, "commit_version").alias("stored"),
            F.count("*").alias("n_rows"),
        )
    )
    rebuilt_bars = build_ohlcv_bars(trades).select(key, measures.alias("rebuilt"))
    candidates = truncate_lineage(rebuilt_bars.join(existing_bars, "key", "left"))
    is_unchanged = F.col("n_rows").eqNullSafe(1) & measures_match(
        F.col("stored"), F.col("rebuilt")
    )
    version = gold.merge(
        candidates.filter(~is_unchanged)
        .select("key.*", "rebuilt.*")
        .select(schemas.BARS_SCHEMA.names)
    )

    action = F.when(F.isnull("n_rows"), "inserted").otherwise("updated")
    actions = candidates.select("key", action.alias("action"))
    merged = current_bars(gold.read(version)).select(*schemas.BARS_SCHEMA.names, key)
    return merged.join(actions, "key", "left").drop("key").fillna("kept", ["action"])


def archive_old_trades(silver: Table, archive: Table, cutoff: datetime) -> None:
    """Move trades ingested before ``cutoff`` to the archive, adding a UTC ``trade_date`` column.

    Rows are appended to the archive first, then removed from Silver. Both commits share a tag,
    so a run interrupted between them is detected and completed before any more rows are archived.
    """
    last_archive_commit = next(
        (commit for commit in reversed(archive.log()) if commit.tag), None
    )
    if last_archive_commit and all(
        commit.tag != last_archive_commit.tag for commit in silver.log()
    ):
        trades = silver.read().drop("commit_version")
        archived_trades = archive.added_by(last_archive_commit.version).to(
            trades.schema
        )
        silver.replace(trades.exceptAll(archived_trades), last_archive_commit.tag)

    version = silver.create().latest_version()
    trades = silver.read(version)
    tag = f"archived-from-{version}"
    is_old = F.coalesce(F.col("ingested_at") < cutoff, F.lit(False))
    old_trades = (
        trades.filter(is_old)
        .drop("commit_version")
        .withColumn("trade_date", utc_date("timestamp"))
    )
    archive.create(old_trades.schema)
    if not old_trades.isEmpty():
        archive.append(old_trades, tag, merge_schema=True)
        silver.replace(trades.filter(~is_old), tag, based_on=version)


def compact_history(gold: BarTable, version: int) -> None:
    """Compact all commits up to ``version`` into one, keeping only the latest row for each bar."""
    if version > gold.oldest_version():
        gold.compact(version, current_bars(gold.read(version)))


def compact_files(table: Table, version: int) -> None:
    """Compact all commits up to ``version`` into one with the same rows in fewer files."""
    if version > table.oldest_version():
        table.compact(version, table.read(version))
