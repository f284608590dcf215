"""Silver data quality: duplicates, invalid rows, missing trade ids and the effects of late data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.clock import utc_date
from candlemill.jobs.maintenance import (
    archive_old_trades,
    split_by_quality,
    write_deduplicated,
)
from candlemill.operators import silver
from candlemill.plans.moments import ARCHIVE_CUTOFFS
from candlemill.sources.archive import read_archive
from candlemill.sources.lakehouse import Lakehouse


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated Silver table, so the volume of resent trades is counted once."""
    table = Lakehouse.in_scratch(spark).silver_deduplicated
    write_deduplicated(_read_trades(spark, data_dir), table)
    return table.read().drop("commit_version")


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into clean and quarantine tables, and count the validation results per symbol."""
    lake = Lakehouse.in_scratch(spark)
    return split_by_quality(
        _read_trades(spark, data_dir), lake.silver_clean, lake.silver_quarantine
    )


def silver_archive_old_trades(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Archive old trades at each cutoff, then count the trades in both tables by date and symbol."""
    lake = Lakehouse.in_scratch(spark)
    lake.silver.append(_read_trades(spark, data_dir))
    for cutoff in cutoffs:
        archive_old_trades(lake.silver, lake.silver_archive, cutoff)
    recent_trades = lake.silver.read().withColumns(
        {"trade_date": utc_date("timestamp"), "store": F.lit("silver")}
    )
    return (
        recent_trades.unionByName(
            lake.silver_archive.read().withColumn("store", F.lit("archive"))
        )
        .groupBy("store", "trade_date", "symbol")
        .agg(
            F.count("*").alias("n_trades"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade id ranges missing from Silver so they can be backfilled."""
    return silver.trade_id_gaps(_read_trades(spark, data_dir))


def open_close_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose open or close would be wrong if trades were processed in arrival order."""
    return silver.find_order_sensitive_bars(_read_trades(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades each candidate watermark delay would have dropped, to help tune the watermark."""
    return silver.compute_watermark_losses(_read_trades(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of Silver ingestion lag."""
    return silver.compute_ingest_lag(_read_trades(spark, data_dir))


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "silver_trades")
