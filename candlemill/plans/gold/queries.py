"""Versioning, maintenance and data quality queries for the Gold table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs.maintenance import compact_history, repair_gold
from candlemill.operators import gold as health
from candlemill.operators import versions
from candlemill.operators.bars import build_ohlcv_bars
from candlemill.plans.moments import CUTOFF
from candlemill.sources.archive import (
    create_empty_df,
    read_archive,
    read_archive_or_empty,
)
from candlemill.sources.lakehouse import Lakehouse


def latest_gold_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version available for time travel, or 0 and an error if the table is missing."""
    return versions.latest_version(
        read_archive_or_empty(spark, data_dir, "gold_commits")
    )


def gold_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every version so that users can choose one for time travel."""
    return versions.build_commit_history(
        _commits(spark, data_dir), _read_bars(spark, data_dir)
    )


def gold_snapshot_at_version(
    spark: SparkSession, data_dir: str, before: datetime = CUTOFF
) -> DataFrame:
    """Store the bars as a versioned table and read it as of the last commit before the cutoff."""
    commits = _commits(spark, data_dir)
    gold = Lakehouse.in_scratch(spark).gold.import_history(
        _read_bars(spark, data_dir), commits
    )
    version = versions.get_version_before(commits, before)
    return (
        create_empty_df(spark, schemas.VERSIONED_BARS_SCHEMA)
        if version is None
        else gold.read(version)
    )


def gold_version_diff(
    spark: SparkSession, data_dir: str, before: datetime = CUTOFF
) -> DataFrame:
    """Return the bars added or changed since the last commit before the cutoff."""
    version = versions.get_version_before(_commits(spark, data_dir), before)
    return versions.get_changes_since_version(_read_bars(spark, data_dir), version)


def gold_compact_history(
    spark: SparkSession, data_dir: str, before: datetime = CUTOFF
) -> DataFrame:
    """Compact the commits before the cutoff into one base version and return the full table."""
    commits = _commits(spark, data_dir)
    gold = Lakehouse.in_scratch(spark).gold.import_history(
        _read_bars(spark, data_dir), commits
    )
    version = versions.get_version_before(commits, before)
    if version is not None:
        compact_history(gold, version)
    return gold.read()


def gold_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars with schema evolution, adding a ``trade_count`` column that is null for existing rows."""
    gold = Lakehouse.in_scratch(spark).gold.import_history(_read_bars(spark, data_dir))
    new_bars = build_ohlcv_bars(
        read_archive(spark, data_dir, "silver_trades"), trade_count=F.count("*")
    )
    gold.append(new_bars, merge_schema=True)
    return gold.read().drop("commit_version")


def gold_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars rebuilt from Silver into Gold and return every bar with its merge outcome."""
    gold = Lakehouse.in_scratch(spark).gold.import_history(_read_bars(spark, data_dir))
    return repair_gold(gold, read_archive(spark, data_dir, "silver_trades"))


def gold_bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that violate a validation rule."""
    return health.find_rule_violations(_read_bars(spark, data_dir))


def gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bar completeness, staleness and commit latency per symbol."""
    return health.compute_freshness(
        _read_bars(spark, data_dir), _commits(spark, data_dir)
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold bars against Silver trades per symbol and date to show whether Gold needs repair."""
    return health.reconcile(
        _read_bars(spark, data_dir), read_archive(spark, data_dir, "silver_trades")
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Silver and Gold tables retained from an earlier run."""
    return health.reconcile(
        *(
            read_archive(spark, data_dir, name)
            for name in ("audit_bars", "audit_trades")
        )
    )


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "gold_bars")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "gold_commits")
