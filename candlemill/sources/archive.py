"""Readers for archived market data, stored as one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.folders import Folder, create_file_stream_reader

ARCHIVE_SCHEMAS = {
    "feed_frames": schemas.FRAMES_SCHEMA,
    "feed_subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
    "bronze_records": schemas.BRONZE_SCHEMA,
    "silver_trades": schemas.SILVER_SCHEMA,
    "gold_bars": schemas.VERSIONED_BARS_SCHEMA,
    "gold_commits": schemas.COMMITS_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
    "status_responses": schemas.RESPONSES_SCHEMA,
    "bar_labels": schemas.LABELS_SCHEMA,
    "audit_trades": schemas.SILVER_SCHEMA,
    "audit_bars": schemas.VERSIONED_BARS_SCHEMA,
}


def archive_path(data_dir: str, name: str) -> str:
    """Return the path of an archived table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(
        archive_path(data_dir, name)
    )


def read_archive_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table, or return an empty DataFrame if it is missing. Other errors propagate."""
    if Folder(spark, archive_path(data_dir, name)).exists():
        return read_archive(spark, data_dir, name)
    return create_empty_df(spark, ARCHIVE_SCHEMAS[name])


def stream_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table as a stream whose rows all arrive in the first micro-batch."""
    reader = create_file_stream_reader(spark).schema(ARCHIVE_SCHEMAS[name])
    return reader.parquet(archive_path(data_dir, name), recursiveFileLookup=True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)
