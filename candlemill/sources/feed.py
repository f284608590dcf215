"""Ingest job inputs: frames that a socket client writes to a landing folder, and the symbols to ingest."""

from collections.abc import Iterable
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.sources.folders import create_file_stream_reader

FrameFormat = Literal["parquet", "text"]


def stream_frames(
    spark: SparkSession, path: str, frame_format: FrameFormat = "parquet"
) -> DataFrame:
    """Stream frames from a folder of Parquet (``schemas.FRAMES_SCHEMA``) or text (one frame per line) files."""
    reader = create_file_stream_reader(spark).option("recursiveFileLookup", True)
    if frame_format == "parquet":
        return reader.schema(schemas.FRAMES_SCHEMA).parquet(path)
    return (
        reader.text(path)
        .select(F.current_timestamp(), "value")
        .toDF("received_at", "payload")
    )


def create_symbols_df(spark: SparkSession, symbols: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single ``symbol`` column from a short list of symbols."""
    return spark.createDataFrame(pa.table({"symbol": pa.array(symbols, pa.string())}))
