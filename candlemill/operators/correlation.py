"""Find and cluster symbols with correlated minute returns."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import comovement
from candlemill.operators.components import find_connected_components
from candlemill.operators.indicators import get_valid_closes, compute_minute_returns
from candlemill.operators.skew import repartition_and_group
from candlemill.sources.scratch import truncate_lineage

MIN_COMMON_MINUTES = 20
MIN_CORRELATION = 0.7

# One day of returns for a block of symbols is a matrix of about 3 MB.
SYMBOLS_PER_BLOCK = 256

_SUMS_SCHEMA = "block_a int, block_b int, symbols_a array<string>, symbols_b array<string>, sums binary"
_PAIRS_SCHEMA = "symbol_a string, symbol_b string, n_minutes bigint, correlation double"


def correlated_pairs(
    bars: DataFrame,
    min_minutes: int = MIN_COMMON_MINUTES,
    min_correlation: float = MIN_CORRELATION,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return every pair of symbols whose returns are correlated over their common minutes.

    The result is exact, but only pairs that meet the thresholds are materialised as rows. Symbols are
    hashed into blocks, each block pair's daily partial sums are computed as a matrix product, and a
    second stage aggregates them across days.
    """
    n_symbols = bars.agg(F.approx_count_distinct("symbol")).first()[0]
    n_blocks = max(1, math.ceil(n_symbols / symbols_per_block))
    series = (
        compute_minute_returns(bars)
        .groupBy("symbol", "day")
        .agg(F.collect_list(F.struct("minute", "log_return")).alias("moves"))
        .withColumn("block", F.pmod(F.hash("symbol"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select(
            F.least("block", "partner").alias("block_a"),
            F.greatest("block", "partner").alias("block_b"),
            "day",
            "symbol",
            "block",
            F.col("moves.minute").alias("minutes"),
            F.col("moves.log_return").alias("returns"),
        )
    )

    def find_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield comovement.find_correlated_pairs(
            batches, key[0] == key[1], min_minutes, min_correlation
        )

    daily_groups = repartition_and_group(series, "block_a", "block_b", "day")
    partial_sums = daily_groups.applyInArrow(comovement.span_sums, _SUMS_SCHEMA)
    return partial_sums.groupBy("block_a", "block_b").applyInArrow(
        find_pairs, _PAIRS_SCHEMA
    )


def cluster_correlated_symbols(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cluster symbols by the connected components of ``pairs``, naming each after its minimum symbol."""
    edges = truncate_lineage(pairs.select("symbol_b", "symbol_a").toDF("node", "lower"))
    endpoints = edges.select(F.explode(F.array("node", "lower")), F.lit(1))
    members = (
        get_valid_closes(bars)
        .select("symbol", F.lit(0).alias("links"))
        .union(endpoints)
        .groupBy("symbol")
        .agg(F.sum("links").alias("n_links"))
        .join(
            find_connected_components(edges).withColumnRenamed("node", "symbol"),
            "symbol",
            "left",
        )
        .withColumn("cluster_symbol", F.coalesce("lower", "symbol"))
    )
    members = truncate_lineage(members)
    sizes = members.groupBy("cluster_symbol").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, "cluster_symbol").select(
        "symbol", "cluster_symbol", "cluster_size", "n_links"
    )
