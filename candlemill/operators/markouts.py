"""Markouts: price movement at fixed horizons after taker buys and sells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.clock import SECOND, to_micros
from candlemill.operators.ordered import split_into_overlapping_blocks
from candlemill.operators.skew import find_skewed_groups

MARKOUT_SECONDS = (5, 60, 300)

_BLOCK_KEYS = ("block", "symbol")


def markouts(
    trades: DataFrame, horizon_seconds: Sequence[int] = MARKOUT_SECONDS
) -> DataFrame:
    """Compute markout statistics from valid trades, per symbol, taker side and horizon.

    The markout price is that of the symbol's last trade within the horizon. Trades with no later trade
    within a horizon are excluded from that horizon.
    """
    lots = _build_lot_blocks(trades, reach=to_micros(max(horizon_seconds) * SECOND))
    side = F.when(F.col("m"), "sell").when(~F.col("m"), "buy").otherwise("unknown")
    price = F.col("price")
    later_price = F.col("later_price")
    trade_count = F.col("copies")
    return (
        _with_later_prices(lots, horizon_seconds)
        .groupBy("symbol", side.alias("side"), "horizon_seconds")
        .agg(
            F.sum(trade_count).alias("n_trades"),
            F.sum(F.when(later_price > price, trade_count).otherwise(0)).alias("n_up"),
            F.sum(F.when(later_price < price, trade_count).otherwise(0)).alias(
                "n_down"
            ),
            (F.sum(later_price / price * trade_count) / F.sum(trade_count)).alias(
                "mean_ratio"
            ),
        )
    )


def _build_lot_blocks(trades: DataFrame, reach: int) -> DataFrame:
    """Aggregate trades into lots and split them into time blocks with ``reach`` microseconds of lookahead.

    A lot groups trades with the same symbol, timestamp, price and side. The lots of a skewed block are
    salted across several partitions. The block's last trade at each timestamp is replicated to every
    partition, so no other rows are needed from the other partitions.
    """

    def assign_blocks(rows: DataFrame) -> DataFrame:
        return split_into_overlapping_blocks(
            rows, F.col("moment"), 3 * reach, ahead=reach
        )

    trades = trades.withColumn("moment", F.unix_micros("timestamp"))
    by_lot = trades.groupBy("symbol", "moment", "price", "m")
    lots = assign_blocks(
        by_lot.agg(F.max("trade_id").alias("trade_id"), F.count("*").alias("copies"))
    )
    skewed_blocks = find_skewed_groups(assign_blocks(trades), _BLOCK_KEYS)
    if skewed_blocks is None:
        return lots.withColumn("part", F.lit(0))

    last_trades = (
        skewed_blocks.join_to(assign_blocks(trades))
        .groupBy(*_BLOCK_KEYS, "n_parts", "moment")
        .agg(F.max(F.struct("trade_id", "price")).alias("last"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .select(*_BLOCK_KEYS, "part", "moment", "last.*", F.lit(False).alias("is_own"))
    )
    return (
        skewed_blocks.join_to(lots, "left")
        .filter(F.col("is_own") | F.isnull("n_parts"))
        .withColumn("part", F.pmod(F.hash("moment", "price"), "n_parts"))
        .unionByName(last_trades, allowMissingColumns=True)
    )


def _with_later_prices(lots: DataFrame, horizon_seconds: Sequence[int]) -> DataFrame:
    """Return one row per lot and horizon that has a ``later_price``, excluding replicated rows.

    To avoid a range join, each partition of a block is sorted once and scanned with an expanding window
    frame that ends one horizon after the current lot.
    """
    partition_window = Window.partitionBy(*_BLOCK_KEYS, "part")
    next_time = F.lead("moment").over(
        partition_window.orderBy("moment", "trade_id", "price")
    )

    def build_markout_struct(seconds: int) -> Column:
        frame = partition_window.orderBy("moment").rangeBetween(
            Window.unboundedPreceding, to_micros(seconds * SECOND)
        )
        has_later_trade = F.max("moment").over(frame) > F.col("moment")
        later_price = F.when(
            has_later_trade, F.last("last_of_moment", ignorenulls=True).over(frame)
        )
        return F.struct(
            F.lit(seconds).alias("horizon_seconds"), later_price.alias("later_price")
        )

    return (
        lots.withColumn(
            "last_of_moment",
            F.when(~next_time.eqNullSafe(F.col("moment")), F.col("price")),
        )
        .withColumn("outlooks", F.array(*map(build_markout_struct, horizon_seconds)))
        .filter("is_own")
        .select(*lots.columns, F.inline("outlooks"))
        .filter(F.isnotnull("later_price"))
    )
