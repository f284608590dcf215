"""Skew-resistant window operations that avoid processing an entire series in one task.

``Window.partitionBy("symbol")`` sends a symbol's entire history to a single task, and one symbol may
account for a third of all rows. This module splits each series into ordered blocks instead:

* :func:`with_running_aggregates` supports unbounded lookback. Each block is aggregated to one row,
  these rows are accumulated, and each block is seeded with the aggregate of all preceding blocks.
* :func:`split_into_overlapping_blocks` supports bounded lookback and lookahead by replicating rows
  near a block boundary into the adjacent block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.numbers import floor_div
from candlemill.session import get_shuffle_partitions


@dataclass(frozen=True)
class SeriesSpec:
    """Specification of a series: rows partitioned by ``keys`` and sorted ascending by ``order``.

    ``blocks`` subdivide a series, from coarsest to finest. Block numbers must be non-decreasing in sort
    order. A task processes the rows of one finest-level block, or one summary per child of a coarser block.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that includes the current row if ``inclusive`` is set.

    ``fold`` must ignore nulls and be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    ``finish`` converts the result of ``fold`` back into a value, for example by trimming a collected list.
    """

    fold: Callable[[Column], Column]
    value: Column
    inclusive: bool = True
    finish: Callable[[Column], Column] = lambda result: result

    def of_group(self, name: str) -> Column:
        """Aggregate the column ``name`` over a group."""
        return self.finish(self.fold(F.col(name))).alias(name)

    def so_far(self, name: str, window: WindowSpec) -> Column:
        """Aggregate the column ``name`` cumulatively over an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.finish(self.fold(F.col(name)).over(frame))


def with_running_aggregates(
    rows: DataFrame, series: SeriesSpec, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, accumulated from the start of each series."""
    rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not series.blocks:
        window = Window.partitionBy(*series.keys).orderBy(*series.order)
        return rows.withColumns(
            {name: agg.so_far(name, window) for name, agg in aggregates.items()}
        )

    level_cols = [f"_level_{depth}" for depth in range(len(series.blocks))]
    blocked = rows.withColumns(dict(zip(level_cols, series.blocks)))
    # The leading hash does not affect grouping, but lets Spark compare blocks by a single value when sorting.
    block_keys = [F.xxhash64(*series.keys, *level_cols), *series.keys, *level_cols]
    block_summaries = blocked.groupBy(*block_keys).agg(
        *(agg.of_group(name) for name, agg in aggregates.items())
    )
    carryovers = with_running_aggregates(
        block_summaries.select(*series.keys, *level_cols, *aggregates),
        SeriesSpec(
            series.keys, level_cols[-1:], [F.col(level) for level in level_cols[:-1]]
        ),
        **{
            name: replace(agg, value=F.col(name), inclusive=False)
            for name, agg in aggregates.items()
        },
    )
    # Union each block's carry-over in as an extra first row to avoid joining on a hot key.
    window = Window.partitionBy(*block_keys).orderBy("_is_row", *series.order)
    return (
        blocked.withColumn("_is_row", F.lit(True))
        .unionByName(
            carryovers.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: agg.so_far(name, window) for name, agg in aggregates.items()}
        )
        .filter("_is_row")
        .select(rows.columns)
    )


def with_previous_row(rows: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's order columns and ``columns``, or null if there is none."""
    row_struct = F.struct(*series.order, *columns)
    return with_running_aggregates(
        rows, series, previous=RunningAggregate(F.max, row_struct, inclusive=False)
    )


def as_of(
    probes: DataFrame,
    history: DataFrame,
    series: SeriesSpec,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """As-of join each probe row to the aggregates of the ``history`` rows at or before its position.

    Both inputs must use the same series column names. Probes with a null key or position get nulls. Results
    are computed once per position and probe salt, which spreads the join for a hot key across many tasks.
    """
    join_keys = [*series.keys, *series.order]
    n_salts = get_shuffle_partitions(probes.sparkSession)
    salted_probes = probes.withColumn("_salt", F.pmod(F.hash(*probes.columns), n_salts))
    combined = (
        history.select(
            *join_keys, *(agg.value.alias(name) for name, agg in aggregates.items())
        )
        .unionByName(
            salted_probes.select(*join_keys, "_salt"), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys, "_salt")
        .agg(*(agg.of_group(name) for name, agg in aggregates.items()))
    )
    # History rows have a null salt, so they sort before probes at the same position.
    salted_series = replace(series, order=[*series.order, "_salt"])
    merge_aggregates = {
        name: replace(agg, value=F.col(name)) for name, agg in aggregates.items()
    }
    as_of_values = with_running_aggregates(combined, salted_series, **merge_aggregates)
    return salted_probes.join(as_of_values, [*join_keys, "_salt"], "left").drop("_salt")


def split_into_overlapping_blocks(
    rows: DataFrame, position: Column, size: int, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Split rows into blocks of ``size`` positions, replicating rows needed for lookback and lookahead.

    Adds ``block`` and ``is_own``. A window partitioned by block can look ``behind`` and ``ahead`` that many
    positions from any row where ``is_own`` is true. The other rows are replicas; drop them afterwards.
    """
    target_blocks = F.sequence(
        floor_div(position - ahead, size), floor_div(position + behind, size)
    )
    blocked = rows.withColumn("block", F.explode(target_blocks))
    return blocked.withColumn("is_own", F.col("block") == floor_div(position, size))


def get_first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def get_last_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key, with a 1-based row number in ``seq``, oldest first."""
    latest_rows = get_first_n_per_key(
        rows, keys, [F.desc(name) for name in order_by], n
    )
    row_count = F.max("place").over(Window.partitionBy(*keys))
    return latest_rows.withColumn("seq", row_count - F.col("place") + 1).drop("place")
