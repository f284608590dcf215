"""Array column expressions that remain efficient on long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Aggregate every prefix of an integer array with ``merge``, starting from 0 for the empty prefix.

    Each result builds on a chunk subtotal, which keeps the cost well below quadratic.
    """

    def reduce_slice(
        items: Column, start: Column, length: Column, initial: Column
    ) -> Column:
        return F.aggregate(
            F.slice(items, start + 1, length), initial, lambda acc, x: merge(acc, x)
        )

    def scan(items: Column) -> Column:
        step = (F.sqrt(F.size(items)) + 1).cast("int")
        subtotals = F.transform(
            index_range(step), lambda i: reduce_slice(items, i * step, step, F.lit(0))
        )
        running_totals = let(
            subtotals,
            lambda totals: F.transform(
                index_range(step), lambda i: reduce_slice(totals, F.lit(0), i, F.lit(0))
            ),
        )

        def reduce_prefix(length: Column, totals: Column) -> Column:
            return reduce_slice(
                items,
                length - length % step,
                length % step,
                totals[(length / step).cast("int")],
            )

        return let(
            running_totals,
            lambda totals: F.transform(
                index_range(F.size(items) + 1), lambda n: reduce_prefix(n, totals)
            ),
        )

    return let(values, scan)
