"""Numeric predicates and arithmetic that handle null, NaN and infinite values."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*col_names: str) -> Column:
    """Check that all given columns are finite. Spark orders NaN above infinity, so NaN also fails."""
    return reduce(
        and_, [F.isnotnull(name) & (F.abs(name) < math.inf) for name in col_names]
    )


def is_positive(*col_names: str) -> Column:
    """Check that all given columns are finite and positive. Supports Parquet predicate pushdown."""
    predicates = [
        F.isnotnull(name) & (F.col(name) > 0) & (F.col(name) < math.inf)
        for name in col_names
    ]
    return reduce(and_, predicates)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards positive infinity."""
    return -floor_div(-value, divisor)
