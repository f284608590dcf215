"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def period_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of ``width`` between the epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(width)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of units from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(unit))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
