"""Test data builders and assertion helpers with floating-point tolerance."""

import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.archive import ARCHIVE_SCHEMAS, archive_path

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def get_recorded_data_dir(name):
    """Return the directory of the named recorded dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(seconds=0, minutes=0, days=0):
    """Return the timestamp at the given offset from ``BASE_TIMESTAMP`` (midnight UTC)."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds, minutes=minutes, days=days)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def trade(
    second, price, trade_id=None, symbol="AAA", volume=1.0, m=False, ingested=None
):
    """Build a Silver row. Times are seconds after midnight; ingestion time defaults to event time."""
    timestamp = None if second is None else timestamp_at(second)
    return (
        timestamp,
        symbol,
        price,
        volume,
        m,
        trade_id,
        timestamp_at(second or 0 if ingested is None else ingested),
    )


def bar(minute, close, symbol="AAA", volume=1.0, version=1, **prices):
    """Build a Gold row. Open, high and low default to the close price."""
    open_high_low = (prices.get(name, close) for name in ("open", "high", "low"))
    return timestamp_at(minutes=minute), symbol, *open_high_low, close, volume, version


def event(second, price, trade_id=None, symbol="AAA", **overrides):
    """Build a trade event in the feed's JSON format; ``overrides`` replaces or adds keys."""
    payload = {
        "e": "trade",
        "E": round(timestamp_at(second).timestamp() * 1000),
        "s": symbol,
        "t": trade_id,
    }
    return json.dumps({**payload, "p": str(price), "q": "1", "m": False, **overrides})


def create_events_df(spark, payloads):
    return table(spark, "event string", [(payload,) for payload in payloads])


def create_trades_df(spark, rows):
    return table(spark, schemas.SILVER_SCHEMA, rows)


def create_bars_df(spark, rows):
    return table(spark, schemas.VERSIONED_BARS_SCHEMA, rows)


def records(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    rows = [tuple(row[name] for name in columns or row) for row in records(result)]
    return sorted(rows, key=_sort_key)


def collect_by_key(result, *key_columns):
    """Collect rows into a dict keyed by ``key_columns``, asserting that keys are unique."""
    rows = records(result)
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if key_columns[1:]
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_rows(result, expected, *columns):
    """Assert that the result matches the expected tuples, ignoring order. Null and NaN are distinct."""
    actual = collect_tuples(result, *columns)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:9]}"


def get_physical_plan(df):
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def open_duckdb(data_dir):
    """Open an in-memory DuckDB connection with the archive tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_SCHEMAS:
        path = archive_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, int | float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(row):
    """Sort by non-numeric values first so that floating-point error rarely affects row order."""
    numeric, non_numeric = [], []
    for value in row:
        is_number = isinstance(value, int | float) and not math.isnan(value)
        numeric.append(float(f"{value:.12g}") if is_number else 0)
        non_numeric.append("" if is_number else str(value))
    return non_numeric, numeric
