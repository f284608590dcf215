"""Predefined queries over an archive of recorded market data.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or run streams use
a scratch lakehouse and read their results back from it, so they never modify the archive. A ``.sql``
file next to a query holds the equivalent DuckDB SQL, used as an independent cross-check.
"""
