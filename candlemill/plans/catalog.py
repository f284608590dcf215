"""Discovery of the predefined queries and the reference SQL used to cross-check them."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from candlemill import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    queries = {}
    for package in (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ):
        module = import_module(f"{plans.__name__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_duckdb_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL for a query, or return None if it has no SQL equivalent.

    The SQL expects the archive tables to be registered as views and the time zone to be UTC.
    """
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return expand_sql(sql_file.read_text()) if sql_file.is_file() else None


def expand_sql(template: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the subquery in ``shared/name.sql``."""

    def load_subquery(match: re.Match) -> str:
        sql_file = resources.files(plans) / "shared" / f"{match[1]}.sql"
        return f"(\n{expand_sql(sql_file.read_text())})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, template)
