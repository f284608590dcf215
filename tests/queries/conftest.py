"""Fixtures providing test archives and the results of running the built-in queries on them."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from candlemill.plans.catalog import discover_queries, expand_sql
from tests.odd_archive import make_edge_case_tables, write_archive
from tests.support import open_duckdb, get_recorded_data_dir, records


@pytest.fixture(scope="session", params=["recorded", "odd", "empty"])
def archive(request, tmp_path_factory):
    options = request.config.option
    if request.param == "recorded":
        return get_recorded_data_dir(options.archive)
    tables = make_edge_case_tables(options.odd_seed) if request.param == "odd" else {}
    return write_archive(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="session")
def result_of(request, spark, archive):
    """Yield a function that takes a query name and returns its result on the archive.

    Queries whose names appear in the selected tests' names are submitted up front and run concurrently.
    """
    queries = discover_queries()
    with ThreadPoolExecutor(5) as pool:

        @cache
        def submit_query(name):
            return pool.submit(lambda: queries[name](spark, archive).toArrow())

        for name in queries:
            if any(
                name in item.name
                for item in request.session.items
                if "result_of" in item.fixturenames
            ):
                submit_query(name)
        yield lambda name: submit_query(name).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sql(archive):
    """Return a cached function that runs DuckDB SQL on the archive and returns the rows."""
    connection = open_duckdb(archive)
    return cache(
        lambda query: records(connection.sql(expand_sql(query)).to_arrow_table())
    )
