"""Fixtures that load the recorded corpus and reduce shuffle partitions for operators that run many small jobs."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_recorded_data_dir


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 3)
    yield
    spark.conf.set(conf_key, original_value)


@pytest.fixture(scope="session")
def corpus_dir():
    return get_recorded_data_dir("sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the recorded texts keyed by document id."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
