"""Fixtures for the shared Spark session and an empty lakehouse per test."""

import pytest

from candlemill.session import build_session
from candlemill.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            # Each of the many tiny state stores would otherwise preallocate megabytes of disk.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional-hour UTC offset and a DST change in March expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        default="sf0.01",
        help="the recorded archive's folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--odd-seed", default=7, type=int, help="the seed of the archive of odd rows"
    )
