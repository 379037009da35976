import os
from pathlib import Path

import pytest

from ratesmith.operators.ordering import MAX_UNPARTITIONED_ROWS_SETTING
from ratesmith.session import build_session
from tests.awkward_tables import write_edge_case_tables

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of short queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def many_buckets(spark):
    """Force ordered computations to use the partitioned code path for large tables, regardless of input size."""
    spark.conf.set(MAX_UNPARTITIONED_ROWS_SETTING, "0")
    yield
    spark.conf.unset(MAX_UNPARTITIONED_ROWS_SETTING)
