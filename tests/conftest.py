import os
from pathlib import Path

import pytest

from pledgelake.session import create_session
from pledgelake.sources.warehouse import Warehouse
from tests.odd_inputs import make_edge_case_tables, write_inputs

# Query planning dominates on small tables, so the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries failed tasks, as a cluster would.

    Uses a time zone with daylight saving time to expose any dependence on the session time zone.
    """
    session = create_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """A function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    """A sample with ten times as many rows, for models that need more data to be evaluated."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """The input directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
