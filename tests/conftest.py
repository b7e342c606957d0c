"""Fixtures shared by all tests."""

import os

import pytest

from clickmere.lakehouse import Lakehouse
from clickmere.schemas import INPUT_SCHEMAS
from clickmere.session import build_session
from tests.rows import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any implicit UTC assumptions."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""
    return lambda schema, rows: make_frame(
        spark, INPUT_SCHEMAS.get(schema, schema), rows
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config; restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs are distributed like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
