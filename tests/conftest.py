"""Shared fixtures for the Spark session and test input directories."""

import os

import pytest

from tests.support.inputs import AppendableTopic, LandingDirectory, write_table
from tests.support.odd_tables import generate_edge_case_rows
from weirflow.schemas import SOURCE_TABLE_SCHEMAS
from weirflow.session import build_session
from weirflow.streaming.runs import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("weirflow-tests", "local[*]", spark_conf, log_level="OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_tables():
    """Directory of captured tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Directory of tables with enough rows to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Directory of small synthetic tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd tables")
    for name, rows in generate_edge_case_rows().items():
        write_table(data_dir / f"{name}.parquet", rows, SOURCE_TABLE_SCHEMAS[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Directory in which every source table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SOURCE_TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Order topic that the test publishes messages to."""
    return AppendableTopic(tmp_path / "orders")


@pytest.fixture
def landing(tmp_path):
    """Landing directory that the test adds input files to."""
    return LandingDirectory(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(tmp_path):
    """Stream runner that processes all available input and then stops."""
    return StreamRun(str(tmp_path / "checkpoint"), state_partitions=2)
