"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from tests.odd_rides import make_edge_case_tables
from tests.support import FileStreamInput, read_tables, write_tables
from tripgauge.session import build_session
from tripgauge.storage import Location
from tripgauge.streaming.queries import StateSettings
from tripgauge.tables.warehouse import Warehouse


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared Spark session.

    Its time zone has a DST transition within the test data, which must not affect results.
    """
    session = build_session(
        "tripgauge tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return the path to a dataset with enough rides to train the models."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Write the sample tables plus hand-written edge-case rows and return the directory."""
    sample_tables = read_tables(sample_dir)
    edge_case_tables = make_edge_case_tables()
    tables = {
        name: rows + edge_case_tables[name] for name, rows in sample_tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def output_dir(tmp_path_factory):
    """Create a uniquely named output directory, which gives each test its own namespace."""
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse.open(
        spark, output_dir, state=StateSettings(partitions=2, on_disk=False)
    )


@pytest.fixture
def inbox(spark, tmp_path_factory):
    """Return a factory for streaming source directories that a test can add files to."""
    return lambda ddl: FileStreamInput(
        Location(spark, str(tmp_path_factory.mktemp("inbox"))), ddl
    )
