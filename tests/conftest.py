"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from isopleth.session import get_session
from tests import awkward_tables
from tests.support import make


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
    }
    session = get_session("isopleth tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return partial(make, spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample source tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small source tables with nulls, ties, duplicates and malformed text."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all(folder, seed=1)
    return str(folder)
