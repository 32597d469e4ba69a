"""Shared fixtures: one local Spark session and DuckDB views of the inputs.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` input sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("squall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="squall-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return sf_dir("odd")
