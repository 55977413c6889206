"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
trace stores; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they also name its checkpoint folder.
    scratch = tempfile.mkdtemp(prefix="tracelens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("tracelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
