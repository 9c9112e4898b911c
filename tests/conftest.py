"""Shared fixtures: one local Spark session, and folders of small raw tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from basketry.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="basketry-test-ck-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("basketry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="basketry-test-", dir="/tmp")


def write_raw_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Store raw tables given as row tuples in the raw schemas under ``root``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
