from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowmill.cli import SESSION_SETTINGS
from rowmill.sources.folders import Folder
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import SMALL_PARTITION_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to small edge-case tables with ties, duplicates, invalid definitions and unusual strings."""
    data_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseTableGenerator(seed=1).write(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture
def split_everything(spark):
    with settings(spark, SMALL_PARTITION_CONF):
        yield
