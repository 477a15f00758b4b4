"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tillbook.operators.ordering import MAX_KEY_ROWS_SETTING
from tillbook.session import build_session
from tillbook.sources.tables import TABLES

# Test runs are short, so they are faster with only the C1 JIT compiler than with the optimising C2 compiler.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session with a non-UTC time zone and small Arrow batches, since results must not depend on either."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark) -> SparkSession:
    """A session that forces small inputs through the code paths for large data.

    Keys with more than 20 rows are split into blocks, and adaptive query execution splits every eligible partition.
    """
    session = spark.newSession()
    session.conf.set(MAX_KEY_ROWS_SETTING, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 0)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a representative dataset with about 24,000 commands."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    """Path to a small dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which all tables and text file directories are empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("scripts", "conversions.csv", "conversions.json"):
        (data_dir / name).mkdir()
    return write_tables(data_dir, **{table.name: [] for table in TABLES})
