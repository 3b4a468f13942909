"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from starloom.plans.staging import make_folder_reader
from starloom.session import build_session
from starloom.sources.tables import TableFolder
from tests import marketplace

pytest.register_assert_rewrite("tests.support")

# Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves. Derby logging is disabled.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with a few thousand orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a generated dataset large enough for reliable model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a hand-written marketplace dataset in which nearly every row is an edge case."""
    return marketplace.write_tables(
        tmp_path_factory.mktemp("odd"), marketplace.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a hand-written marketplace dataset that passes every data quality check."""
    return marketplace.write_tables(
        tmp_path_factory.mktemp("sound"), marketplace.VALID_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return marketplace.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> TableFolder:
    """Return an empty temporary ``TableFolder`` for a single test."""
    return TableFolder(spark, str(tmp_path / "tables"))
