"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables
from tramlake import runtime
from tramlake.runtime import build_session

# Thousands of tiny jobs run faster without the JVM's optimising compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session whose time zone is deliberately neither UTC nor the agency's."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to realistic sample data, large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows_stored(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch
) -> Callable[[], int]:
    """Return a function that counts all intermediate rows the test has materialized so far."""
    scratch_paths = []

    def record_scratch_path(spark: SparkSession, purpose: str) -> str:
        scratch_paths.append(str(tmp_path_factory.mktemp(purpose) / "rows"))
        return scratch_paths[-1]

    monkeypatch.setattr(runtime, "scratch_path", record_scratch_path)
    return lambda: sum(ds.dataset(path).count_rows() for path in scratch_paths)
