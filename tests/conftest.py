"""Fixtures for the shared Spark session and the sample tables in `TEST_DATA_DIR`."""

import os
from pathlib import Path

import pytest

from panelytics.runtime import build_session
from tests.samples import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "panelytics-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Small memory pages and a large codegen cache suit many short queries on small data.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Test queries are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Copy the smallest sample, injecting edge-case values, duplicate rows and one skewed key."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
