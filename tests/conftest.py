"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimlake.session import build_session
from claimlake.sources.scratch import scratch_scope

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, whose overhead doesn't pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(samples: Path) -> str:
    """Return the path to the sample dataset with about 1,000 claims."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_data(samples: Path) -> str:
    """Return the path to the sample dataset with about 10,000 claims."""
    return str(samples / "sf0.01")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return a temporary path for a new warehouse."""
    return str(tmp_path / "warehouse")
