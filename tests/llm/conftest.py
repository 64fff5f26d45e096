"""Shared fixtures for the corpus operator tests."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from claimlake.operators import joins
from claimlake.session import overriding
from tests.llm.support import find_expensive_operators
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def medium_data(samples: Path) -> str:
    """Return the path to the sample dataset with about 10,000 documents."""
    return str(samples / "sf0.1")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Simulate large-scale query plans: disable broadcast joins and use many shuffle partitions."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with overriding(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield


@pytest.fixture
def no_python(monkeypatch) -> Iterator[None]:
    """Fail the test if any table it writes is computed with Python on the executors."""
    operators_per_write = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        operators_per_write.append(find_expensive_operators(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    yield
    assert operators_per_write and not any(operators_per_write)
