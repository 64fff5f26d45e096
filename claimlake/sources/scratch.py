"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, fixes the values of non-deterministic columns and
lets later steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimlake.session import is_local, codegen_method_limit
from claimlake.sources.filesystem import TempFolder

_scoped_folders: ContextVar[list[TempFolder]] = ContextVar("scoped_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is removed when the enclosing scope or the application exits."""
    folder = TempFolder(spark, get_scratch_root(spark), "claimlake")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits."""
    folders: list[TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with codegen_method_limit(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
