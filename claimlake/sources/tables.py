"""Open the tables in a data folder.

A data folder is a warehouse that jobs publish to, a plain folder with one ``<table name>.parquet``
file or directory per table, or both. A published table takes precedence over a plain table of the
same name.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import MissingTableError
from claimlake.schema import CLAIMS, INCIDENTS, TABLES, Layout
from claimlake.sources.book import Book
from claimlake.sources.filesystem import HadoopPath
from claimlake.sources.warehouse import ParquetDataset, Warehouse

# Report input: the path of a data folder, or tables that are already open.
Source = str | Book


def read_table(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return _read(Warehouse(spark, folder), layout)


def open_book(spark: SparkSession, source: Source) -> Book:
    """Open the five warehouse tables in ``source``, all from the same release."""
    if isinstance(source, Book):
        return source
    warehouse = Warehouse(spark, source)
    has_fact_tables = warehouse.has(INCIDENTS.name) and warehouse.has(CLAIMS.name)
    return Book(
        partial(_read, warehouse),
        read_months=warehouse.book.during if has_fact_tables else None,
    )


def get_table_path(folder: str, layout: Layout) -> str:
    """Return the path of a table in a plain data folder."""
    return f"{folder.rstrip('/')}/{layout.name}.parquet"


def list_table_folders(spark: SparkSession, folder: str, layout: Layout) -> list[str]:
    """Return a table's Parquet folders, or an empty list if the table does not exist."""
    warehouse = Warehouse(spark, folder)
    table_path = get_table_path(folder, layout)
    if warehouse.has(layout.name):
        return warehouse.paths(layout.name)
    return [table_path] if HadoopPath(spark, table_path).exists() else []


def open_or_clone(
    spark: SparkSession, folder: str, target: str, layouts: Iterable[Layout] = TABLES
) -> Warehouse:
    """Open the warehouse at ``target``, shallow-cloning any missing tables from ``folder``.

    A shallow clone references the existing files instead of rewriting them. This is safe because a
    warehouse never modifies or deletes a published file.
    """
    source = Warehouse(spark, folder)
    clone = Warehouse(spark, target)
    missing_tables = [layout for layout in layouts if not clone.has(layout.name)]
    for layout in missing_tables:
        if source.has(layout.name):
            paths = source.paths(layout.name)
        elif HadoopPath(spark, get_table_path(folder, layout)).exists():
            paths = [get_table_path(folder, layout)]
        else:
            raise MissingTableError(f"There is no table {layout.name} in {folder}")
        folders = [HadoopPath(spark, path).qualified() for path in paths]
        clone.attach(layout.name, ParquetDataset(columns=layout.types, folders=folders))
    if missing_tables:
        clone.publish()
    return clone


def _read(folder: Warehouse, layout: Layout) -> DataFrame:
    if folder.has(layout.name):
        return folder.read(layout.name)
    return folder.spark.read.schema(layout.ddl).parquet(
        get_table_path(folder.root, layout)
    )
