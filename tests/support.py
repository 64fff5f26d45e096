"""Helpers for building test tables, comparing results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimlake.schema import FEED, FEED_LINES, STAGING, TABLES, Layout
from claimlake.sources.book import Book

Record = Mapping[str, Any]

INPUTS = (FEED_LINES, FEED, STAGING, *TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(22,2)": pa.decimal128(22, 2),
}


def to_arrow(column_types: Mapping[str, str], records: Iterable[Record]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    column_types = dict(column.split() for column in ddl.split(", "))
    return spark.createDataFrame(
        to_arrow(column_types, (dict(zip(column_types, row)) for row in rows)), ddl
    )


def table(spark: SparkSession, schema: Layout, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema.types, records), schema.ddl)


def create_book(spark: SparkSession, records: Iterable[Record]) -> Book:
    """Create a ``Book`` with one customer, policy, vehicle, incident and claim per record."""
    records = list(records)
    return Book(lambda schema: table(spark, schema, records))


def write_table(data_dir: Path, schema: Layout, records: Iterable[Record]) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(schema.types, records), data_dir / f"{schema.name}.parquet")


def read_records(data_dir: str, schema: Layout) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{schema.name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def collect_sorted_values(df: DataFrame, column: str) -> list[Any]:
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_as_strings(df: DataFrame, *columns: str) -> list[str]:
    """Collect the given columns (all by default) as one string per row, preserving row order."""
    return [" ".join(map(str, row)) for row in df.select(*columns or "*").collect()]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result, ignoring row order.

    Column names, order and types must match, as must the number of occurrences of each row.
    """
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    expected_counts = Counter(tuple(row.values()) for row in expected.to_pylist())
    actual_counts = Counter(map(tuple, actual_df.collect()))
    assert (
        list(expected_counts - actual_counts)[:3]
        == list(actual_counts - expected_counts)[:3]
        == []
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+L?", "", plan.partition("== Initial Plan ==")[0])


# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}
