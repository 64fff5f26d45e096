"""Helpers for building reports from conditional counts, unions and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.schema import as_ddl


def count_where(
    df: DataFrame, conditions: Mapping[str, str], label_column: str, count_column: str
) -> DataFrame:
    """Return one row per named SQL condition with its matching row count, in a single pass."""
    count_exprs = [
        f"count_if({condition}) AS `{name}`" for name, condition in conditions.items()
    ]
    return df.selectExpr(*count_exprs).unpivot([], None, label_column, count_column)


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, it needs no Python task."""
    structs = [
        F.struct(*map(F.lit, row)).cast(f"STRUCT<{as_ddl(schema)}>") for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
