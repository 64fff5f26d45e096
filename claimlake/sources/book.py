"""The five warehouse tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, VEHICLES, Table


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so it can optimize away joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{ddl}>>)) LIMIT 0")


class Book:
    """A snapshot of the book of business. Tables are opened lazily on first access.

    Attributes:
        rollups: precomputed claim aggregates, keyed by their grouping columns.
        joins: predefined joins, keyed by child and parent table name.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        rollups: Mapping[frozenset[str], DataFrame] | None = None,
        read_months: Callable[[Table, date, date], DataFrame] | None = None,
        joins: Mapping[tuple[str, str], DataFrame] | None = None,
    ) -> None:
        self._read = cache(read)
        self._read_months = read_months
        self.rollups = rollups or {}
        self.joins = joins or {}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Book:
        """Create a book from DataFrames keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    @classmethod
    def empty(cls, spark: SparkSession) -> Book:
        return cls(lambda table: create_empty_df(spark, table.ddl))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def during(self, table: Table, start_date: date, end_date: date) -> DataFrame:
        """Read a table, pruning partitions outside the given incident months where possible."""
        return (
            self._read_months(table, start_date, end_date)
            if self._read_months
            else self[table]
        )

    def with_claims(self, claims: DataFrame) -> Book:
        """Return a book with the claims table replaced, for example by a recent subset."""
        return Book(lambda table: claims if table is CLAIMS else self[table])

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def policies(self) -> DataFrame:
        return self[POLICIES]

    @property
    def vehicles(self) -> DataFrame:
        return self[VEHICLES]

    @property
    def incidents(self) -> DataFrame:
        return self[INCIDENTS]

    @property
    def claims(self) -> DataFrame:
        return self[CLAIMS]
