"""Aggregate claim measures by any incident, policy or customer attributes."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.measures import (
    COUNT_MEASURES,
    AMOUNT_MEASURES,
    AMOUNT_TOTAL_TYPE,
)
from claimlake.operators.details import join_to_claims, read_materialized_join
from claimlake.operators.slicing import (
    Slicers,
    apply_slicers,
    get_source_table,
    slice_table,
)
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, VEHICLES, Table
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize

MEASURES = {**COUNT_MEASURES, **AMOUNT_MEASURES}

# Expressions that roll each measure up from a finer grain. Catalyst prunes the unused ones.
MEASURE_SUMS = (
    *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNT_MEASURES),
    *(
        f"CAST(coalesce(sum({name}), 0) AS {AMOUNT_TOTAL_TYPE}) AS {name}"
        for name in AMOUNT_MEASURES
    ),
)


def aggregate_claims(
    book: Book,
    group_cols: Sequence[str] = (),
    slicers: Slicers | None = None,
    tallies: Collection[str] = MEASURES,
) -> DataFrame:
    """Aggregate the measures named in ``tallies`` by ``group_cols`` over the filtered claims.

    Only the tables needed for grouping and filtering are joined, and claims with no match in one of
    them are dropped. If the book has a rollup covering the same claims, that is read instead.
    """
    attributes = {*group_cols, *(slicers or ())}
    for grain, rollup_df in book.rollups.items():
        covers_query = attributes <= grain and set(tallies) <= set(rollup_df.columns)
        if covers_query and _tables_to_join(attributes) == _tables_to_join(grain):
            return sum_measures(
                apply_slicers(rollup_df, slicers or {}), group_cols, tallies=tallies
            )
    joined_df = _join_tables(book, _tables_to_join(attributes), group_cols, slicers)
    return sum_measures(joined_df, group_cols, tallies=tallies)


def with_rollups(
    book: Book, grains: Iterable[Sequence[str]], tallies: Collection[str] = MEASURES
) -> Book:
    """Return the book with one materialized rollup per grain, so reports can share the joins.

    Every measure in ``tallies`` is shuffled, even if unused. Reports that need other measures
    recompute the joins.
    """
    rollups = {
        frozenset(grain): materialize(aggregate_claims(book, grain, tallies=tallies))
        for grain in grains
    }
    return Book(book.__getitem__, {**book.rollups, **rollups}, book.during, book.joins)


def with_measures(claims_df: DataFrame) -> DataFrame:
    """Add the claim-level value of each measure as a column."""
    measure_exprs = [
        f"{expr} AS {name}" for name, expr in MEASURES.items() if expr != name
    ]
    return claims_df.selectExpr("*", *measure_exprs)


def sum_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    tallies: Collection[str] = MEASURES,
) -> DataFrame:
    """Sum the measures by ``group_cols`` and compute any extra aggregates."""
    sum_exprs = dict(zip(MEASURES, MEASURE_SUMS, strict=True))
    return df.groupBy(*group_cols).agg(
        *(F.expr(sum_exprs[name]) for name in tallies), *extra_aggs
    )


def _tables_to_join(attributes: Iterable[str]) -> set[Table]:
    tables = {get_source_table(attribute) for attribute in attributes} - {CLAIMS}
    if VEHICLES in tables:
        raise ValueError(
            "A policy can have several vehicles, so claims do not add up by vehicle"
        )
    return tables | {POLICIES} if CUSTOMERS in tables else tables


def _join_tables(
    book: Book, tables: set[Table], group_cols: Sequence[str], slicers: Slicers | None
) -> DataFrame:
    """Return partial aggregates with the ``group_cols`` attributes, avoiding join skew.

    Claims are pre-aggregated by policy and by customer before those two joins, which reduces even a
    master policy to a few rows. Claims rarely share an incident, so pre-aggregating would only slow
    that join down; it is salted instead if an incident turns out to be a hot key.
    """

    def read_parent_table(table: Table, *keys: str) -> DataFrame:
        attributes = [
            attribute
            for attribute in group_cols
            if get_source_table(attribute) is table
        ]
        return slice_table(book, table, slicers).select(
            *dict.fromkeys([*keys, *attributes])
        )

    def aggregate_and_join(
        df: DataFrame, table: Table, join_key: str, *foreign_keys: str
    ) -> DataFrame:
        available_cols = [
            attribute for attribute in group_cols if attribute in df.columns
        ]
        aggregated_df = sum_measures(df, [*dict.fromkeys([join_key, *available_cols])])
        return aggregated_df.join(
            read_parent_table(table, join_key, *foreign_keys), join_key
        )

    def join_incidents(claims_df: DataFrame) -> DataFrame:
        prejoined_df = read_materialized_join(
            book, CLAIMS, INCIDENTS, [*CLAIMS.columns, *group_cols], slicers
        )
        if prejoined_df is not None:
            return prejoined_df
        return join_to_claims(
            book, claims_df, read_parent_table(INCIDENTS, "incident_id"), "incident_id"
        )

    df = slice_table(book, CLAIMS, slicers)
    if INCIDENTS in tables:
        df = join_incidents(df)
    df = with_measures(df)
    if POLICIES in tables:
        df = aggregate_and_join(df, POLICIES, "policy_number", "customer_id")
    if CUSTOMERS in tables:
        df = aggregate_and_join(df, CUSTOMERS, "customer_id")
    return df
