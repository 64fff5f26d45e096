"""Join individual claims to their incident, policy, customer and vehicles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlake.operators.joins import find_hot_keys, salted_join, salted_joins
from claimlake.operators.sizing import is_broadcast_by_default
from claimlake.operators.slicing import (
    Slicers,
    apply_slicers,
    get_source_table,
    slice_table,
)
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, VEHICLES, Table
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize


def select_claim_details(
    book: Book, columns: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Select ``columns`` for each claim that matches the slicers.

    Only tables required by a column or slicer are joined; ``customer_id`` requires the customers
    table. Claims with no match in a joined table are dropped, and joining vehicles yields one row
    per vehicle on the policy. Claims are joined to policies and vehicles in a single salted
    shuffle. Materialised joins in the book are reused instead of recomputed.
    """
    required_tables = {
        get_source_table(column) for column in (*columns, *(slicers or ()))
    }
    if "customer_id" in columns:
        required_tables.add(CUSTOMERS)

    def select_table(table: Table) -> DataFrame:
        return _select_sliced_table(book, table, columns, slicers)

    def join_parent(table: Table, parent: Table) -> DataFrame:
        if parent not in required_tables:
            return select_table(table)
        if (
            joined := read_materialized_join(book, table, parent, columns, slicers)
        ) is not None:
            return joined.select(
                *dict.fromkeys(
                    [*select_table(table).columns, *select_table(parent).columns]
                )
            )
        return _join_with_table_skew(
            book, table, select_table(table), select_table(parent), parent.key
        )

    claims = join_parent(CLAIMS, INCIDENTS)
    if required_tables & {POLICIES, CUSTOMERS, VEHICLES}:
        policies = join_parent(POLICIES, CUSTOMERS)
        if VEHICLES not in required_tables:
            details = [policies]
        elif _has_vehicle_skew(book):
            # AQE can split a policy with many vehicles across tasks only in a two-way join.
            details = [
                _join_with_table_skew(
                    book, VEHICLES, select_table(VEHICLES), policies, "policy_number"
                )
            ]
        else:
            details = [policies, select_table(VEHICLES)]
        claims = salted_joins(
            claims, details, ["policy_number"], row_id=CLAIMS.key, sampled=book.claims
        )
    return claims.select(*columns)


def with_materialized_join(
    book: Book, table: Table, parent: Table, attributes: Sequence[str]
) -> Book:
    """Return a book with the join of a table and its parent materialised, to share one shuffle.

    The join includes the ``attributes`` that belong to either table. It is a left join, so rows
    without a parent are kept, and rows with one are flagged as ``matched``.
    """
    parents = _select_sliced_table(book, parent, attributes).selectExpr(
        "*", "true AS matched"
    )
    joined = _join_with_table_skew(
        book,
        table,
        _select_sliced_table(book, table, attributes),
        parents,
        parent.key,
        "left",
    )
    joins = {**book.joins, (table.name, parent.name): materialize(joined)}
    return Book(book.__getitem__, book.rollups, book.during, joins)


def read_materialized_join(
    book: Book,
    table: Table,
    parent: Table,
    columns: Sequence[str],
    slicers: Slicers | None = None,
) -> DataFrame | None:
    """Return the sliced inner join if it is materialised with all required columns, else None."""
    joined = book.joins.get((table.name, parent.name))
    required_columns = {
        name
        for name in (*columns, *(slicers or ()))
        if get_source_table(name) in (table, parent)
    }
    if joined is None or not required_columns <= set(joined.columns):
        return None
    applicable_slicers = {
        name: selection
        for name, selection in (slicers or {}).items()
        if name in required_columns
    }
    return apply_slicers(joined.filter("matched").drop("matched"), applicable_slicers)


def sliced_claims(book: Book, slicers: Slicers | None) -> DataFrame:
    """Return one row per claim that matches the slicers."""
    if any(get_source_table(attribute) is VEHICLES for attribute in slicers or ()):
        raise ValueError(
            "A policy can have several vehicles, so claims are not sliced by vehicle"
        )
    return select_claim_details(book, CLAIMS.columns, slicers)


def join_to_claims(
    book: Book, claims: DataFrame, details: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join details to a subset of the book's claims, handling skewed incident or policy keys."""
    return _join_with_table_skew(book, CLAIMS, claims, details, join_key, how)


def join_policyholders(
    book: Book, policies: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to a subset of the book's policies, handling skewed customer keys."""
    return _join_with_table_skew(
        book, POLICIES, policies, customers.drop("created_at"), "customer_id", how
    )


def _select_sliced_table(
    book: Book, table: Table, columns: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Apply the slicers to a table, then select its keys and the ``columns`` that belong to it."""
    table_columns = [column for column in columns if get_source_table(column) is table]
    keys = [
        table.key,
        *table.unique,
        *(table.parents if table is not INCIDENTS else ()),
    ]
    return slice_table(book, table, slicers).select(
        *dict.fromkeys([*keys, *table_columns])
    )


def _has_vehicle_skew(book: Book) -> bool:
    if is_broadcast_by_default(book.vehicles):
        return False
    return bool(find_hot_keys(book.vehicles, ["policy_number"]))


def _join_with_table_skew(
    book: Book,
    table: Table,
    df: DataFrame,
    details: DataFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Salt the join using the full table's hot keys, so all reports on a book share one sample."""
    return salted_join(
        df, details, [join_key], how, row_id=table.key, sampled=book[table]
    )
