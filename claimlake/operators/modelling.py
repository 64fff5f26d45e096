"""Normalize flat rows into the five warehouse tables, and denormalize them back into flat rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.literals import timestamp
from claimlake.operators.constraints import size_rules
from claimlake.operators.joins import fan_out_join, salted_join
from claimlake.operators.ordering import add_row_numbers
from claimlake.schema import (
    CREATED_AT,
    FLAT_COLUMNS,
    KEY_COLUMNS,
    WAREHOUSE_FIELDS,
    Table,
)
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize

# Flat rows have no customer ID, so these columns serve as the natural key.
CUSTOMER_NATURAL_KEY = ("age", "insured_zip")


def with_surrogate_keys(
    numbered_df: DataFrame, max_keys: Mapping[str, int] | None = None
) -> DataFrame:
    """Derive surrogate keys for all five tables from ``row_no``, offset by ``max_keys``."""
    max_keys = max_keys or {}
    key_exprs = [f"row_no + {max_keys.get(key, 0)} AS {key}" for key in KEY_COLUMNS]
    return numbered_df.selectExpr("* EXCEPT (row_no)", *key_exprs)


def assign_keys_by_position(
    feed_df: DataFrame, position: Sequence[str] = ("feed_position",)
) -> DataFrame:
    """Assign surrogate keys 1 to n in arrival order."""
    return with_surrogate_keys(add_row_numbers(feed_df, position, "row_no"))


def assign_keys_by_policy_number(
    df: DataFrame, key_col: str, after: int = 0
) -> DataFrame:
    """Add a sequential key starting at ``after + 1``, ordered by policy number with nulls last."""
    return add_row_numbers(df, [F.asc_nulls_last("policy_number")], key_col, after)


def last_key(df: DataFrame, key_col: str) -> int:
    """Return the largest key in use, or 0 if there is none."""
    return df.selectExpr(f"coalesce(max({key_col}), 0)").first()[0]


def conform_dropping_oversized(
    df: DataFrame, columns: Sequence[str], load_time: datetime
) -> DataFrame:
    """Apply ``conform`` to unvalidated rows, dropping any with a value too long or too large."""
    rules = size_rules(column for column in df.columns if column in columns)
    within_limits = " AND ".join(
        ["true", *(f"({rule}) IS NOT TRUE" for rule in rules.values())]
    )
    return conform(df.filter(within_limits), columns, load_time)


def conform(df: DataFrame, columns: Sequence[str], load_time: datetime) -> DataFrame:
    """Select ``columns`` and cast them to the warehouse schema, rounding amounts to cents.

    Values must already fit their target types. Missing columns get their default, which for
    ``created_at`` is the load time. A default never replaces an explicit null.
    """
    input_cols = set(df.columns)

    def get_value_expr(column: str) -> str:
        if column in input_cols:
            return column
        if column == CREATED_AT.name:
            return timestamp(load_time)
        if WAREHOUSE_FIELDS[column].default is None:
            raise ValueError(f"The rows lack {column}, which has no default")
        return str(WAREHOUSE_FIELDS[column].default)

    return df.selectExpr(
        *(
            f"CAST({get_value_expr(name)} AS {WAREHOUSE_FIELDS[name].type}) AS {name}"
            for name in columns
        )
    )


def build_table(keyed_df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Build one ``table`` row per cleaned, keyed flat row. Customers are never deduplicated."""
    return conform(keyed_df, table.columns, load_time)


def flatten(book: Book) -> DataFrame:
    """Denormalize the tables of a load into flat rows. Assumes one claim per policy."""
    customers_df = book.customers.withColumnRenamed("created_at", "customer_created_at")
    return (
        book.policies.join(customers_df, "customer_id")
        .join(book.vehicles, "policy_number")
        .join(
            book.incidents.withColumnRenamed("incident_id", "own_incident"),
            "policy_number",
        )
        .join(book.claims, "policy_number")
        .filter("incident_id = own_incident")
        .select(*KEY_COLUMNS, *FLAT_COLUMNS, "claim_status", "customer_created_at")
    )


def lookup_customer_key(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Look up ``customer_id`` by age and zip, returning one row per match.

    ``matching_customers`` is greater than 1 where the natural key is ambiguous.
    """
    join_keys = [
        F.col(name).cast(df.schema[name].dataType) for name in CUSTOMER_NATURAL_KEY
    ]
    lookup_df = customers_df.select(*join_keys, "customer_id")
    counts_df = lookup_df.groupBy(*CUSTOMER_NATURAL_KEY).agg(
        F.count("*").alias("matching_customers")
    )
    matched_df = salted_join(df, counts_df, CUSTOMER_NATURAL_KEY)
    return fan_out_join(materialize(matched_df), lookup_df, CUSTOMER_NATURAL_KEY)


def lookup_incident_key(df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Look up ``incident_id`` by policy number, returning one row per match."""
    return fan_out_join(
        df, incidents_df.select("policy_number", "incident_id"), ["policy_number"]
    )
