"""Compute statistics for the five tables and reconcile them against a load's expected results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.errors import DataQualityError
from claimlake.functions.literals import text
from claimlake.operators.counting import union_by_name
from claimlake.schema import CLAIMS, POLICIES, TABLES, Table
from claimlake.sources.book import Book

log = logging.getLogger(__name__)

# Expected row counts, keyed by table name.
Sizes = Mapping[str, int]

# Control total column for each table, summed to verify that amounts are preserved to the cent.
CONTROL_TOTALS = {POLICIES: "policy_annual_premium", CLAIMS: "total_claim_amount"}

_STATUS = "IF(actual = expected, 'OK', 'MISMATCH') AS status"


def uniform_sizes(row_count: int) -> Sizes:
    """Return the same row count for all five tables, as expected after loads into empty tables."""
    return {table.name: row_count for table in TABLES}


def compute_table_stats(book: Book, tables: Iterable[Table] = TABLES) -> DataFrame:
    """Return the row count and key range of each table."""
    return union_by_name(
        book[table].selectExpr(
            f"{text(table.name)} AS table_name",
            "count(*) AS row_count",
            f"min({table.key}) AS min_key",
            f"max({table.key}) AS max_key",
        )
        for table in tables
    )


def compute_checksums(book: Book) -> dict[str, tuple]:
    """Return the row count and an order-independent sum of row hashes for each non-empty table."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hashes_df = union_by_name(
        book[table].select(
            F.lit(table.name).alias("table_name"),
            F.xxhash64(*table.columns, *map(F.isnull, table.columns)).alias("row_hash"),
        )
        for table in TABLES
    )
    checksum = F.expr("struct(count(*), sum(CAST(row_hash AS DECIMAL(28,0))))")
    return dict(hashes_df.groupBy("table_name").agg(checksum).collect())


def compare_sizes(before: Book, after: Book) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and the resulting key range for each table."""
    before_df = compute_table_stats(before).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    return before_df.join(
        compute_table_stats(after).withColumnRenamed("row_count", "rows_after"),
        "table_name",
    )


def count_orphan_claims(book: Book) -> DataFrame:
    """Count claims with no matching incident, pre-aggregating by incident before the join."""
    claim_counts_df = book.claims.groupBy("incident_id").count()
    orphans_df = claim_counts_df.join(book.incidents, "incident_id", "left_anti")
    return orphans_df.selectExpr("coalesce(sum(count), 0) AS orphan_claims")


def reconcile_row_counts(book: Book, expected: Sizes) -> DataFrame:
    """Compare the actual and expected row counts of each table."""
    return union_by_name(
        book[table].selectExpr(
            f"{text(table.name)} AS check_name",
            f"{expected[table.name]}L AS expected",
            "count(*) AS actual",
        )
        for table in TABLES
    ).selectExpr("*", _STATUS)


def reconcile(book: Book, expected: Sizes, inserted: Book | None = None) -> DataFrame:
    """Run the post-load checks: five row counts and a check for orphan claims.

    If ``inserted`` (the rows written by the load) is given, only those are checked for orphans.
    """
    orphan_scope = inserted or book
    # Rows used only for row counts have a null incident ID, so each task aggregates them to one row.
    combined_df = union_by_name(
        [
            *(book[table].selectExpr(f"1 AS {table.name}") for table in TABLES),
            orphan_scope.claims.selectExpr("incident_id", "1 AS claims"),
            orphan_scope.incidents.selectExpr(
                "incident_id", "int(incident_id IS NOT NULL) AS stored"
            ),
        ],
        fill_missing=True,
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in combined_df.drop("incident_id").columns
    ]
    actual_exprs = {table.name: table.name for table in TABLES}
    actual_exprs["orphan_claims"] = "IF(stored > 0, 0, claims)"
    stack_args = ", ".join(
        f"{text(name)}, {expected.get(name, 0)}L, {name}" for name in actual_exprs
    )
    return (
        combined_df.groupBy("incident_id")
        .agg(*sum_exprs)
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in actual_exprs.items()
            )
        )
        .selectExpr(
            f"stack({len(actual_exprs)}, {stack_args}) AS (check_name, expected, actual)"
        )
        .selectExpr("*", _STATUS)
    )


def require_reconciled(
    book: Book, expected: Sizes, inserted: Book | None = None
) -> None:
    """Log the six ``reconcile`` checks and raise ``DataQualityError`` if any of them fails."""
    checks = reconcile(book, expected, inserted).collect()
    for check in checks:
        log.info("%s: expected %d, found %d, %s", *check)
    if failed := [check.asDict() for check in checks if check.status != "OK"]:
        raise DataQualityError(f"The written tables do not add up: {failed}")
