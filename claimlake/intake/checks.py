"""Data quality metrics for the feed, and pre-load and post-load warehouse constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.operators import constraints, profiling, reconciling
from claimlake.operators.cleaning import clean_staging
from claimlake.operators.counting import count_where
from claimlake.schema import FEED, FLAT_COLUMNS, STAGING
from claimlake.sources.book import Book
from claimlake.sources.tables import Source, open_book, read_table


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven data quality metrics for the raw feed.

    The metrics count placeholders in three columns, negative umbrella limits, mismatched totals,
    implausible ages and duplicate policy numbers. Use them to spot a delivery whose quality is
    worse than usual.
    """
    return profiling.quality_report(read_table(spark, folder, FEED))


def flagged_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that triggered each warning, for manual review."""
    return profiling.find_row_warnings(read_table(spark, folder, FEED))


def count_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Count ``?`` placeholders in each feed column that uses them for unknown values."""
    return profiling.count_placeholders(read_table(spark, folder, FEED))


def count_negative_umbrella(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows with a negative umbrella limit."""
    return profiling.count_negative_umbrella(read_table(spark, folder, FEED))


def count_sum_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows whose total differs from the sum of its components by more than a cent."""
    return profiling.count_sum_mismatches(read_table(spark, folder, FEED))


def count_implausible_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows whose age is null or outside the range 16 to 100."""
    return profiling.count_implausible_ages(read_table(spark, folder, FEED))


def count_duplicate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows that duplicate an earlier row's policy number."""
    return profiling.count_duplicate_policies(read_table(spark, folder, FEED))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required staging column. A null fraud flag is treated as false."""
    columns = [name for name in FLAT_COLUMNS if name != "fraud_reported"]
    rules = constraints.missing_value_rules(columns)
    return count_where(
        read_table(spark, folder, STAGING), rules, "column_name", "violations"
    )


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows that violate each of the sixteen check constraints. Nulls always pass."""
    cleaned_df = constraints.round_money(
        clean_staging(read_table(spark, folder, STAGING))
    )
    return count_where(cleaned_df, constraints.value_rules(), "rule_name", "violations")


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed values that exceed the length or numeric range of each warehouse column.

    Values are never truncated or wrapped on overflow, so a load will reject these rows.
    """
    rules = constraints.size_rules(FLAT_COLUMNS)
    return count_where(
        read_table(spark, folder, FEED), rules, "column_name", "violations"
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate stored keys, and policy numbers that appending staged rows would duplicate."""
    return constraints.find_duplicate_keys(
        open_book(spark, folder), read_table(spark, folder, STAGING)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned warehouse rows, with one result row per foreign key violation.

    Reports silently exclude orphans, so use this check to detect them.
    """
    return constraints.find_orphans(open_book(spark, source))


def audit_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Count rule and key violations in the warehouse tables. Valid tables yield no rows.

    Loads never violate a constraint, so this is for tables adopted from or written by other tools.
    """
    return constraints.count_violations(open_book(spark, source))


def count_orphan_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored claims with no matching incident."""
    return reconciling.count_orphan_claims(open_book(spark, source))


def reconcile_row_counts(
    spark: SparkSession, source: Source, rows: int | None = None
) -> DataFrame:
    """Check each table's row count against ``rows``, which defaults to the number of policies."""
    book = open_book(spark, source)
    return reconciling.reconcile_row_counts(book, _expected_sizes(book, rows))


def validate_load(
    spark: SparkSession, source: Source, rows: int | None = None
) -> DataFrame:
    """Run the six post-load checks: five table row counts and the orphan claim count.

    Loads write one row per policy to every table, so that is the expected count unless ``rows`` is
    given. All checks are reported, even after a mismatch.
    """
    book = open_book(spark, source)
    return reconciling.reconcile(book, _expected_sizes(book, rows))


def _expected_sizes(book: Book, rows: int | None) -> reconciling.Sizes:
    return reconciling.uniform_sizes(book.policies.count() if rows is None else rows)
