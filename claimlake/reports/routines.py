"""SQL interface to the warehouse: tables as views, and two reports as table-valued functions.

    SELECT * FROM state_fraud_rate('OH')
    SELECT * FROM kpi_snapshot(DATE '2015-01-01', DATE '2015-03-31')

Spark inlines SQL functions, so their arguments are pushed down to the Parquet scan as filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.measures import FRAUD_KPIS, FRAUD_COUNT_COLUMNS, HEADLINE_KPIS
from claimlake.operators.counting import union_by_name
from claimlake.operators.details import select_claim_details
from claimlake.operators.tallies import MEASURE_SUMS, aggregate_claims, with_measures
from claimlake.schema import CLAIMS, TABLES
from claimlake.sources.book import Book
from claimlake.sources.tables import Source, open_book

# Example arguments covering each kind of result, including some that match no claims.
DEFAULT_STATES = ("OH", "KY", "ZZ", None)
DEFAULT_PERIODS = (
    (date(2015, 1, 1), date(2015, 3, 31)),
    (date(2014, 2, 1), date(2014, 2, 28)),
    (date(2016, 2, 29), date(2016, 2, 29)),
)


def register_sql(spark: SparkSession, source: Source) -> None:
    """Register temp views for the current release's five tables, plus both SQL functions."""
    book = open_book(spark, source)
    for table in TABLES:
        book[table].createOrReplaceTempView(table.name)
    define_functions(spark, book)


def define_functions(spark: SparkSession, book: Book) -> None:
    """Create or replace both SQL functions in the session."""
    _define_state_fraud_rate(spark, book)
    _define_kpi_snapshot(spark, book)


def state_fraud_rate(
    spark: SparkSession, source: Source, states: Sequence[str | None] = DEFAULT_STATES
) -> DataFrame:
    """Return each given underwriting state's fraud rate, using the SQL function of the same name.

    A null state, or a state with no claims, produces no row.
    """
    _define_state_fraud_rate(spark, open_book(spark, source))
    return union_by_name(
        spark.sql("SELECT * FROM state_fraud_rate(?)", [state]) for state in states
    )


def kpi_snapshot(
    spark: SparkSession,
    source: Source,
    periods: Sequence[tuple[date, date]] = DEFAULT_PERIODS,
) -> DataFrame:
    """Return the headline KPIs for each inclusive incident date range, using the SQL function.

    Each range produces one row. A range with no claims has a count of 0 and three null KPIs.
    """
    _define_kpi_snapshot(spark, open_book(spark, source))
    query = "SELECT :first AS start_date, :last AS end_date, * FROM kpi_snapshot(:first, :last)"
    return union_by_name(
        spark.sql(query, {"first": start, "last": end}) for start, end in periods
    )


def _define_state_fraud_rate(spark: SparkSession, book: Book) -> None:
    state_totals = aggregate_claims(book, ["policy_state"], tallies=FRAUD_COUNT_COLUMNS)
    state_totals.createOrReplaceTempView("claim_tallies_by_policy_state")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION state_fraud_rate(state STRING) RETURNS TABLE
        RETURN SELECT policy_state, {", ".join(FRAUD_KPIS)}
        FROM claim_tallies_by_policy_state
        WHERE policy_state = state
    """)


def _define_kpi_snapshot(spark: SparkSession, book: Book) -> None:
    dated_claims = select_claim_details(book, [*CLAIMS.columns, "incident_date"])
    with_measures(dated_claims).createOrReplaceTempView("dated_claims")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION kpi_snapshot(start_date DATE, end_date DATE)
        RETURNS TABLE
        RETURN SELECT {", ".join(HEADLINE_KPIS)}
        FROM (
            SELECT {", ".join(MEASURE_SUMS)}
            FROM dated_claims
            WHERE incident_date >= start_date AND incident_date <= end_date
        )
    """)
