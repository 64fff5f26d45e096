"""Monthly trends from the first claim to the last, including months with no claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.arithmetic import percent_change, rate_diff_pp, rate_sort_key
from claimlake.functions.measures import FRAUD_RATE, rate_or_default
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.operators.months import (
    fill_calendar,
    moving_average,
    month_window,
    year_to_date,
)
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import aggregate_claims
from claimlake.sources.tables import Source, open_book

_VOLUME_CHANGE = (
    f"{percent_change('total_claims', 'prior_month_claims')} AS mom_change_pct"
)
_FRAUD_RATE = f"{rate_or_default(FRAUD_RATE, 0)} AS fraud_rate_pct"
_FRAUD_RATE_DIFF = f"{rate_diff_pp('fraud_claims', 'total_claims', 'prior_fraud', 'prior_month_claims')} AS change_pp"
_YEAR_TO_DATE = f"{year_to_date('total_claims')} AS ytd_claims"


def calendar_volume_change(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return the prior month's claim count and the percent change (null after an empty month)."""
    return _build_timeline(spark, source, slicers, "prior_month_claims", _VOLUME_CHANGE)


def fraud_rate_change(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Compute the month-over-month change in the unrounded fraud rate, in percentage points.

    The change is null if either month has no claims.
    """
    return _build_timeline(spark, source, slicers, _FRAUD_RATE, _FRAUD_RATE_DIFF)


def calendar_moving_average(
    spark: SparkSession, source: Source, months: int = 3, slicers: Slicers | None = None
) -> DataFrame:
    """Compute the moving average of the claim count over the last ``months`` calendar months.

    Months with no claims count as 0, so they lower the average instead of being skipped.
    """
    return _build_timeline(spark, source, slicers, _moving_average_column(months))


def ytd_claims(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Compute the year-to-date claim count, which resets every January."""
    return _build_timeline(spark, source, slicers, _YEAR_TO_DATE)


def monthly_timeline(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Compute all four trend measures in a single pass over the claims."""
    volume_measures = [
        "prior_month_claims",
        _VOLUME_CHANGE,
        _moving_average_column(3),
        _YEAR_TO_DATE,
    ]
    return _build_timeline(
        spark, source, slicers, *volume_measures, _FRAUD_RATE, _FRAUD_RATE_DIFF
    )


def monthly_state_fraud_trend(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the fraud trend per incident state, ranking states by fraud rate within each month.

    Rank and status are null for months in which a state has no claims.
    """
    sort_key = rate_sort_key("fraud_claims", "total_claims")
    rank = f"rank() OVER (PARTITION BY claim_month ORDER BY {sort_key} DESC)"
    return _build_monthly_counts(spark, source, slicers, ["incident_state"]).selectExpr(
        "incident_state",
        "claim_month",
        "total_claims",
        "fraud_claims",
        _FRAUD_RATE,
        f"{year_to_date('total_claims', ['incident_state'])} AS ytd_claims",
        _FRAUD_RATE_DIFF,
        f"IF(total_claims > 0, {rank}, NULL) AS fraud_rank",
        f"{thresholds.fraud_status} AS fraud_status",
    )


def _moving_average_column(months: int) -> str:
    return f"{moving_average('total_claims', months)} AS moving_avg_{months}mo"


def _build_timeline(
    spark: SparkSession, source: Source, slicers: Slicers | None, *measures: str
) -> DataFrame:
    return _build_monthly_counts(spark, source, slicers).selectExpr(
        "claim_month", "total_claims", *measures
    )


def _build_monthly_counts(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    monthly_totals = aggregate_claims(
        open_book(spark, source), [*partition_keys, "claim_month"], slicers
    )
    return fill_calendar(
        monthly_totals, ["total_claims", "fraud_claims"], partition_keys
    ).selectExpr(
        "*",
        f"lag(total_claims) {month_window(partition_keys)} AS prior_month_claims",
        f"lag(fraud_claims) {month_window(partition_keys)} AS prior_fraud",
    )
