"""Monthly trend reports. Unlike the dashboard timeline, these omit months with no data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.arithmetic import percent_change
from claimlake.functions.measures import FRAUD_RATE, INCIDENT_MONTH
from claimlake.operators.months import moving_average, month_window
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import aggregate_claims
from claimlake.sources.tables import Source, open_book


def monthly_claim_trend(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return the claim count, cost and fraud rate by incident month.

    Late-arriving claims count toward their incident month, so the trend reflects when losses
    occurred rather than when they were filed.
    """
    fraud_rate = f"{FRAUD_RATE} AS fraud_rate_pct"
    return _aggregate_by_month(
        spark, source, "total_claim_amount", fraud_rate, slicers=slicers
    )


def monthly_volume_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's change in claim count from the previous month with claims.

    Highlights spikes, such as those caused by storms. The first month has no prior value.
    """
    prior_count = f"lag(total_claims) {month_window()}"
    return _aggregate_by_month(
        spark,
        source,
        "total_claim_amount AS total_amount",
        f"{prior_count} AS prior_month_count",
        f"{percent_change('total_claims', prior_count)} AS mom_volume_change_pct",
    )


def monthly_moving_average(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Return the moving average of claim counts over the last ``months`` months with claims.

    Smooths out isolated spikes. The first rows are averaged over a partial window.
    """
    average = moving_average("total_claims", months)
    return _aggregate_by_month(spark, source, f"{average} AS moving_avg_{months}mo")


def monthly_incidents_in_state(
    spark: SparkSession,
    source: Source,
    state: str = "OH",
    since: date = date(2015, 1, 1),
) -> DataFrame:
    """Return monthly counts of the incidents in ``state`` on or after ``since``.

    Includes incidents without a claim, so regional losses are visible before claims are filed.
    """
    return (
        open_book(spark, source)
        .incidents.filter(
            (F.col("incident_state") == state) & (F.col("incident_date") >= since)
        )
        .groupBy(F.expr(f"{INCIDENT_MONTH} AS incident_month"), "incident_state")
        .agg(F.count("*").alias("incident_count"))
    )


def _aggregate_by_month(
    spark: SparkSession, source: Source, *measures: str, slicers: Slicers | None = None
) -> DataFrame:
    return (
        aggregate_claims(open_book(spark, source), ["claim_month"], slicers)
        .selectExpr("claim_month", "total_claims AS claim_count", *measures)
        .orderBy("claim_month")
    )
