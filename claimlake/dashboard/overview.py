"""Datasets for the overview page: KPI cards, their measures and red/amber/green (RAG) statuses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.arithmetic import rate_sort_key, ratio
from claimlake.functions.literals import text
from claimlake.functions.measures import (
    APPROVAL_RATE,
    AVG_APPROVED_CLAIM,
    AVG_CLAIM,
    DENIAL_RATE,
    FRAUD_RATE,
    rate_or_default,
)
from claimlake.functions.ratings import (
    DEFAULT_THRESHOLDS,
    PALETTE,
    Thresholds,
    status_colour,
)
from claimlake.operators.counting import union_by_name
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import sum_measures, aggregate_claims
from claimlake.sources.tables import Source, open_book

_CARD_RATES = (
    f"{rate_or_default(FRAUD_RATE, 0)} AS fraud_rate_pct",
    f"{rate_or_default(APPROVAL_RATE, 0)} AS approval_rate_pct",
)

_PORTFOLIO_SCOPE = ("'book' AS scope", "'all' AS scope_value")

# Low-cardinality incident attributes that can be used as matrix axes.
MATRIX_AXES = (
    "incident_type",
    "collision_type",
    "incident_severity",
    "authorities_contacted",
    "incident_state",
    "incident_hour_of_the_day",
    "property_damage",
    "police_report_available",
)


def portfolio_policy_cards(
    spark: SparkSession, source: Source, scope: str = "policy_csl"
) -> DataFrame:
    """Return the policy count and average premium for the whole portfolio and by ``scope``.

    Policies without claims are included. A duplicated policy number is counted once, but all of
    its rows contribute to the average.
    """
    policies_df = open_book(spark, source).policies
    avg_premium = ratio(
        "sum(policy_annual_premium)", "count(policy_annual_premium)", precision=10
    )
    agg_exprs = [
        F.count_distinct("policy_number").alias("total_policies"),
        F.expr(avg_premium).alias("avg_annual_premium"),
    ]
    scope_cols = [
        F.lit(scope).alias("scope"),
        F.col(scope).cast("string").alias("scope_value"),
    ]
    portfolio_df = policies_df.agg(*agg_exprs).selectExpr(*_PORTFOLIO_SCOPE, "*")
    return portfolio_df.unionByName(policies_df.groupBy(*scope_cols).agg(*agg_exprs))


def sliced_kpis(
    spark: SparkSession,
    source: Source,
    severities: Sequence[str] = ("Heavy", "Write-Off"),
    coverage_tiers: Sequence[str] = ("250/500", "750/1500"),
) -> DataFrame:
    """Return the four KPI card values in one row, filtered by severity and coverage tier.

    If no claims match, the count and both rates are 0 and the average is null.
    """
    slicers = {"incident_severity": severities, "policy_csl": coverage_tiers}
    return aggregate_claims(open_book(spark, source), slicers=slicers).selectExpr(
        "total_claims", f"{AVG_CLAIM} AS avg_claim_amount", *_CARD_RATES
    )


def base_measures(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("incident_state",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return claim counts and amounts, with the count and average premium of their policies.

    Each policy is counted once per group, regardless of its number of claims. A policy missing
    from the policies table is still counted, but is excluded from the average premium.
    """
    book = open_book(spark, source)
    premiums_df = book.policies.select("policy_number", "policy_annual_premium")
    policy_totals_df = aggregate_claims(book, [*by, "policy_number"], slicers)
    return sum_measures(
        policy_totals_df.join(premiums_df, "policy_number", "left"),
        by,
        F.count("*").alias("total_policies"),
        F.count("policy_annual_premium").alias("stored_policies"),
        F.sum("policy_annual_premium").alias("premiums"),
    ).selectExpr(
        *by,
        "total_claims",
        "total_claim_amount",
        f"{AVG_CLAIM} AS avg_claim_amount",
        "fraud_claims",
        "approved_claims",
        "denied_claims",
        "total_policies",
        f"{ratio('premiums', 'stored_policies', precision=10)} AS avg_annual_premium",
    )


def claim_component_totals(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("incident_type",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Sum the injury, property, vehicle and stored total claim amounts for each group.

    Shows which type of damage drives the cost. Denied claims are included.
    """
    component_cols = [
        "total_injury_claim",
        "total_property_claim",
        "total_vehicle_claim",
    ]
    totals_df = aggregate_claims(open_book(spark, source), by, slicers)
    return totals_df.select(*by, *component_cols, "total_claim_amount")


def rate_measures(
    spark: SparkSession,
    source: Source,
    down: str = "incident_type",
    across: str = "incident_severity",
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return fraud, approval and denial rates for the cross product of two incident attributes.

    Combinations without claims are included. They have no approvals, so their denial rate is 100.
    """
    if not {down, across} <= set(MATRIX_AXES):
        raise ValueError(f"The axes of the matrix must be among {MATRIX_AXES}")
    book = open_book(spark, source)
    # Only the distinct axis values go to a single task; they are far smaller than the full matrix.
    matrix_df = (
        book.incidents.select(down, across)
        .distinct()
        .agg(F.collect_set(down).alias(down), F.collect_set(across).alias(across))
        .withColumn(down, F.explode(down))
        .withColumn(across, F.explode(across))
    )
    cells_df = union_by_name(
        [aggregate_claims(book, [down, across], slicers), matrix_df], fill_missing=True
    )
    return sum_measures(cells_df, [down, across]).selectExpr(
        down,
        across,
        "total_claims",
        *_CARD_RATES,
        f"{rate_or_default(DENIAL_RATE, 100)} AS denial_rate_pct",
        f"{AVG_APPROVED_CLAIM} AS avg_approved_claim",
    )


def kpi_rag_status(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("incident_severity",),
    slicers: Slicers | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    palette: Mapping[str, str] = PALETTE,
) -> DataFrame:
    """Return the value, RAG status and display colour of each rated KPI (three rows per group).

    The dashboard only renders the result, so the thresholds are defined in one place.
    """
    return (
        aggregate_claims(open_book(spark, source), by, slicers)
        .selectExpr(*by, thresholds.rated_kpis)
        .selectExpr("*", f"{status_colour('status', palette)} AS colour")
    )


def overall_rag_status(
    spark: SparkSession,
    source: Source,
    scope: str = "incident_state",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the three KPI statuses and an overall status, for the portfolio and by ``scope``.

    The overall status is the worst of the three, so it shows whether any KPI needs attention.
    """
    book = open_book(spark, source)
    portfolio_df = aggregate_claims(book, slicers=slicers).selectExpr(
        *_PORTFOLIO_SCOPE, "*"
    )
    scope_totals_df = aggregate_claims(book, [scope], slicers).selectExpr(
        f"{text(scope)} AS scope",
        f"string({scope}) AS scope_value",
        f"* EXCEPT ({scope})",
    )
    return (
        portfolio_df.filter("total_claims > 0")
        .unionByName(scope_totals_df)
        .selectExpr(
            "scope",
            "scope_value",
            f"{thresholds.fraud_status} AS fraud_status",
            f"{thresholds.approval_status} AS approval_status",
            f"{thresholds.amount_status} AS amount_status",
            f"{thresholds.overall_status} AS overall_status",
        )
    )


def approval_by_severity(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the approval rate and RAG status by incident severity, flagging the best and worst.

    Shows whether claims for severe incidents are denied more often. All tied rows are flagged.
    """
    sort_key = rate_sort_key("approved_claims", "total_claims")
    return aggregate_claims(
        open_book(spark, source), ["incident_severity"], slicers
    ).selectExpr(
        "incident_severity",
        "total_claims",
        "approved_claims",
        f"{APPROVAL_RATE} AS approval_rate_pct",
        f"{thresholds.approval_status} AS approval_status",
        f"rank() OVER (ORDER BY {sort_key} DESC) = 1 AS is_best",
        f"rank() OVER (ORDER BY {sort_key}) = 1 AS is_worst",
    )
