"""Cost and fraud reports for the whole portfolio and its segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.arithmetic import percent, rate_diff_numerator, ratio
from claimlake.functions.measures import (
    AVG_CLAIM,
    FRAUD_KPIS,
    FRAUD_RATE,
    FRAUD_COUNT_COLUMNS,
    HEADLINE_KPIS,
    AMOUNT_TOTAL_TYPE,
    SHARE_OF_CLAIMS,
    bucketize,
)
from claimlake.operators.details import sliced_claims
from claimlake.operators.joins import salted_join
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import sum_measures, aggregate_claims, with_measures
from claimlake.sources.tables import Source, open_book

CLAIM_TIERS = ("Low", "Medium", "High")
CLAIM_TIER_EDGES = (5_000, 30_000)


def portfolio_kpis(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return the claim count, average amount, fraud rate and approval rate as a single row.

    These are the portfolio's four headline KPIs. The approval rate uses the stored claim status,
    even where it conflicts with the fraud flag.
    """
    return aggregate_claims(open_book(spark, source), slicers=slicers).selectExpr(
        *HEADLINE_KPIS
    )


def claims_by_severity(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return claim volume and cost by incident severity, highest total cost first.

    Shows whether cost is driven by many minor incidents or a few severe ones.
    """
    return (
        aggregate_claims(open_book(spark, source), ["incident_severity"], slicers)
        .selectExpr(
            "incident_severity",
            "total_claims AS claim_count",
            f"{AVG_CLAIM} AS avg_claim_amount",
            "total_claim_amount",
        )
        .orderBy(F.desc("total_claim_amount"))
    )


def fraud_by_policy_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraud rate by underwriting state, highest first.

    Attributes fraud to where the policy was underwritten, not where the incident occurred. All
    claims are included, regardless of status.
    """
    state_totals = aggregate_claims(
        open_book(spark, source), ["policy_state"], tallies=FRAUD_COUNT_COLUMNS
    )
    return state_totals.selectExpr("policy_state", *FRAUD_KPIS).orderBy(
        F.desc("fraud_rate_pct")
    )


def states_above_overall_fraud(spark: SparkSession, source: Source) -> DataFrame:
    """Return underwriting states whose unrounded fraud rate exceeds the pooled overall rate.

    These are the states to investigate first. Pooling keeps small states from skewing the baseline.
    """
    return (
        aggregate_claims(
            open_book(spark, source), ["policy_state"], tallies=FRAUD_COUNT_COLUMNS
        )
        .selectExpr(
            "*",
            "sum(fraud_claims) OVER () AS all_fraud",
            "sum(total_claims) OVER () AS all_claims",
        )
        .filter(
            f"{rate_diff_numerator('fraud_claims', 'total_claims', 'all_fraud', 'all_claims')} > 0"
        )
        .selectExpr(
            "policy_state",
            "total_claims",
            "fraud_claims",
            f"{FRAUD_RATE} AS state_fraud_rate_pct",
            f"{percent('all_fraud', 'all_claims')} AS overall_fraud_rate_pct",
        )
        .orderBy(F.desc("state_fraud_rate_pct"))
    )


def coverage_tier_summary(
    spark: SparkSession,
    source: Source,
    more_than: int = 50,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the average premium and claim for coverage tiers with over ``more_than`` claims.

    Shows whether more expensive coverage has larger claims; smaller tiers are excluded as too
    noisy. Both ``policy_count`` and the average premium count a policy once per claim.
    """
    book = open_book(spark, source)
    policy_totals = aggregate_claims(book, ["policy_number"], slicers).join(
        book.policies, "policy_number"
    )
    weighted_premium_sum = F.expr("sum(policy_annual_premium * total_claims)").cast(
        AMOUNT_TOTAL_TYPE
    )
    return (
        sum_measures(
            policy_totals, ["policy_csl"], weighted_premium_sum.alias("premiums")
        )
        .filter(F.col("total_claims") > more_than)
        .selectExpr(
            "policy_csl",
            "total_claims AS policy_count",
            f"{ratio('premiums', 'total_claims', precision=10)} AS avg_annual_premium",
            f"{AVG_CLAIM} AS avg_claim_amount",
        )
        .orderBy(F.desc("avg_claim_amount"))
    )


def costliest_vehicle_models(
    spark: SparkSession, source: Source, at_least: int = 5, limit: int = 10
) -> DataFrame:
    """Return the top vehicle models by average claim, among those with ``at_least`` claims.

    These are candidates for repricing. Ties are broken by make and model. Claims have no vehicle
    key, so each is counted once for every vehicle on its policy.
    """
    book = open_book(spark, source)
    model_columns = ["auto_make", "auto_model"]
    policy_totals = aggregate_claims(book, ["policy_number"])
    vehicle_totals = salted_join(
        book.vehicles, policy_totals, ["policy_number"], row_id="vehicle_id"
    )
    return (
        sum_measures(vehicle_totals, model_columns)
        .filter(F.col("total_claims") >= at_least)
        .selectExpr(
            *model_columns,
            "total_claims AS claim_count",
            f"{AVG_CLAIM} AS avg_claim_amount",
        )
        .orderBy(F.desc("avg_claim_amount"), *model_columns)
        .limit(limit)
    )


def claim_tier_distribution(
    spark: SparkSession,
    source: Source,
    edges: Sequence[int] = CLAIM_TIER_EDGES,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the count, average amount and share of low, medium and high claims.

    ``edges`` holds the lower bounds of the medium and high tiers. The report shows what share of
    claims is small enough for fast-track handling.
    """
    tier = F.expr(bucketize("total_claim_amount", edges, CLAIM_TIERS))
    claims = with_measures(sliced_claims(open_book(spark, source), slicers))
    return (
        sum_measures(claims.withColumn("claim_tier", tier), ["claim_tier"])
        .selectExpr(
            "claim_tier",
            "total_claims AS claim_count",
            f"{AVG_CLAIM} AS avg_amount_in_tier",
            f"{SHARE_OF_CLAIMS} AS pct_of_all_claims",
        )
        .orderBy("avg_amount_in_tier")
    )
