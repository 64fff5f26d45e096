"""Datasets for the fraud page: fraud by region and customer segment, and the largest cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.arithmetic import rate_diff_pp, rate_sort_key
from claimlake.functions.literals import text
from claimlake.functions.measures import FRAUD_KPIS, FRAUD_RATE, rate_or_default
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.operators.counting import union_by_name
from claimlake.operators.details import select_claim_details
from claimlake.operators.slicing import Slicers, apply_slicers
from claimlake.operators.tallies import MEASURES, sum_measures, aggregate_claims
from claimlake.sources.tables import Source, open_book

REGION_KINDS = ("incident_state", "policy_state")
SEGMENT_ATTRIBUTES = (
    "insured_sex",
    "insured_education_level",
    "insured_occupation",
    "insured_hobbies",
    "insured_relationship",
)


def regional_fraud(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[str] = REGION_KINDS,
    slicers: Slicers | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the fraud rate and RAG status by incident state and by policy state.

    Comparing the two distinguishes a local problem from an underwriting problem. A claim with no
    matching incident or policy is excluded from the corresponding breakdown only.
    """
    book = open_book(spark, source)
    return union_by_name(
        aggregate_claims(book, [region_col], slicers).selectExpr(
            f"{text(region_col)} AS region_kind",
            f"{region_col} AS region",
            *FRAUD_KPIS,
            f"{thresholds.fraud_status} AS fraud_status",
        )
        for region_col in kinds
    )


def selected_region_kpis(
    spark: SparkSession,
    source: Source,
    states: Sequence[str] | None = ("OH", "GA", "NV"),
    region: str = "incident_state",
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return one row with the claim counts and fraud rate across the states selected on the map.

    ``states=None`` includes all states. Any slicer on the region column is applied as well.
    """
    state_filter = {} if states is None else {region: states}
    region_totals_df = aggregate_claims(open_book(spark, source), [region], slicers)
    return sum_measures(apply_slicers(region_totals_df, state_filter), []).selectExpr(
        "total_claims",
        "fraud_claims",
        f"{rate_or_default(FRAUD_RATE, 0)} AS fraud_rate_pct",
    )


def rank_regions_by_fraud(
    spark: SparkSession,
    source: Source,
    region: str = "incident_state",
    slicers: Slicers | None = None,
) -> DataFrame:
    """Rank states by unrounded fraud rate and flag the highest and lowest. Ties share a rank."""
    sort_key = rate_sort_key("fraud_claims", "total_claims")
    return (
        aggregate_claims(open_book(spark, source), [region], slicers)
        .selectExpr("*", f"rank() OVER (ORDER BY {sort_key} DESC) AS fraud_rank")
        .selectExpr(
            region,
            "total_claims",
            f"{FRAUD_RATE} AS fraud_rate_pct",
            "fraud_rank",
            "fraud_rank = 1 AS is_highest",
            "fraud_rank = max(fraud_rank) OVER () AS is_lowest",
        )
    )


def fraud_by_occupation(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return the fraud rate by policyholder occupation.

    The rate is based on claims rather than customers, so each customer is weighted by claim count.
    """
    occupation_totals_df = aggregate_claims(
        open_book(spark, source), ["insured_occupation"], slicers
    )
    return occupation_totals_df.selectExpr("insured_occupation", *FRAUD_KPIS)


def fraud_by_customer_segment(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the fraud rate and amount for each value of each customer attribute.

    Shows which segments drive fraud. ``gap_pp`` is the difference from the overall fraud rate, in
    percentage points.
    """
    segments_df = aggregate_claims(
        open_book(spark, source), attributes, slicers
    ).unpivot(list(MEASURES), list(attributes), "attribute", "segment")
    rate_diff = rate_diff_pp("fraud_claims", "total_claims", "all_fraud", "all_claims")
    return (
        sum_measures(segments_df, ["attribute", "segment"])
        .selectExpr(
            "*",
            "sum(fraud_claims) OVER (PARTITION BY attribute) AS all_fraud",
            "sum(total_claims) OVER (PARTITION BY attribute) AS all_claims",
        )
        .selectExpr(
            "attribute",
            "segment",
            *FRAUD_KPIS,
            "fraud_amount",
            f"{rate_diff} AS gap_pp",
        )
    )


def top_fraud_claims(
    spark: SparkSession, source: Source, limit: int = 20, slicers: Slicers | None = None
) -> DataFrame:
    """Return the largest claims flagged as fraud, with incident details where available.

    Investigating these offers the greatest savings. Ties are broken by ascending claim ID.
    """
    book = open_book(spark, source)
    claim_cols = ["claim_id", "policy_number", "total_claim_amount", "claim_status"]
    incident_cols = ["incident_date", "incident_state", "incident_severity"]
    sort_cols = [F.desc("total_claim_amount"), "claim_id"]
    fraud_slicers = {**(slicers or {}), "fraud_reported": [True]}
    claims_df = select_claim_details(book, [*claim_cols, "incident_id"], fraud_slicers)
    top_claims_df = claims_df.orderBy(*sort_cols).limit(limit)
    # Both broadcasts hold at most ``limit`` rows, so the incidents are scanned but not shuffled.
    incidents_df = book.incidents.select("incident_id", *incident_cols).join(
        F.broadcast(top_claims_df), "incident_id", "left_semi"
    )
    return (
        top_claims_df.join(F.broadcast(incidents_df), "incident_id", "left")
        .select(*claim_cols, *incident_cols)
        .orderBy(*sort_cols)
    )
