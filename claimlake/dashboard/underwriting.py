"""Datasets for the underwriting page: claim distributions and claim cost versus premium."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.measures import (
    APPROVAL_RATE,
    AMOUNT_TOTAL_TYPE,
    SHARE_OF_CLAIMS,
    bucketize,
    rate_or_default,
)
from claimlake.operators.counting import create_literal_df
from claimlake.operators.details import sliced_claims
from claimlake.operators.quantiles import exact_percentiles
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import sum_measures, aggregate_claims
from claimlake.reports.listings import with_premium_quartile
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book


def claims_by_age_band(
    spark: SparkSession,
    source: Source,
    edges: Sequence[int] = (25, 35, 45, 55, 65),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the count and share of claims per policyholder age band.

    Each edge is the inclusive lower bound of a band.
    """
    inner_labels = [f"{low}-{high - 1}" for low, high in pairwise(edges)]
    age_band = F.expr(
        bucketize("age", edges, [f"under {edges[0]}", *inner_labels, f"{edges[-1]}+"])
    )
    totals_by_age = aggregate_claims(
        open_book(spark, source), ["age"], slicers
    ).withColumn("age_band", age_band)
    return sum_measures(totals_by_age, ["age_band"]).selectExpr(
        "age_band", "total_claims AS claim_count", f"{SHARE_OF_CLAIMS} AS pct_of_claims"
    )


def claim_amount_percentiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (25, 50, 75),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute exact, interpolated claim amount percentiles, used to set status thresholds."""
    claims = sliced_claims(open_book(spark, source), slicers).select(
        "total_claim_amount"
    )
    # Percentiles take several passes, so materialize to avoid recomputing the slicer joins.
    claims = materialize(claims) if slicers else claims
    amounts = exact_percentiles(claims, "total_claim_amount", percents)
    rows = zip(percents, amounts, strict=True)
    return create_literal_df(
        spark, rows, {"percentile": "int", "claim_amount": "double"}
    )


def underwriting_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate premium, claims and approved cost by coverage tier and overall premium quartile.

    Policies without claims are included, since their premiums offset the cost of the others.
    """
    book = open_book(spark, source)
    totals_by_policy = aggregate_claims(book, ["policy_number"])
    group_keys = ["policy_csl", "premium_quartile"]
    return sum_measures(
        with_premium_quartile(book.policies).join(
            totals_by_policy, "policy_number", "left"
        ),
        group_keys,
        F.count("*").alias("total_policies"),
        F.count("total_claims").alias("policies_with_claims"),
        F.expr(
            f"CAST(sum(policy_annual_premium) AS {AMOUNT_TOTAL_TYPE}) AS total_premium"
        ),
    ).selectExpr(
        *group_keys,
        "total_policies",
        "policies_with_claims",
        "total_premium",
        "total_claims",
        "total_claim_amount",
        "approved_amount",
        f"{rate_or_default(APPROVAL_RATE, 0)} AS approval_rate_pct",
    )
