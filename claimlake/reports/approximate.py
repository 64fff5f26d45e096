"""Approximate reports that use fixed-size sketches to trade some accuracy for speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.details import select_claim_details
from claimlake.sources.tables import Source, open_book

# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.0005

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_HLL_BITS = 15


def approx_claim_percentiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate claim amount percentiles per incident state, for recalibrating status thresholds."""
    book = open_book(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    amount = F.col("total_claim_amount").cast("double")
    quantiles = F.percentile_approx(amount, probabilities, accuracy=int(1 / RANK_ERROR))
    return (
        select_claim_details(book, ["incident_state", "total_claim_amount"])
        .groupBy("incident_state")
        .agg(F.count("*").alias("total_claims"), quantiles.alias("claim_amount"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .selectExpr(
            "incident_state",
            "total_claims",
            "inline(arrays_zip(percentile, claim_amount))",
        )
        .select("incident_state", "percentile", "total_claims", "claim_amount")
    )


def approx_distinct_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct policies with claims per month, per year and overall.

    Distinct counts are not additive, but monthly sketches can be merged without rescanning claims.
    """
    book = open_book(spark, source)
    periods = "array(date_format(claim_month, 'yyyy-MM'), date_format(claim_month, 'yyyy'), 'all')"
    return (
        select_claim_details(book, ["claim_month", "policy_number"])
        .groupBy("claim_month")
        .agg(
            F.count("*").alias("claims"),
            F.expr(f"hll_sketch_agg(policy_number, {_HLL_BITS}) AS policies"),
        )
        .selectExpr("claims", "policies", f"explode({periods}) AS period_label")
        .groupBy("period_label")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.expr("hll_sketch_estimate(hll_union_agg(policies)) AS approx_policies"),
        )
    )


def approx_premium_quartiles(
    spark: SparkSession, source: Source, num_bands: int = 4
) -> DataFrame:
    """Assign policies to premium bands of roughly equal size. Equal premiums share a band."""
    policies = open_book(spark, source).policies
    probabilities = [band / num_bands for band in range(1, num_bands)]
    boundaries = policies.approxQuantile(
        "policy_annual_premium", probabilities, RANK_ERROR
    )
    indicator_exprs = [
        f"IF(policy_annual_premium > {boundary:.2f}, 1, 0)" for boundary in boundaries
    ]
    return policies.selectExpr(
        "policy_number",
        "policy_annual_premium",
        f"{' + '.join(['1', *indicator_exprs])} AS premium_band",
    )
