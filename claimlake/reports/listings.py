"""Detail reports with one row per claim, incident or policy.

Results are unordered by default. With a ``limit``, a report returns the top N in its sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.measures import AVG_CLAIM
from claimlake.operators.details import select_claim_details, read_materialized_join
from claimlake.operators.joins import lookup_join
from claimlake.operators.ordering import rank_within_group, running_total
from claimlake.operators.quantiles import exact_percentiles, to_cents, with_ntile
from claimlake.schema import CLAIMS, INCIDENTS, POLICIES
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book

# Columns of a denormalized claim row, in table order: customer, policy, vehicle, incident, claim.
DETAIL_COLUMNS = (
    "customer_id",
    "age",
    "insured_sex",
    "insured_occupation",
    "policy_number",
    "policy_state",
    "policy_csl",
    "policy_annual_premium",
    "auto_make",
    "auto_model",
    "auto_year",
    "incident_date",
    "incident_type",
    "incident_severity",
    "incident_state",
    "total_claim_amount",
    "fraud_reported",
    "claim_status",
)


def claim_details(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Denormalize all five tables into one row per claim and insured vehicle.

    Gives claim handlers a complete view of each claim. Claims with no matching incident, policy,
    customer or vehicle are excluded.
    """
    details_df = select_claim_details(
        open_book(spark, source), ["claim_id", *DETAIL_COLUMNS]
    )
    return _apply_limit(details_df, limit, "claim_id")


def claims_in_incident_state(
    spark: SparkSession, source: Source, state: str = "OH"
) -> DataFrame:
    """Return claims for incidents in the given state, with their policy and customer.

    Serves as a regional office's case list. The state where the policy was underwritten is ignored.
    """
    columns = [
        "claim_id",
        "customer_id",
        "policy_number",
        "incident_date",
        "total_claim_amount",
    ]
    return select_claim_details(
        open_book(spark, source), columns, {"incident_state": [state]}
    )


def incidents_without_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return incidents with no matching claim. A warehouse populated only by loads has none."""
    book = open_book(spark, source)
    claimed_incident_ids = book.claims.select("incident_id").distinct()
    return book.incidents.select("incident_id", "policy_number").join(
        claimed_incident_ids, "incident_id", "left_anti"
    )


def policies_with_fraud(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return one row per policy with at least one claim flagged as fraud.

    These policies should be reviewed before renewal.
    """
    book = open_book(spark, source)
    fraud_policy_numbers = (
        book.claims.filter("fraud_reported").select("policy_number").distinct()
    )
    policies = book.policies.join(
        fraud_policy_numbers, "policy_number", "left_semi"
    ).select(*POLICIES.columns)
    return _apply_limit(policies, limit, "policy_number")


def above_occupation_average(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return claims above the rounded average claim amount for the policyholder's occupation.

    Highlights claims that are large relative to those of similar customers.
    """
    columns = ["claim_id", "customer_id", "insured_occupation", "total_claim_amount"]
    claims = materialize(select_claim_details(open_book(spark, source), columns))
    occupation_averages = (
        claims.groupBy("insured_occupation")
        .agg(
            F.count("*").alias("total_claims"),
            F.sum("total_claim_amount").alias("total_claim_amount"),
        )
        .selectExpr("insured_occupation", f"{AVG_CLAIM} AS avg_amount_in_occupation")
    )
    above_average_df = (
        lookup_join(claims, materialize(occupation_averages), ["insured_occupation"])
        .filter("total_claim_amount > avg_amount_in_occupation")
        .select(*columns, "avg_amount_in_occupation")
    )
    return _apply_limit(
        above_average_df, limit, F.desc("total_claim_amount"), "claim_id"
    )


def claims_above_median(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return claims above the exact, interpolated median amount.

    This is the costlier half of the portfolio. Unlike the mean, the median is robust to outliers.
    """
    claims = open_book(spark, source).claims
    (median,) = exact_percentiles(claims, "total_claim_amount", [50])
    above_median_df = (
        claims.select("claim_id", "policy_number", "total_claim_amount")
        .filter(F.col("total_claim_amount") > F.lit(median))
        .withColumn("median_amount", F.lit(median).cast("double"))
    )
    return _apply_limit(
        above_median_df, limit, F.desc("total_claim_amount"), "claim_id"
    )


def rank_claims_in_state(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Rank claims by amount within each incident state. Ties share a rank.

    Identifies each state's largest claims, regardless of how they compare with other states.
    """
    claims = _materialize_amounts(open_book(spark, source), "incident_state")
    ranked_df = rank_within_group(
        claims, "incident_state", "total_claim_amount", "rank_in_state"
    )
    return _apply_limit(ranked_df, limit, "incident_state", "rank_in_state", "claim_id")


def running_claim_total(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Compute the running total of all claim amounts, ordered by incident date.

    Shows which claim pushed cumulative losses past a given budget. Ties are broken by claim ID.
    """
    sort_cols = ["incident_date", "claim_id"]
    claims = _materialize_amounts(open_book(spark, source), "incident_date", limit)
    return running_total(
        claims, sort_cols, "total_claim_amount", "running_total_claim_amount"
    )


def with_premium_quartile(policies: DataFrame, tiles: int = 4) -> DataFrame:
    """Add ``premium_quartile``, where 1 is the lowest. Ties are broken by policy number."""
    sort_cols = [to_cents("policy_annual_premium"), "policy_number"]
    return with_ntile(policies, sort_cols, tiles, "premium_quartile")


def premium_quartiles(
    spark: SparkSession, source: Source, tiles: int = 4, limit: int | None = None
) -> DataFrame:
    """Split policies by annual premium into buckets whose sizes differ by at most one.

    Used to compare pricing across buckets. Equal premiums can fall into different buckets.
    """
    policies = open_book(spark, source).policies.select(
        "policy_number", "policy_annual_premium"
    )
    sort_cols = [F.desc("policy_annual_premium"), F.desc("policy_number")]
    return _apply_limit(with_premium_quartile(policies, tiles), limit, *sort_cols)


def _materialize_amounts(
    book: Book, incident_column: str, limit: int | None = None
) -> DataFrame:
    """Return claim amounts, materializing them if needed so that repeated reads are cheap."""
    columns = [incident_column, "claim_id", "total_claim_amount"]
    claims = _apply_limit(
        select_claim_details(book, columns), limit, incident_column, "claim_id"
    )
    is_materialized = (
        limit is None
        and read_materialized_join(book, CLAIMS, INCIDENTS, columns) is not None
    )
    return claims if is_materialized else materialize(claims)


def _apply_limit(
    df: DataFrame, limit: int | None, *sort_cols: Column | str
) -> DataFrame:
    return df if limit is None else df.orderBy(*sort_cols).limit(limit)
