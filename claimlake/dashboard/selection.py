"""Dashboard datasets built from one slicer selection, so all cards and charts are consistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.literals import text
from claimlake.functions.measures import HEADLINE_KPIS, MONTH_LABEL, bucketize
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.operators.details import select_claim_details, join_to_claims
from claimlake.operators.quantiles import with_median_shares
from claimlake.operators.slicing import Between, Slicers, slice_table
from claimlake.operators.tallies import sum_measures, with_measures
from claimlake.reports.portfolio import CLAIM_TIER_EDGES, CLAIM_TIERS
from claimlake.schema import CLAIMS, INCIDENTS, POLICIES
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book

# Maps each card or chart dataset to the SQL expression for its grouping label.
_DATASET_LABELS = {
    "cards": "'all'",
    "claim_month": MONTH_LABEL,
    "incident_state": "incident_state",
    "incident_severity": "incident_severity",
    "policy_csl": "policy_csl",
    "claim_tier": bucketize("total_claim_amount", CLAIM_TIER_EDGES, CLAIM_TIERS),
}


def build_slicers(
    months: tuple[date, date] | None = None,
    states: Sequence[str] | None = None,
    severities: Sequence[str] | None = None,
    coverage_tiers: Sequence[str] | None = None,
) -> Slicers:
    """Build the dashboard's four slicers. An omitted slicer applies no filter.

    Args:
        months: The first and last incident month, each given as any date in that month.
    """
    filters = {
        "claim_month": months and Between(*(day.replace(day=1) for day in months)),
        "incident_state": states,
        "incident_severity": severities,
        "policy_csl": coverage_tiers,
    }
    return {
        attribute: allowed
        for attribute, allowed in filters.items()
        if allowed is not None
    }


def select_claims(book: Book, slicers: Slicers) -> Book:
    """Filter the book to claims whose incident and policy exist and match the slicers.

    The claims are materialized once, so all downstream datasets use the same rows. Policies are
    deduplicated by policy number, keeping the row with the lowest id.
    """
    min_policy_ids = book.policies.groupBy("policy_number").agg(
        F.min("policy_id").alias("policy_id")
    )
    policies = slice_table(book, POLICIES, slicers).join(
        min_policy_ids, "policy_id", "left_semi"
    )
    policies = materialize(policies)
    incidents = slice_table(book, INCIDENTS, slicers).select(*INCIDENTS.columns)
    claims = slice_table(book, CLAIMS, slicers)
    for parent_df, join_key in (
        (incidents, "incident_id"),
        (policies, "policy_number"),
    ):
        claims = join_to_claims(
            book, claims, parent_df.select(join_key), join_key, "left_semi"
        )
    filtered_tables = {
        POLICIES: policies,
        INCIDENTS: incidents,
        CLAIMS: materialize(claims),
    }
    return Book(
        lambda table: (
            filtered_tables[table] if table in filtered_tables else book[table]
        )
    )


def kpi_datasets(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the KPIs, exact median and status per ``label`` of each card and chart dataset."""
    dimension_columns = [
        "incident_date",
        "incident_state",
        "incident_severity",
        "policy_csl",
    ]
    claims = select_claim_details(
        open_book(spark, source), [*CLAIMS.columns, *dimension_columns]
    )
    stack_args = ", ".join(
        f"{text(dataset)}, {label}" for dataset, label in _DATASET_LABELS.items()
    )
    labelled_claims = with_measures(claims).selectExpr(
        "*",
        "total_claim_amount AS amount",
        f"stack({len(_DATASET_LABELS)}, {stack_args}) AS (dataset, label)",
    )
    group_keys = ["dataset", "label"]
    totals_by_amount = materialize(
        sum_measures(labelled_claims, [*group_keys, "amount"])
    )
    median = F.expr("CAST(sum(median_share) AS DECIMAL(14,4)) AS median_claim_amount")
    count, mean, *rates = HEADLINE_KPIS
    median_shares = with_median_shares(
        totals_by_amount, group_keys, "amount", "total_claims"
    )
    return sum_measures(median_shares, group_keys, median).selectExpr(
        *group_keys,
        count,
        "total_claim_amount",
        mean,
        "median_claim_amount",
        *rates,
        f"{thresholds.overall_status} AS overall_status",
    )
