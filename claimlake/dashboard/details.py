"""Datasets for the claim details page, the drill-through target for a state or coverage tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.operators.details import select_claim_details
from claimlake.operators.slicing import Slicers
from claimlake.operators.tallies import aggregate_claims
from claimlake.reports.listings import DETAIL_COLUMNS
from claimlake.sources.tables import Source, open_book


def all_claim_details(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return one denormalised row per claim and vehicle on its policy, filtered by ``slicers``."""
    columns = ["claim_id", "vehicle_id", *DETAIL_COLUMNS]
    return select_claim_details(open_book(spark, source), columns, slicers)


def drill_through(
    spark: SparkSession,
    source: Source,
    state: str | None = "OH",
    coverage_tier: str | None = "250/500",
) -> DataFrame:
    """Return claim details for an incident state and coverage tier. ``None`` disables a filter."""
    filters = {"incident_state": state, "policy_csl": coverage_tier}
    slicers = {
        attribute: [value] for attribute, value in filters.items() if value is not None
    }
    return all_claim_details(spark, source, slicers)


def claims_by_policy_type(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Count claims by coverage tier, the only policy type attribute available."""
    tier_totals_df = aggregate_claims(open_book(spark, source), ["policy_csl"], slicers)
    return tier_totals_df.select("policy_csl", "total_claims")
