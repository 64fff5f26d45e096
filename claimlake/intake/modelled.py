"""Previews of the surrogate keys and warehouse rows that loading the inputs would produce."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.operators import modelling
from claimlake.operators.cleaning import clean_feed
from claimlake.operators.screening import validate_feed, screen_feed
from claimlake.schema import (
    CLAIMS,
    CUSTOMERS,
    FEED,
    INCIDENTS,
    POLICIES,
    STAGING,
    VEHICLES,
    Table,
)
from claimlake.sources.book import Book
from claimlake.sources.tables import open_book, read_table

# Use a fixed timestamp so that previews are comparable across runs.
PREVIEW_TIME = datetime(2018, 1, 1)


def keys_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive customer and incident keys to all feed rows in arrival order.

    The keys depend only on that order, not on storage layout or partitioning.
    """
    feed_df = read_table(spark, folder, FEED).select("feed_position", "policy_number")
    return modelling.assign_keys_by_position(feed_df).select(
        *feed_df.columns, "customer_id", "incident_id"
    )


def keys_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customer keys to staged rows by policy number, starting after the maximum stored key.

    Null policy numbers sort last, and gaps in the stored keys are not filled.
    """
    max_key = modelling.last_key(open_book(spark, folder).customers, "customer_id")
    policy_numbers_df = read_table(spark, folder, STAGING).select("policy_number")
    keyed_df = modelling.assign_keys_by_policy_number(
        policy_numbers_df, "customer_id", max_key
    )
    return keyed_df.select("customer_id", "policy_number")


def lookup_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join staged rows to stored customers on age and zip, and include the match count.

    With multiple matches, a load that used this join key would write duplicate policies.
    """
    columns = ["policy_number", *modelling.CUSTOMER_NATURAL_KEY]
    staging_df = read_table(spark, folder, STAGING).select(*columns)
    matched_df = modelling.lookup_customer_key(
        staging_df, open_book(spark, folder).customers
    )
    return matched_df.select(*columns, "customer_id", "matching_customers")


def lookup_incident_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join each staged claim to all stored incidents with the same policy number.

    This shows how a load that used this join key would fan out and duplicate claims.
    """
    staging_df = read_table(spark, folder, STAGING).select(
        "policy_number", "total_claim_amount"
    )
    matched_df = modelling.lookup_incident_key(
        staging_df, open_book(spark, folder).incidents
    )
    return matched_df.select("policy_number", "incident_id", "total_claim_amount")


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer rows that a feed load would write to an empty warehouse."""
    return _preview_table(spark, folder, CUSTOMERS)


def build_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the policy rows that a feed load would write to an empty warehouse."""
    return _preview_table(spark, folder, POLICIES)


def build_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vehicle rows that a feed load would write to an empty warehouse."""
    return _preview_table(spark, folder, VEHICLES)


def build_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the incident rows that a feed load would write to an empty warehouse."""
    return _preview_table(spark, folder, INCIDENTS)


def build_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Build the claim rows that a feed load would write to an empty warehouse."""
    return _preview_table(spark, folder, CLAIMS)


def _preview_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    screened_df = screen_feed(
        validate_feed(read_table(spark, folder, FEED)), Book.empty(spark)
    )
    valid_df = clean_feed(screened_df.filter("row_no IS NOT NULL"))
    return modelling.build_table(
        modelling.with_surrogate_keys(valid_df), table, PREVIEW_TIME
    )
