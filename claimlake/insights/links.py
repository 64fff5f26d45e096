"""Link related policies by finding connected components over shared attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.components import connected_components
from claimlake.operators.details import join_policyholders
from claimlake.operators.joins import salted_join
from claimlake.operators.modelling import CUSTOMER_NATURAL_KEY
from claimlake.operators.tallies import aggregate_claims
from claimlake.schema import STAGING
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book, read_table

ADDRESS_COLUMNS = ("incident_state", "incident_city", "incident_location")


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group all stored and staged policies by likely policyholder, matching on age and zip code.

    ``holder_id`` is the holder's smallest policy number. An unlinked policy forms its own group.
    """
    book = open_book(spark, folder)
    key_columns = ["policy_number", *CUSTOMER_NATURAL_KEY]
    staged = (
        read_table(spark, folder, STAGING)
        .select(*key_columns)
        .filter("policy_number IS NOT NULL")
    )
    stored = join_policyholders(book, book.policies, book.customers, "left").select(
        *key_columns
    )
    policies = materialize(stored.unionByName(staged))
    components = connected_components(policies, "policy_number", CUSTOMER_NATURAL_KEY)
    holders = _with_component_totals(
        components,
        components,
        F.min("policy_number").alias("holder_id"),
        F.count("*").alias("policies"),
    )
    policy_numbers = policies.select("policy_number").distinct()
    return policy_numbers.join(holders, "policy_number", "left").selectExpr(
        "policy_number",
        "coalesce(holder_id, policy_number) AS holder_id",
        "coalesce(policies, 1) AS holder_policies",
    )


def linked_policy_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible fraud rings: policies connected by incidents at the same address.

    Returns one row per linked policy, with its group's smallest policy number, size and claim
    counts.
    """
    book = open_book(spark, source)
    components = connected_components(book.incidents, "policy_number", ADDRESS_COLUMNS)
    return _with_component_totals(
        components,
        components.join(
            aggregate_claims(book, ["policy_number"]), "policy_number", "left"
        ),
        F.min("policy_number").alias("group_id"),
        F.count("*").alias("group_policies"),
        F.expr("coalesce(sum(total_claims), 0) AS group_claims"),
        F.expr("coalesce(sum(fraud_claims), 0) AS group_fraud_claims"),
    )


def _with_component_totals(
    components: DataFrame, policy_details: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add component-level aggregates to each policy.

    The join is salted to handle skew, since one component may hold a large share of all policies.
    """
    totals_by_component = policy_details.groupBy("component").agg(*aggregates)
    joined = salted_join(
        components, totals_by_component, ["component"], row_id="policy_number"
    )
    return joined.drop("component")
