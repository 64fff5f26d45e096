"""Detect claims that satisfy the schema constraints but are logically inconsistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.literals import text
from claimlake.operators.details import join_to_claims
from claimlake.operators.joins import salted_join
from claimlake.sources.tables import Source, open_book

# Claims that match on all of these columns are duplicates.
_DUPLICATE_KEY_COLUMNS = (
    "incident_id",
    "policy_number",
    "total_claim_amount",
    "injury_claim",
    "property_claim",
    "vehicle_claim",
)

_INCONSISTENCY_RULES = {
    "entered_twice": "claim_id > first_entry",
    "other_policy": "incident_policy <> policy_number",
    "before_cover": "incident_date < cover_start",
}


def inconsistent_claims(spark: SparkSession, source: Source) -> DataFrame:
    """List inconsistent claims for fraud review, with one row per claim and ``reason``.

    The reason is ``entered_twice`` if a claim with a lower id, ``first_claim_id``, has the same
    incident, policy and amounts; ``other_policy`` if the incident references a different policy;
    and ``before_cover`` if the incident predates the bind date of the claim's policy. A missing
    incident or policy is not flagged.
    """
    book = open_book(spark, source)
    duplicates = (
        book.claims.groupBy(*_DUPLICATE_KEY_COLUMNS)
        .agg(F.min("claim_id").alias("first_entry"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    incidents = book.incidents.selectExpr(
        "incident_id", "policy_number AS incident_policy", "incident_date"
    )
    bind_dates = book.policies.groupBy("policy_number").agg(
        F.expr("min(policy_bind_date) cover_start")
    )
    claims = salted_join(
        book.claims, duplicates, _DUPLICATE_KEY_COLUMNS, "left", row_id="claim_id"
    )
    claims = join_to_claims(book, claims, incidents, "incident_id", "left")
    claims = join_to_claims(book, claims, bind_dates, "policy_number", "left")
    reasons = ", ".join(
        f"IF({rule}, {text(name)}, NULL)" for name, rule in _INCONSISTENCY_RULES.items()
    )
    return (
        claims.selectExpr("*", f"explode(array({reasons})) AS reason")
        .filter("reason IS NOT NULL")
        .selectExpr(
            "claim_id",
            "reason",
            "policy_number",
            "incident_id",
            "total_claim_amount",
            "fraud_reported",
            "claim_status",
            "IF(reason = 'entered_twice', first_entry, NULL) AS first_claim_id",
        )
    )
