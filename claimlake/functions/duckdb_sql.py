"""DuckDB reference implementations of the measures.

Each package has a ``duckdb_sql`` module that defines its expected results in plain SQL over the
input tables, without regard for scalability. The tests compare the Spark jobs against these queries.
"""

from __future__ import annotations


def quotient(numerator: str, denominator: str, precision: int) -> str:
    """Divide two integers with exact rounding. DuckDB's native division returns a double."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"({denominator})::HUGEINT"
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL({precision}, 2)"


def mean(amount: str, precision: int = 12) -> str:
    return quotient(f"100 * sum({amount})", f"100 * count({amount})", precision)


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def _rag_status(green_condition: str, red_condition: str) -> str:
    return f"CASE WHEN {green_condition} THEN 'Green' WHEN {red_condition} THEN 'Red' ELSE 'Amber' END"


CLAIM_COUNT = "count(claim_id)"
FRAUD_COUNT = "count(claim_id) FILTER (fraud_reported)"
APPROVED_COUNT = "count(claim_id) FILTER (claim_status = 'Approved')"
TOTAL_CLAIM_AMOUNT = total("total_claim_amount")
AVG_CLAIM_AMOUNT = mean("total_claim_amount")
FRAUD_PCT = quotient(f"100 * {FRAUD_COUNT}", CLAIM_COUNT, 5)
APPROVAL_PCT = quotient(f"100 * {APPROVED_COUNT}", CLAIM_COUNT, 5)

HEADLINE_KPIS = f"""
    {CLAIM_COUNT} AS total_claims, {AVG_CLAIM_AMOUNT} AS avg_claim_amount,
    {FRAUD_PCT} AS fraud_rate_pct, {APPROVAL_PCT} AS approval_rate_pct"""
FRAUD_KPIS = f"{CLAIM_COUNT} AS total_claims, {FRAUD_COUNT} AS fraud_claims, {FRAUD_PCT} AS fraud_rate_pct"

FRAUD_RATING = _rag_status(
    f"100 * {FRAUD_COUNT} < 20 * {CLAIM_COUNT}",
    f"100 * {FRAUD_COUNT} > 30 * {CLAIM_COUNT}",
)
APPROVAL_RATING = _rag_status(
    f"100 * {APPROVED_COUNT} >= 80 * {CLAIM_COUNT}",
    f"100 * {APPROVED_COUNT} < 60 * {CLAIM_COUNT}",
)
COST_RATING = _rag_status(
    f"{TOTAL_CLAIM_AMOUNT} < 45000 * {CLAIM_COUNT}",
    f"{TOTAL_CLAIM_AMOUNT} > 70000 * {CLAIM_COUNT}",
)
WORST_RATING = _rag_status(
    f"[{FRAUD_RATING}, {APPROVAL_RATING}, {COST_RATING}] = ['Green', 'Green', 'Green']",
    f"'Red' IN ({FRAUD_RATING}, {APPROVAL_RATING}, {COST_RATING})",
)

INCIDENT_MONTH = "date_trunc('month', incident_date)::DATE"

# Joins from the claims table. The incident's own policy number is never used as a join key.
JOIN_INCIDENTS = "JOIN (SELECT * EXCLUDE (policy_number, created_at) FROM fact_incidents) USING (incident_id)"
JOIN_POLICIES = "JOIN dim_policies USING (policy_number)"
JOIN_POLICYHOLDERS = f"{JOIN_POLICIES} JOIN dim_customers USING (customer_id)"
JOIN_VEHICLES = "JOIN dim_vehicles USING (policy_number)"
