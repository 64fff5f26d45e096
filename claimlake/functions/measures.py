"""SQL expressions for claim measures.

The base measures are additive counts and sums, so they can be aggregated in any order and at any
grain. Rates and means are derived from them in the last step, and are null when there are no claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from claimlake.functions.arithmetic import percent, ratio
from claimlake.functions.literals import first_matching_label

# Per-claim expressions that are summed to produce each additive measure.
COUNT_MEASURES = {
    "total_claims": "1",
    "fraud_claims": "IF(fraud_reported, 1, 0)",
    "approved_claims": "IF(claim_status = 'Approved', 1, 0)",
    "denied_claims": "IF(claim_status = 'Denied', 1, 0)",
}
AMOUNT_MEASURES = {
    "total_claim_amount": "total_claim_amount",
    "total_injury_claim": "injury_claim",
    "total_property_claim": "property_claim",
    "total_vehicle_claim": "vehicle_claim",
    "fraud_amount": "IF(fraud_reported, total_claim_amount, 0)",
    "approved_amount": "IF(claim_status = 'Approved', total_claim_amount, 0)",
}

AMOUNT_TOTAL_TYPE = "DECIMAL(22,2)"

AVG_CLAIM = ratio("total_claim_amount", "total_claims", precision=12)
AVG_APPROVED_CLAIM = ratio("approved_amount", "approved_claims", precision=12)
FRAUD_RATE = percent("fraud_claims", "total_claims")
APPROVAL_RATE = percent("approved_claims", "total_claims")
DENIAL_RATE = percent("total_claims - approved_claims", "total_claims")
SHARE_OF_CLAIMS = percent("total_claims", "sum(total_claims) OVER ()")

HEADLINE_KPIS = (
    "total_claims",
    f"{AVG_CLAIM} AS avg_claim_amount",
    f"{FRAUD_RATE} AS fraud_rate_pct",
    f"{APPROVAL_RATE} AS approval_rate_pct",
)
FRAUD_COUNT_COLUMNS = ("total_claims", "fraud_claims")
FRAUD_KPIS = (*FRAUD_COUNT_COLUMNS, f"{FRAUD_RATE} AS fraud_rate_pct")

# The exports have no claim status, so it is inferred from the fraud flag.
IMPLIED_STATUS = first_matching_label(
    {"Denied": "fraud_reported", "Approved": "NOT fraud_reported"}
)

# Claims are assigned to their incident month, regardless of when they were loaded.
INCIDENT_MONTH = "trunc(incident_date, 'month')"
MONTH_LABEL = "date_format(incident_date, 'yyyy-MM')"


def rate_or_default(rate: str, default: int) -> str:
    """Return the percentage, or ``default`` when there are no claims, as on dashboard cards."""
    return f"coalesce({rate}, CAST({default} AS DECIMAL(5,2)))"


def bucketize(value: str, edges: Sequence[int], labels: Sequence[str]) -> str:
    """Return the bucket label for ``value``. ``edges`` are ascending, inclusive lower bounds."""
    if list(edges) != sorted(set(edges)):
        raise ValueError(f"Band edges must ascend, got {edges}")
    conditions = [*(f"{value} < {edge}" for edge in edges), "true"]
    return first_matching_label(dict(zip(labels, conditions, strict=True)))
