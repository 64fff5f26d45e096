"""Red, amber and green (RAG) statuses for aggregated claim measures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from claimlake.functions.arithmetic import widen_count
from claimlake.functions.literals import first_matching_label, text
from claimlake.functions.measures import APPROVAL_RATE, AVG_CLAIM, FRAUD_RATE

# Display colour of each status, worst first.
PALETTE = {"Red": "#C62828", "Amber": "#F9A825", "Green": "#2E7D32"}

RATED_KPIS = {
    "fraud_rate_pct": FRAUD_RATE,
    "approval_rate_pct": APPROVAL_RATE,
    "avg_claim_amount": AVG_CLAIM,
}


@dataclass(frozen=True)
class Thresholds:
    """Green and red thresholds for each KPI. Values in between are amber.

    Attributes:
        rounded: Compare the displayed value, rounded to two places, instead of the exact value.
    """

    fraud_green_below: Decimal | int = 20
    fraud_red_above: Decimal | int = 30
    approval_green_from: Decimal | int = 80
    approval_red_below: Decimal | int = 60
    amount_green_below: Decimal | int = 45_000
    amount_red_above: Decimal | int = 70_000
    rounded: bool = False

    @property
    def fraud_status(self) -> str:
        green_bound = f"< {self.fraud_green_below}"
        red_bound = f"> {self.fraud_red_above}"
        return self._status(FRAUD_RATE, "100 * fraud_claims", green_bound, red_bound)

    @property
    def approval_status(self) -> str:
        green_bound = f">= {self.approval_green_from}"
        red_bound = f"< {self.approval_red_below}"
        return self._status(
            APPROVAL_RATE, "100 * approved_claims", green_bound, red_bound
        )

    @property
    def amount_status(self) -> str:
        green_bound = f"< {self.amount_green_below}"
        red_bound = f"> {self.amount_red_above}"
        return self._status(AVG_CLAIM, "total_claim_amount", green_bound, red_bound)

    @property
    def overall_status(self) -> str:
        """SQL expression for the worst of the three statuses."""
        statuses = f"{self.fraud_status}, {self.approval_status}, {self.amount_status}"
        return first_matching_label(
            {status: f"{text(status)} IN ({statuses})" for status in PALETTE}
        )

    @property
    def rated_kpis(self) -> str:
        """SQL expression that unpivots the three KPIs into ``(kpi, kpi_value, status)`` rows."""
        statuses = (self.fraud_status, self.approval_status, self.amount_status)
        stack_args = ", ".join(
            f"{text(kpi)}, CAST({value} AS DECIMAL(12,2)), {status}"
            for (kpi, value), status in zip(RATED_KPIS.items(), statuses, strict=True)
        )
        return f"stack({len(statuses)}, {stack_args}) AS (kpi, kpi_value, status)"

    def _status(
        self, rounded_value: str, numerator: str, green_bound: str, red_bound: str
    ) -> str:
        """Build the status expression for a KPI, which is null when there are no claims.

        Exact comparisons multiply the bounds by the claim count instead of dividing ``numerator``.
        """
        value, scale = (
            (rounded_value, "1")
            if self.rounded
            else (numerator, widen_count("total_claims"))
        )
        rating = first_matching_label(
            {
                "Green": f"{value} {green_bound} * {scale}",
                "Red": f"{value} {red_bound} * {scale}",
                "Amber": "true",
            }
        )
        return f"IF(total_claims > 0, {rating}, NULL)"


DEFAULT_THRESHOLDS = Thresholds()


def status_colour(status: str, palette: Mapping[str, str] = PALETTE) -> str:
    """Build a CASE expression that maps a status to its display colour."""
    branches = (
        f"WHEN {text(name)} THEN {text(colour)}" for name, colour in palette.items()
    )
    return f"CASE {status} {' '.join(branches)} END"
