"""Red, amber and green (RAG) thresholds derived from portfolio quartiles.

Fixed thresholds go stale as the business changes. These use the current lower and upper quartiles,
computed across incident states for the two rates and across individual claims for the amount.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import MissingTableError
from claimlake.functions.ratings import RATED_KPIS, Thresholds
from claimlake.operators.counting import create_literal_df
from claimlake.operators.quantiles import exact_percentiles
from claimlake.operators.tallies import aggregate_claims
from claimlake.schema import Field, Layout
from claimlake.sources.scratch import materialize, create_scratch_folder
from claimlake.sources.tables import Source, open_book
from claimlake.sources.warehouse import Warehouse

THRESHOLDS = Layout(
    "rag_thresholds",
    (
        Field("kpi"),
        Field("lower_threshold", "decimal(14,4)"),
        Field("upper_threshold", "decimal(14,4)"),
    ),
)


def derive_rag_thresholds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Recompute the thresholds in ``target`` and use them to rate each incident state's KPIs."""
    book = open_book(spark, source)
    warehouse = Warehouse(spark, target or create_scratch_folder(spark))
    kpi_exprs = [f"{expr} AS {kpi}" for kpi, expr in RATED_KPIS.items()]
    state_kpis = materialize(
        aggregate_claims(book, ["incident_state"]).selectExpr("*", *kpi_exprs)
    )
    populations = {
        "fraud_rate_pct": (state_kpis, "fraud_rate_pct"),
        "approval_rate_pct": (state_kpis, "approval_rate_pct"),
        "avg_claim_amount": (book.claims, "total_claim_amount"),
    }
    quartiles = [
        (kpi, *exact_percentiles(*population, [25, 75]))
        for kpi, population in populations.items()
    ]
    warehouse.replace(
        THRESHOLDS.name, create_literal_df(spark, quartiles, THRESHOLDS.types)
    )
    warehouse.publish()
    rated_df = state_kpis.selectExpr(
        "incident_state", read_thresholds(warehouse).rated_kpis
    )
    return rated_df.join(warehouse.read(THRESHOLDS.name), "kpi").select(
        "incident_state",
        "kpi",
        "kpi_value",
        "lower_threshold",
        "upper_threshold",
        "status",
    )


def read_thresholds(warehouse: Warehouse) -> Thresholds:
    """Read the derived thresholds for use by any dataset that accepts thresholds.

    They are derived from rounded KPIs, so they are compared against rounded values. A KPI keeps
    its default thresholds if there were no claims to derive them from.
    """
    if not warehouse.has(THRESHOLDS.name):
        raise MissingTableError(f"No thresholds have been derived in {warehouse.root}")
    fields_by_kpi = {
        "fraud_rate_pct": ("fraud_green_below", "fraud_red_above"),
        "approval_rate_pct": ("approval_red_below", "approval_green_from"),
        "avg_claim_amount": ("amount_green_below", "amount_red_above"),
    }
    bounds: dict[str, Decimal] = {}
    for kpi, *quartiles in warehouse.read(THRESHOLDS.name).dropna().collect():
        bounds.update(zip(fields_by_kpi[kpi], quartiles))
    return Thresholds(**bounds, rounded=True)
