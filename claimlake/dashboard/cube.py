"""Precomputed KPIs for every slicer combination, so the dashboard never has to query claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.measures import HEADLINE_KPIS
from claimlake.operators.tallies import MEASURE_SUMS, sum_measures, aggregate_claims
from claimlake.sources.tables import Source, open_book

# Each dimension's bit in the ``rolled_up`` grouping ID, set when that dimension is rolled up.
DIMENSION_BITS = {
    "claim_month": 8,
    "incident_state": 4,
    "incident_severity": 2,
    "policy_csl": 1,
}

_MONTH, _STATE, _SEVERITY, _TIER = DIMENSION_BITS
_INCIDENT_DIMENSIONS = (_MONTH, _STATE, _SEVERITY)

# Every subset of the three incident dimensions is a prefix of one of these sort orders.
_DIMENSION_ORDERS = (
    (_MONTH, _STATE, _SEVERITY),
    (_STATE, _SEVERITY),
    (_SEVERITY, _MONTH),
)


def kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute KPIs and exact distinct policy counts for all 16 grouping sets of the four slicers.

    A cube with a distinct count would shuffle 16 copies of every claim. Instead, claims are
    pre-aggregated by policy at the finest grain, and one cell per policy is flagged for each
    subtotal the policy appears in. The flags are additive, so the cube only needs the finest-grain
    cells. This also bounds skew: even a master policy has no more rows than the result has cells.
    """
    book = open_book(spark, source)
    flags = _build_first_cell_flags()
    flag_cols = {grouping_id: f"policies_{grouping_id}" for grouping_id in flags}
    policy_cells_df = (
        aggregate_claims(book, ["policy_number", *_INCIDENT_DIMENSIONS])
        .join(book.policies.select("policy_number", _TIER), "policy_number")
        .selectExpr(
            "*",
            *(
                f"int({flag}) AS {flag_cols[grouping_id]}"
                for grouping_id, flag in flags.items()
            ),
        )
    )
    flag_sums = [F.sum(name).alias(name) for name in flag_cols.values()]
    # Each policy has one tier, so rolling up tiers needs no additional flags.
    when_clauses = " ".join(
        f"WHEN {grouping_id} THEN {name}" for grouping_id, name in flag_cols.items()
    )
    return (
        sum_measures(policy_cells_df, list(DIMENSION_BITS), *flag_sums)
        .cube(*DIMENSION_BITS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *map(F.expr, MEASURE_SUMS),
            *flag_sums,
        )
        .selectExpr(
            "rolled_up",
            *DIMENSION_BITS,
            f"CASE rolled_up & ~{DIMENSION_BITS[_TIER]} {when_clauses} END AS total_policies",
            "total_claim_amount",
            *HEADLINE_KPIS,
        )
    )


def _build_first_cell_flags() -> dict[int, str]:
    """Map each grouping ID to a SQL predicate that flags a policy's first cell in each subtotal."""
    flags = {}
    for sort_cols in _DIMENSION_ORDERS:
        window = f"OVER (PARTITION BY policy_number ORDER BY {', '.join(sort_cols)})"
        for prefix_len in range(len(sort_cols) + 1):
            group_cols = sort_cols[:prefix_len]
            grouping_id = sum(
                DIMENSION_BITS[name]
                for name in _INCIDENT_DIMENSIONS
                if name not in group_cols
            )
            matches_previous = [
                f"{name} <=> lag({name}) {window}"
                for name in ("policy_number", *group_cols)
            ]
            flags.setdefault(grouping_id, f"NOT ({' AND '.join(matches_previous)})")
    return flags
