"""Materialized summary of the four headline KPIs per incident month.

Rates and averages are not additive, so their underlying counts and sums are stored as well. An
incremental refresh then only needs to join the claims loaded since the previous refresh.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import DataQualityError
from claimlake.functions.literals import first_matching_label, timestamp
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.operators.constraints import find_duplicate_values
from claimlake.plans.running_tallies import IncrementalAggregate
from claimlake.schema import CLAIMS, INCIDENTS, Field, Layout
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder
from claimlake.sources.tables import open_or_clone
from claimlake.sources.warehouse import ParquetDataset, Warehouse

log = logging.getLogger(__name__)

SUMMARY = Layout(
    "monthly_kpi_summary",
    (
        Field("claim_month", "date"),
        Field("total_claims", "bigint"),
        Field("avg_claim_amount", "decimal(12,2)"),
        Field("fraud_rate_pct", "decimal(5,2)"),
        Field("approval_rate_pct", "decimal(5,2)"),
    ),
)
SUMMARY_AGGREGATE = IncrementalAggregate("monthly_claim_tallies", ("claim_month",))


def define_summary_view(
    warehouse: Warehouse, schema: Layout, aggregates: ParquetDataset
) -> None:
    """Define a summary as a projection of the monthly aggregates, raising on duplicate months."""
    warehouse.create(schema)
    warehouse.attach(schema.name, aggregates)
    if not find_duplicate_values(warehouse.read(schema.name), "claim_month").isEmpty():
        raise DataQualityError(f"{schema.name} would hold a month twice")


def mark_summary_stale(warehouse: Warehouse) -> None:
    """Force a rebuild on the next refresh after stored claims change. The summary stays readable."""
    SUMMARY_AGGREGATE.drop(warehouse)


def drop_summary(warehouse: Warehouse) -> None:
    warehouse.drop(SUMMARY.name)
    SUMMARY_AGGREGATE.drop(warehouse)


def ensure_summary(warehouse: Warehouse) -> DataFrame:
    """Return the stored summary ordered by month, building it only if it does not exist."""
    if not warehouse.has(SUMMARY.name):
        refresh_summary(warehouse)
    return warehouse.read(SUMMARY.name).orderBy("claim_month")


def refresh_summary(
    warehouse: Warehouse, loaded_before: datetime | None = None
) -> None:
    """Refresh the summary and publish it if it was updated."""
    if update_summary(warehouse, loaded_before):
        warehouse.publish()


def update_summary(
    warehouse: Warehouse,
    loaded_before: datetime | None = None,
    book: Book | None = None,
) -> bool:
    """Update the summary incrementally, with the same result as a full rebuild.

    Tracks a load-time watermark and the number of claims and incidents processed. Late-arriving
    incidents resolve their pending claims, and a backdated claim triggers a full rebuild.
    Returns whether an update was needed. The caller must publish.

    Args:
        book: The warehouse's current tables, if already open. A rebuild reuses their
            materialized join of claims and incidents when available.
    """
    book, metadata = book or warehouse.book, warehouse.facts(SUMMARY_AGGREGATE.name)
    is_before_cutoff = (
        f"created_at < {timestamp(loaded_before)}" if loaded_before else "true"
    )
    claims = book.claims.filter(is_before_cutoff)
    joined_df = None
    is_new = "true"
    if metadata.get("until"):
        is_new = f"created_at > {timestamp(datetime.fromisoformat(metadata['until']))}"
    total_count, new_count, watermark = claims.selectExpr(
        "count(*)", f"count_if({is_new})", "string(max(created_at))"
    ).first()
    incident_count = book.incidents.count()

    if metadata.get("claims") != total_count - new_count or not warehouse.has(
        SUMMARY_AGGREGATE.waiting
    ):
        log.info("Building the summary from all %d claims", total_count)
        drop_summary(warehouse)
        joined_df = book.joins.get((CLAIMS.name, INCIDENTS.name))
    elif new_count or incident_count != metadata["incidents"]:
        log.info("Merging %d new claims into the summary", new_count)
        claims = claims.filter(is_new)
    else:
        return False
    if joined_df is not None and {*CLAIMS.columns, *SUMMARY_AGGREGATE.by} <= set(
        joined_df.columns
    ):
        aggregates = SUMMARY_AGGREGATE.rebuild(
            warehouse, joined_df.filter(is_before_cutoff)
        )
    else:
        aggregates = SUMMARY_AGGREGATE.add(warehouse, claims, lambda _: book.incidents)
    define_summary_view(warehouse, SUMMARY, aggregates)
    warehouse.record_facts(
        SUMMARY_AGGREGATE.name,
        claims=total_count,
        until=watermark,
        incidents=incident_count,
    )
    return True


def get_rated_summary(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each month's KPIs and the worst of its three statuses. The summary must be fresh."""
    status_expr = f"{thresholds.overall_status} AS overall_status"
    rated_df = warehouse.read(SUMMARY_AGGREGATE.name).selectExpr(
        *SUMMARY.columns, status_expr
    )
    return rated_df.orderBy("claim_month")


def monthly_kpi_summary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the summary of a data folder's claims, building it if ``target`` has none."""
    target = target or create_scratch_folder(spark)
    return ensure_summary(open_or_clone(spark, folder, target, [INCIDENTS, CLAIMS]))


def refresh_monthly_kpi_summary(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    last_refresh: datetime = datetime(2016, 7, 1),
) -> DataFrame:
    """Merge newly loaded claims into the summary and return it with each month's merge action.

    If ``target`` has no summary yet, a baseline is first built as of ``last_refresh``.
    """
    warehouse = open_or_clone(
        spark, folder, target or create_scratch_folder(spark), [INCIDENTS, CLAIMS]
    )
    if not warehouse.has(SUMMARY.name):
        refresh_summary(warehouse, loaded_before=last_refresh)
    previous_df = warehouse.read(SUMMARY.name).selectExpr(
        "claim_month", "total_claims AS old_claims"
    )
    refresh_summary(warehouse)
    action_conditions = {
        "inserted": "old_claims IS NULL",
        "updated": "total_claims <> old_claims",
        "unchanged": "true",
    }
    return (
        warehouse.read(SUMMARY.name)
        .join(previous_df, "claim_month", "left")
        .selectExpr(
            *SUMMARY.columns,
            "total_claims - coalesce(old_claims, 0) AS new_claims",
            f"{first_matching_label(action_conditions)} AS merge_action",
        )
    )
