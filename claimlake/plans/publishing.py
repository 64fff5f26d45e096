"""Compute many results from one state of the warehouse and publish them as one release."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimlake.dashboard import (
    cube,
    details,
    fraud,
    overview,
    selection,
    timeline,
    underwriting,
)
from claimlake.functions.measures import FRAUD_COUNT_COLUMNS
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.insights.inconsistencies import inconsistent_claims
from claimlake.operators.counting import create_literal_df
from claimlake.operators.details import with_materialized_join
from claimlake.operators.tallies import with_rollups
from claimlake.plans.summary import SUMMARY, update_summary
from claimlake.plans.updates import repair_statuses
from claimlake.reports import listings, portfolio, routines, trends
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES
from claimlake.session import use_parquet_compression, codegen_method_limit
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder, scratch_scope
from claimlake.sources.tables import Source, open_book, open_or_clone
from claimlake.sources.warehouse import Warehouse

Report = Callable[[SparkSession, Source], DataFrame]

KPI_CUBE = "kpi_cube"
REPAIRED_CLAIMS = "repaired_claims"

# Reports run side by side so that the small last stages of one do not leave the cluster idle.
_CONCURRENT_REPORTS = 6

# Most reports only add up claims by a few labels. Those joins are run once, at these grains.
_INCIDENT_GRAIN = (
    "claim_month",
    "incident_state",
    "incident_severity",
    "incident_type",
)
_POLICY_GRAIN = ("policy_state", "policy_csl")
_CUSTOMER_GRAIN = ("age", *fraud.SEGMENT_ATTRIBUTES)

# What the listings, the rollups and the summary read from the joins that they share.
_SHARED_JOIN_COLUMNS = (*CLAIMS.columns, *listings.DETAIL_COLUMNS, *_INCIDENT_GRAIN)

_CONTENTS_SCHEMA = {"section": "string", "table_name": "string", "row_count": "bigint"}

ANALYSIS_SECTIONS: dict[str, Sequence[Report]] = {
    "portfolio": (
        portfolio.portfolio_kpis,
        portfolio.claims_by_severity,
        portfolio.fraud_by_policy_state,
        portfolio.states_above_overall_fraud,
        portfolio.coverage_tier_summary,
        portfolio.costliest_vehicle_models,
        portfolio.claim_tier_distribution,
    ),
    "trends": (
        trends.monthly_claim_trend,
        trends.monthly_volume_change,
        trends.monthly_moving_average,
        trends.monthly_incidents_in_state,
    ),
    "listings": (
        listings.claim_details,
        listings.claims_in_incident_state,
        listings.incidents_without_claims,
        listings.policies_with_fraud,
        listings.above_occupation_average,
        listings.claims_above_median,
        listings.rank_claims_in_state,
        listings.running_claim_total,
        listings.premium_quartiles,
    ),
    "routines": (routines.state_fraud_rate, routines.kpi_snapshot),
}

DASHBOARD_PAGES: dict[str, Sequence[Report]] = {
    "overview": (
        cube.kpi_cube,
        portfolio.portfolio_kpis,
        portfolio.claims_by_severity,
        overview.portfolio_policy_cards,
        overview.base_measures,
        overview.rate_measures,
        overview.claim_component_totals,
        overview.kpi_rag_status,
        overview.overall_rag_status,
        overview.approval_by_severity,
        trends.monthly_claim_trend,
        timeline.monthly_timeline,
    ),
    "fraud": (
        fraud.regional_fraud,
        fraud.rank_regions_by_fraud,
        fraud.fraud_by_occupation,
        fraud.fraud_by_customer_segment,
        fraud.top_fraud_claims,
        timeline.monthly_state_fraud_trend,
    ),
    "claim_details": (details.all_claim_details, details.claims_by_policy_type),
    "underwriting": (
        portfolio.coverage_tier_summary,
        portfolio.claim_tier_distribution,
        underwriting.claims_by_age_band,
        underwriting.claim_amount_percentiles,
        underwriting.underwriting_exposure,
    ),
}

# What is written for one selection of the slicers.
SLICED_DATASETS: Sequence[Report] = (
    selection.kpi_datasets,
    underwriting.claim_amount_percentiles,
    fraud.selected_region_kpis,
    fraud.fraud_by_occupation,
    underwriting.claims_by_age_band,
    fraud.top_fraud_claims,
    details.drill_through,
)
SLICED_PREFIX = "sliced_"

REPORTS: dict[str, Report] = {
    report.__name__: report
    for reports in (
        *ANALYSIS_SECTIONS.values(),
        *DASHBOARD_PAGES.values(),
        SLICED_DATASETS,
        [overview.sliced_kpis, inconsistent_claims],
    )
    for report in reports
}


def run_analysis_suite(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Repair claim statuses, then write every report and the monthly summary of that one state.

    The repaired claims and all results appear in ``target`` together, each result as a table named
    after its report. Returns the ``section``, ``table_name`` and ``row_count`` of each.
    """
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    with use_parquet_compression(spark), scratch_scope():
        repaired = repair_statuses(warehouse).filter("changed").drop("changed")
        warehouse.replace(REPAIRED_CLAIMS, repaired)
        book = with_materialized_join(
            warehouse.book, CLAIMS, INCIDENTS, _SHARED_JOIN_COLUMNS
        )
        book = with_materialized_join(book, POLICIES, CUSTOMERS, _SHARED_JOIN_COLUMNS)
        book = with_rollups(book, [_INCIDENT_GRAIN])
        book = with_rollups(book, [_POLICY_GRAIN], FRAUD_COUNT_COLUMNS)
        contents = _write_reports(warehouse, book, ANALYSIS_SECTIONS)
        update_summary(warehouse, book=book)
    # The SQL functions stay in the session, so they must outlive the stored joins and rollups.
    routines.define_functions(spark, warehouse.book)
    for name in (REPAIRED_CLAIMS, SUMMARY.name):
        contents.append(("maintenance", name, warehouse.read(name).count()))
    return _publish_with_contents(warehouse, "analysis_contents", contents)


def refresh_dashboard_datasets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replace the datasets of all four dashboard pages at once, so that no two of them disagree.

    Returns the ``section`` (the page), ``table_name`` and ``row_count`` of each.
    """
    warehouse = Warehouse(spark, target or create_scratch_folder(spark))
    with use_parquet_compression(spark), scratch_scope():
        book = with_materialized_join(
            open_book(spark, source), CLAIMS, INCIDENTS, _SHARED_JOIN_COLUMNS
        )
        book = with_rollups(book, [_INCIDENT_GRAIN, _POLICY_GRAIN, _CUSTOMER_GRAIN])
        contents = _write_reports(
            warehouse, book, DASHBOARD_PAGES, thresholds=thresholds
        )
    return _publish_with_contents(warehouse, "dashboard_contents", contents)


def publish_selection(
    spark: SparkSession,
    source: Source,
    target: str,
    months: tuple[date, date] | None = None,
    states: Sequence[str] | None = None,
    severities: Sequence[str] | None = None,
    coverage_tiers: Sequence[str] | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replace the ``sliced_`` datasets with those of one selection, all from the same claims.

    A slicer that is omitted restricts nothing. Claims without their incident or policy are never
    selected. Returns the KPIs of the cards and charts as they were written.
    """
    warehouse = Warehouse(spark, target)
    slicers = selection.build_slicers(months, states, severities, coverage_tiers)
    everything = {
        "states": None,
        "state": None,
        "coverage_tier": None,
        "thresholds": thresholds,
    }
    with scratch_scope():
        book = selection.select_claims(open_book(spark, source), slicers)
        _write_reports(
            warehouse, book, {"selection": SLICED_DATASETS}, SLICED_PREFIX, **everything
        )
    warehouse.publish()
    return warehouse.read(SLICED_PREFIX + selection.kpi_datasets.__name__)


def sliced_dashboard(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """The dashboard for eighteen months, three states, three severities and two coverage tiers."""
    return publish_selection(
        spark,
        source,
        target or create_scratch_folder(spark),
        months=(date(2015, 1, 1), date(2016, 6, 1)),
        states=["OH", "GA", "CO"],
        severities=["Light", "Heavy", "Write-Off"],
        coverage_tiers=["150/300", "250/500"],
    )


def dashboard_kpi_cube(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace the stored KPIs of every slicer combination, subtotals included, and read them."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark))
    warehouse.replace(KPI_CUBE, cube.kpi_cube(spark, source))
    warehouse.publish()
    return warehouse.read(KPI_CUBE)


def _write_reports(
    warehouse: Warehouse,
    book: Book,
    sections: Mapping[str, Sequence[Report]],
    prefix: str = "",
    **arguments: Any,
) -> list[tuple[str, str, int]]:
    """Write each report under its name, passing it those of the ``arguments`` that it takes."""
    spark = warehouse.spark

    def write(section: str, report: Report) -> tuple[str, str, int]:
        name = prefix + report.__name__
        accepted = inspect.signature(report).parameters
        taken = {key: value for key, value in arguments.items() if key in accepted}
        with scratch_scope():
            warehouse.replace(name, report(spark, book, **taken))
        return section, name, warehouse.read(name).count()

    with codegen_method_limit(spark), ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        writes = [
            pool.submit(inheritable_thread_target(spark)(write), section, report)
            for section, reports in sections.items()
            for report in reports
        ]
    return [finished.result() for finished in writes]


def _publish_with_contents(
    warehouse: Warehouse, name: str, contents: Sequence[tuple[str, str, int]]
) -> DataFrame:
    """Add a table that lists what was written, and publish everything."""
    warehouse.replace(
        name, create_literal_df(warehouse.spark, contents, _CONTENTS_SCHEMA)
    )
    warehouse.publish()
    return warehouse.read(name)
