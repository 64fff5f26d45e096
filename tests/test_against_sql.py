"""Check that every job expressible in SQL exactly matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimlake.dashboard import details, fraud, overview, timeline, underwriting
from claimlake.dashboard import duckdb_sql as dashboard_sql
from claimlake.insights import duckdb_sql as insights_sql
from claimlake.insights import inconsistencies, links
from claimlake.intake import checks, cleaned, modelled
from claimlake.intake import duckdb_sql as intake_sql
from claimlake.plans import (
    feed_load,
    file_load,
    load_routes,
    loading,
    publishing,
    reorganizing,
    staged_load,
    summary,
    thresholds,
    updates,
)
from claimlake.plans import duckdb_sql as plans_sql
from claimlake.reports import listings, portfolio, routines, trends
from claimlake.reports import duckdb_sql as reports_sql
from claimlake.sources.scratch import scratch_scope
from claimlake.streaming import duckdb_sql as streaming_sql
from claimlake.streaming import replay
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import INPUTS, assert_matches_sql, read_records, write_table

QUERIES = {
    cleaned.feed_file_shapes: intake_sql.FEED_FILE_SHAPES,
    cleaned.normalize_names: intake_sql.HEADER_COLUMNS,
    cleaned.clean_feed: intake_sql.CLEAN_FEED,
    cleaned.clean_staging: intake_sql.CLEAN_STAGING,
    cleaned.drop_export_column: intake_sql.FEED_WITHOUT_EXPORT_COLUMN,
    cleaned.null_placeholders: intake_sql.NULLED_PLACEHOLDERS,
    cleaned.parse_dates: intake_sql.PARSED_DATES,
    cleaned.parse_yes_no: intake_sql.PARSED_YES_NO,
    cleaned.parse_fraud_strict: intake_sql.STRICT_FRAUD_FLAGS,
    cleaned.parse_fraud_lenient: intake_sql.LENIENT_FRAUD_FLAGS,
    cleaned.derive_claim_status: intake_sql.DERIVED_STATUSES,
    modelled.keys_by_position: intake_sql.KEYS_BY_POSITION,
    modelled.keys_by_order: intake_sql.KEYS_BY_ORDER,
    modelled.lookup_customer_key: intake_sql.CUSTOMER_LOOKUP,
    modelled.lookup_incident_key: intake_sql.INCIDENT_LOOKUP,
    modelled.build_customers: intake_sql.BUILT_CUSTOMERS,
    modelled.build_policies: intake_sql.BUILT_POLICIES,
    modelled.build_vehicles: intake_sql.BUILT_VEHICLES,
    modelled.build_incidents: intake_sql.BUILT_INCIDENTS,
    modelled.build_claims: intake_sql.BUILT_CLAIMS,
    checks.quality_report: intake_sql.QUALITY_REPORT,
    checks.flagged_feed_rows: intake_sql.FLAGGED_FEED_ROWS,
    checks.count_placeholders: intake_sql.PLACEHOLDER_COUNTS,
    checks.count_negative_umbrella: intake_sql.NEGATIVE_UMBRELLA_COUNT,
    checks.count_sum_mismatches: intake_sql.SUM_MISMATCH_COUNT,
    checks.count_implausible_ages: intake_sql.IMPLAUSIBLE_AGE_COUNT,
    checks.count_duplicate_policies: intake_sql.DUPLICATE_POLICY_COUNT,
    checks.check_not_null: intake_sql.MISSING_VALUE_COUNTS,
    checks.check_row_rules: intake_sql.FAILED_CHECK_COUNTS,
    checks.check_type_bounds: intake_sql.OVERSIZED_VALUE_COUNTS,
    checks.check_unique_keys: intake_sql.DUPLICATE_KEYS,
    checks.check_foreign_keys: intake_sql.ORPHANS,
    checks.audit_warehouse: intake_sql.WAREHOUSE_VIOLATIONS,
    checks.count_orphan_claims: intake_sql.ORPHAN_CLAIM_COUNT,
    checks.reconcile_row_counts: intake_sql.ROW_COUNT_CHECKS,
    checks.validate_load: intake_sql.LOAD_CHECKS,
    portfolio.portfolio_kpis: reports_sql.PORTFOLIO_KPIS,
    portfolio.claims_by_severity: reports_sql.CLAIMS_BY_SEVERITY,
    portfolio.fraud_by_policy_state: reports_sql.FRAUD_BY_POLICY_STATE,
    portfolio.states_above_overall_fraud: reports_sql.STATES_ABOVE_OVERALL_FRAUD,
    portfolio.coverage_tier_summary: reports_sql.COVERAGE_TIER_SUMMARY,
    portfolio.costliest_vehicle_models: reports_sql.COSTLIEST_VEHICLE_MODELS,
    portfolio.claim_tier_distribution: reports_sql.CLAIM_TIER_DISTRIBUTION,
    trends.monthly_claim_trend: reports_sql.MONTHLY_CLAIM_TREND,
    trends.monthly_volume_change: reports_sql.MONTHLY_VOLUME_CHANGE,
    trends.monthly_moving_average: reports_sql.MONTHLY_MOVING_AVERAGE,
    trends.monthly_incidents_in_state: reports_sql.MONTHLY_INCIDENTS_IN_STATE,
    listings.claim_details: reports_sql.CLAIM_DETAILS,
    listings.claims_in_incident_state: reports_sql.CLAIMS_IN_INCIDENT_STATE,
    listings.incidents_without_claims: reports_sql.INCIDENTS_WITHOUT_CLAIMS,
    listings.policies_with_fraud: reports_sql.POLICIES_WITH_FRAUD,
    listings.above_occupation_average: reports_sql.ABOVE_OCCUPATION_AVERAGE,
    listings.claims_above_median: reports_sql.CLAIMS_ABOVE_MEDIAN,
    listings.rank_claims_in_state: reports_sql.RANK_CLAIMS_IN_STATE,
    listings.running_claim_total: reports_sql.RUNNING_CLAIM_TOTAL,
    listings.premium_quartiles: reports_sql.PREMIUM_QUARTILES,
    routines.state_fraud_rate: reports_sql.STATE_FRAUD_RATE,
    routines.kpi_snapshot: reports_sql.KPI_SNAPSHOT,
    overview.portfolio_policy_cards: dashboard_sql.PORTFOLIO_POLICY_CARDS,
    overview.base_measures: dashboard_sql.BASE_MEASURES,
    overview.claim_component_totals: dashboard_sql.CLAIM_COMPONENT_TOTALS,
    overview.rate_measures: dashboard_sql.RATE_MEASURES,
    overview.sliced_kpis: dashboard_sql.SLICED_KPIS,
    overview.kpi_rag_status: dashboard_sql.KPI_RAG_STATUS,
    overview.overall_rag_status: dashboard_sql.OVERALL_RAG_STATUS,
    overview.approval_by_severity: dashboard_sql.APPROVAL_BY_SEVERITY,
    timeline.calendar_volume_change: dashboard_sql.CALENDAR_VOLUME_CHANGE,
    timeline.fraud_rate_change: dashboard_sql.FRAUD_RATE_CHANGE,
    timeline.calendar_moving_average: dashboard_sql.CALENDAR_MOVING_AVERAGE,
    timeline.ytd_claims: dashboard_sql.YTD_CLAIMS,
    timeline.monthly_timeline: dashboard_sql.MONTHLY_TIMELINE,
    timeline.monthly_state_fraud_trend: dashboard_sql.MONTHLY_STATE_FRAUD_TREND,
    fraud.regional_fraud: dashboard_sql.REGIONAL_FRAUD,
    fraud.selected_region_kpis: dashboard_sql.SELECTED_REGION_KPIS,
    fraud.rank_regions_by_fraud: dashboard_sql.RANK_REGIONS_BY_FRAUD,
    fraud.fraud_by_occupation: dashboard_sql.FRAUD_BY_OCCUPATION,
    fraud.fraud_by_customer_segment: dashboard_sql.FRAUD_BY_CUSTOMER_SEGMENT,
    fraud.top_fraud_claims: dashboard_sql.TOP_FRAUD_CLAIMS,
    details.drill_through: dashboard_sql.DRILL_THROUGH,
    details.claims_by_policy_type: dashboard_sql.CLAIMS_BY_POLICY_TYPE,
    underwriting.claims_by_age_band: dashboard_sql.CLAIMS_BY_AGE_BAND,
    underwriting.claim_amount_percentiles: dashboard_sql.CLAIM_AMOUNT_PERCENTILES,
    underwriting.underwriting_exposure: dashboard_sql.UNDERWRITING_EXPOSURE,
    links.resolve_customer_identities: insights_sql.CUSTOMER_IDENTITIES,
    links.linked_policy_groups: insights_sql.LINKED_POLICY_GROUPS,
    inconsistencies.inconsistent_claims: insights_sql.INCONSISTENT_CLAIMS,
}

WRITING_JOBS = {
    file_load.load_from_file: plans_sql.FILE_LOAD,
    file_load.read_feed: intake_sql.READ_FEED,
    file_load.stage_feed: plans_sql.STAGED_FEED,
    feed_load.load_deliveries_strict: plans_sql.DELIVERY_VERDICTS,
    feed_load.append_warehouse: plans_sql.APPENDED_POLICIES,
    feed_load.truncate_and_reload: plans_sql.RELOADED_TABLES,
    feed_load.resume_interrupted_load: plans_sql.RESUMED_LOAD,
    feed_load.feed_to_executive_kpis: plans_sql.EXECUTIVE_KPIS,
    loading.reset_warehouse: plans_sql.RESET_TABLES,
    loading.truncate_warehouse: plans_sql.TRUNCATED_TABLES,
    staged_load.load_from_staging: plans_sql.STAGED_LOAD,
    staged_load.staged_append_all_or_nothing: plans_sql.STAGED_APPEND_OUTCOME,
    updates.repair_claim_status: plans_sql.REPAIRED_CLAIMS,
    updates.upsert_policy_terms: plans_sql.MERGED_POLICIES,
    summary.monthly_kpi_summary: plans_sql.MONTHLY_KPI_SUMMARY,
    summary.refresh_monthly_kpi_summary: plans_sql.REFRESHED_KPI_SUMMARY,
    publishing.dashboard_kpi_cube: dashboard_sql.KPI_CUBE,
    publishing.sliced_dashboard: dashboard_sql.SELECTION_KPIS,
    thresholds.derive_rag_thresholds: dashboard_sql.STATES_BY_QUARTILES,
    load_routes.reconcile_load_routes: plans_sql.LOAD_ROUTE_DIFFERENCES,
    reorganizing.reorganize_warehouse: plans_sql.TABLE_SECTIONS,
    replay.stream_load_feed: streaming_sql.STREAMED_LOAD,
    replay.stream_quality_report: streaming_sql.DELIVERY_QUALITY,
    replay.stream_monthly_kpis: plans_sql.MONTHLY_KPI_SUMMARY,
    replay.stream_red_fraud_regions: streaming_sql.RED_FRAUD_REGIONS,
    replay.stream_unclaimed_incidents: streaming_sql.UNCLAIMED_INCIDENTS,
}

STATEMENTS = QUERIES | WRITING_JOBS

# Jobs that depend on a precomputed aggregate, or that return rows even for empty input.
EMPTY_INPUT_QUERIES = (
    portfolio.portfolio_kpis,
    listings.above_occupation_average,
    listings.claims_above_median,
    listings.rank_claims_in_state,
    listings.running_claim_total,
    listings.premium_quartiles,
    routines.kpi_snapshot,
    overview.sliced_kpis,
    overview.rate_measures,
    overview.overall_rag_status,
    fraud.selected_region_kpis,
    timeline.monthly_timeline,
    underwriting.claim_amount_percentiles,
    checks.quality_report,
    checks.validate_load,
    modelled.keys_by_order,
    links.linked_policy_groups,
    overview.portfolio_policy_cards,
    publishing.dashboard_kpi_cube,
    publishing.sliced_dashboard,
    thresholds.derive_rag_thresholds,
    reorganizing.reorganize_warehouse,
    file_load.load_from_file,
    feed_load.truncate_and_reload,
    staged_load.staged_append_all_or_nothing,
    updates.upsert_policy_terms,
    summary.refresh_monthly_kpi_summary,
    replay.stream_quality_report,
    replay.stream_red_fraud_regions,
    replay.stream_unclaimed_incidents,
)


@pytest.fixture(scope="class")
def comparisons(request, spark, folder):
    """Submit the comparison for each selected job in the test class to a thread pool.

    Query planning dominates small jobs, so this is much faster than running them sequentially.
    """

    def compare(job):
        with scratch_scope():
            assert_matches_sql(job(spark, folder), folder, STATEMENTS[job])

    tests = [test for test in request.session.items if test.cls is request.cls]
    jobs = [test.callspec.params["job"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


class TestOnTheSampleWithOddRows:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory, tiny_data):
        path = tmp_path_factory.mktemp("odd")
        for schema in INPUTS:
            write_table(
                path, schema, EDGE_CASE_ROWS[schema] + read_records(tiny_data, schema)
            )
        return str(path)

    @pytest.mark.parametrize("job", STATEMENTS)
    def test_result(self, comparisons, job):
        comparisons[job].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        path = tmp_path_factory.mktemp("empty")
        for schema in INPUTS:
            write_table(path, schema, [])
        return str(path)

    @pytest.mark.parametrize("job", EMPTY_INPUT_QUERIES)
    def test_result(self, comparisons, job):
        comparisons[job].result()
