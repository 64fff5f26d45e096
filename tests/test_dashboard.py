"""Test dashboard datasets against hand-computed results on data with one-to-many relationships.

Policy 1 has three claims and two vehicles, policy 2 one claim, policy 3 two and policy 4 none.
Claim 7 is an orphan with no matching policy or incident.
"""

from datetime import date
from decimal import Decimal

import pytest

from claimlake.dashboard import cube, fraud, overview, timeline, underwriting
from claimlake.insights.inconsistencies import inconsistent_claims
from claimlake.operators.modelling import lookup_customer_key, lookup_incident_key
from claimlake.plans.publishing import publish_selection
from claimlake.plans.summary import ensure_summary
from claimlake.plans.thresholds import (
    THRESHOLDS,
    derive_rag_thresholds,
    read_thresholds,
)
from claimlake.reports import portfolio, trends
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, STAGING, VEHICLES
from claimlake.sources.book import Book
from claimlake.sources.warehouse import Warehouse
from tests.records import make_claim_amounts, make_staging_record, stored
from tests.support import collect_as_strings, table


def make_policy(key, state, tier, premium, **overrides):
    terms = {
        "policy_state": state,
        "policy_csl": tier,
        "policy_annual_premium": Decimal(premium),
    }
    return stored(key, **terms, **overrides)


def make_incident(key, policy_number, iso_date, state, incident_type, severity):
    attributes = {
        "incident_state": state,
        "incident_type": incident_type,
        "incident_severity": severity,
    }
    return stored(
        key,
        policy_number=policy_number,
        incident_date=date.fromisoformat(iso_date),
        **attributes,
    )


def make_claim(key, policy_number, incident_id, amount, is_fraud):
    foreign_keys = {"policy_number": policy_number, "incident_id": incident_id}
    return stored(
        key, **foreign_keys, **make_claim_amounts(amount), fraud_reported=is_fraud
    )


ROWS = {
    CUSTOMERS: [
        stored(1),
        stored(2, insured_zip="000001"),
        stored(3, insured_sex="MALE"),
    ],
    POLICIES: [
        make_policy(1, "OH", "low", 100),
        make_policy(2, "IN", "low", 400),
        make_policy(3, "IL", "high", 700, policy_bind_date=date(2015, 1, 21)),
        make_policy(4, "IL", "high", 1001),
    ],
    VEHICLES: [
        stored(1, auto_model="A"),
        stored(2, auto_model="B"),
        stored(3, auto_model="C"),
        stored(4, auto_model="B", policy_number=1),
    ],
    INCIDENTS: [
        make_incident(1, 1, "2015-01-05", "OH", "Crash", "Heavy"),
        make_incident(2, 1, "2015-03-05", "OH", "Theft", "Light"),
        make_incident(3, 3, "2015-01-20", "GA", "Crash", "Light"),
    ],
    CLAIMS: [
        make_claim(1, 1, 1, 1000, True),
        make_claim(2, 1, 1, 1000, True),
        make_claim(3, 1, 2, 4000, False),
        make_claim(4, 2, 2, 10_000, True),
        make_claim(5, 3, 3, 50_000, False),
        make_claim(6, 3, 3, "30000.01", False),
        make_claim(7, 9, 9, 99_000, True),
    ],
}


@pytest.fixture(scope="module")
def book(spark):
    return Book(lambda table_spec: table(spark, table_spec, ROWS[table_spec]))


def collect_sorted_strings(df, *columns):
    return sorted(collect_as_strings(df, *columns))


def test_base_measures_count_premium_once_per_policy(spark, book):
    assert collect_sorted_strings(overview.base_measures(spark, book)) == [
        "GA 2 80000.01 40000.01 0 2 0 1 700.00",
        "OH 4 16000.00 4000.00 3 1 3 2 250.00",
    ]


def test_rate_matrix_includes_empty_cells(spark, book):
    assert collect_sorted_strings(overview.rate_measures(spark, book)) == [
        "Crash Heavy 2 100.00 0.00 100.00 None",
        "Crash Light 2 0.00 100.00 0.00 40000.01",
        "Theft Heavy 0 0.00 0.00 100.00 None",
        "Theft Light 2 50.00 50.00 50.00 4000.00",
    ]
    with pytest.raises(ValueError, match="axes"):
        overview.rate_measures(spark, book, down="incident_location")


def test_portfolio_cards_include_policies_without_claims(spark, book):
    assert collect_sorted_strings(overview.portfolio_policy_cards(spark, book)) == [
        "book all 4 550.25",
        "policy_csl high 2 850.50",
        "policy_csl low 2 250.00",
    ]


def test_exposure_includes_policies_without_claims(spark, book):
    assert collect_sorted_strings(underwriting.underwriting_exposure(spark, book)) == [
        "high 3 1 1 700.00 2 80000.01 80000.01 100.00",
        "high 4 1 0 1001.00 0 0.00 0.00 0.00",
        "low 1 1 1 100.00 3 6000.00 4000.00 33.33",
        "low 2 1 1 400.00 1 10000.00 0.00 0.00",
    ]


def test_cube_counts_distinct_policies_per_subtotal(spark, book):
    subtotals_df = cube.kpi_cube(spark, book).filter("rolled_up IN (7, 13, 15)")
    columns = ["claim_month", "incident_severity", "total_policies", "total_claims"]
    assert collect_sorted_strings(subtotals_df, *columns) == [
        "2015-01-01 None 2 4",
        "2015-03-01 None 2 2",
        "None Heavy 1 2",
        "None Light 3 4",
        "None None 3 6",
    ]


def test_fraud_trend_is_computed_per_state(spark, book):
    columns = [
        "incident_state",
        "claim_month",
        "ytd_claims",
        "fraud_rank",
        "fraud_status",
    ]
    assert collect_sorted_strings(
        timeline.monthly_state_fraud_trend(spark, book), *columns
    ) == [
        "GA 2015-01-01 2 2 Green",
        "GA 2015-02-01 2 None None",
        "GA 2015-03-01 2 None None",
        "OH 2015-01-01 2 1 Red",
        "OH 2015-02-01 2 None None",
        "OH 2015-03-01 4 1 Red",
    ]


def test_customer_segments_are_compared_with_pooled_rate(spark, book):
    assert collect_sorted_strings(
        fraud.fraud_by_customer_segment(spark, book, ["insured_sex"])
    ) == [
        "insured_sex FEMALE 4 3 75.00 12000.00 25.00",
        "insured_sex MALE 2 0 0.00 0.00 -50.00",
    ]


def test_reports_have_expected_sort_order(spark, book, target):
    assert collect_as_strings(portfolio.claims_by_severity(spark, book)) == [
        "Light 4 23500.00 94000.01",
        "Heavy 2 1000.00 2000.00",
    ]
    assert collect_as_strings(
        portfolio.costliest_vehicle_models(spark, book, at_least=2)
    ) == [
        "Drovik C 2 40000.01",
        "Drovik B 4 4000.00",
        "Drovik A 3 2000.00",
    ]
    tiers_df = portfolio.coverage_tier_summary(spark, book, more_than=1)
    assert collect_as_strings(tiers_df) == [
        "high 2 700.00 40000.01",
        "low 4 175.00 4000.00",
    ]
    states_df = portfolio.states_above_overall_fraud(spark, book)
    assert collect_as_strings(states_df) == [
        "IN 1 1 100.00 50.00",
        "OH 3 2 66.67 50.00",
    ]
    assert collect_as_strings(fraud.top_fraud_claims(spark, book), "claim_id") == [
        "7",
        "4",
        "1",
        "2",
    ]
    warehouse = Warehouse(spark, target)
    for table_spec in (INCIDENTS, CLAIMS):
        warehouse.append(table_spec.name, book[table_spec])
    for monthly_df in (
        ensure_summary(warehouse),
        trends.monthly_claim_trend(spark, book),
    ):
        assert collect_as_strings(monthly_df, "claim_month") == [
            "2015-01-01",
            "2015-03-01",
        ]


@pytest.mark.parametrize(
    ("dataset", "column", "values"),
    [
        (portfolio.portfolio_kpis, "total_claims", ["4"]),
        (portfolio.claims_by_severity, "claim_count", ["2", "2"]),
        (portfolio.claim_tier_distribution, "claim_count", ["1", "3"]),
        (trends.monthly_claim_trend, "claim_count", ["2", "2"]),
        (fraud.selected_region_kpis, "fraud_rate_pct", ["75.00"]),
        (overview.overall_rag_status, "scope_value", ["OH", "all"]),
        (
            underwriting.claim_amount_percentiles,
            "claim_amount",
            ["1000.0", "2500.0", "5500.0"],
        ),
    ],
)
def test_slicer_filters_every_dataset(spark, book, dataset, column, values):
    assert (
        collect_sorted_strings(
            dataset(spark, book, slicers={"policy_csl": ["low"]}), column
        )
        == values
    )


def test_key_lookups_return_one_row_per_match(spark, book):
    staging_df = table(
        spark,
        STAGING,
        [make_staging_record(1), make_staging_record(3), make_staging_record(4)],
    )
    customers_df = lookup_customer_key(staging_df, book.customers)
    columns = ["policy_number", "customer_id", "matching_customers"]
    assert collect_sorted_strings(customers_df, *columns) == ["1 1 2", "1 2 2", "3 3 1"]
    incidents_df = lookup_incident_key(staging_df, book.incidents)
    assert collect_sorted_strings(incidents_df, "policy_number", "incident_id") == [
        "1 1",
        "1 2",
        "3 3",
    ]


def test_inconsistent_claims_are_listed_with_reasons(spark, book):
    assert collect_sorted_strings(
        inconsistent_claims(spark, book), "claim_id", "reason", "first_claim_id"
    ) == [
        "2 entered_twice 1",
        "4 other_policy None",
        "5 before_cover None",
        "6 before_cover None",
    ]


def test_publish_selection_applies_same_filter_to_all_datasets(spark, target):
    rows_with_duplicate = {
        **ROWS,
        POLICIES: [*ROWS[POLICIES], make_policy(5, "IL", "low", 1, policy_number=3)],
    }
    book = Book(
        lambda table_spec: table(spark, table_spec, rows_with_duplicate[table_spec])
    )
    kpis_df = publish_selection(spark, book, target, severities=["Light"])
    assert collect_sorted_strings(
        kpis_df, "dataset", "label", "total_claims", "median_claim_amount"
    ) == [
        "cards all 4 20000.0050",
        "claim_month 2015-01 2 40000.0050",
        "claim_month 2015-03 2 7000.0000",
        "claim_tier High 2 40000.0050",
        "claim_tier Low 1 4000.0000",
        "claim_tier Medium 1 10000.0000",
        "incident_severity Light 4 20000.0050",
        "incident_state GA 2 40000.0050",
        "incident_state OH 2 7000.0000",
        "policy_csl high 2 40000.0050",
        "policy_csl low 2 7000.0000",
    ]
    read_table = Warehouse(spark, target).read
    assert collect_as_strings(read_table("sliced_selected_region_kpis")) == [
        "4 1 25.00"
    ]
    assert collect_as_strings(read_table("sliced_fraud_by_occupation")) == [
        "welder 4 1 25.00"
    ]
    assert collect_as_strings(read_table("sliced_claims_by_age_band")) == [
        "35-44 4 100.00"
    ]
    assert collect_as_strings(read_table("sliced_top_fraud_claims"), "claim_id") == [
        "4"
    ]
    assert "50 20000.005" in collect_as_strings(
        read_table("sliced_claim_amount_percentiles")
    )
    assert collect_sorted_strings(read_table("sliced_drill_through"), "claim_id") == [
        "3",
        "3",
        "4",
        "5",
        "6",
    ]


def test_derived_thresholds_are_stored_and_reusable(spark, book, target):
    derive_rag_thresholds(spark, book.with_claims(book.claims.limit(1)), target)
    status_df = derive_rag_thresholds(spark, book, target)
    warehouse = Warehouse(spark, target)
    assert collect_sorted_strings(warehouse.read(THRESHOLDS.name)) == [
        "approval_rate_pct 43.7500 81.2500",
        "avg_claim_amount 2500.0000 40000.0050",
        "fraud_rate_pct 18.7500 56.2500",
    ]
    # Without rounding, GA's average claim amount would equal the upper threshold and be Amber.
    expected_statuses = [
        "GA Green",
        "GA Green",
        "GA Red",
        "OH Amber",
        "OH Red",
        "OH Red",
    ]
    assert (
        collect_sorted_strings(status_df, "incident_state", "status")
        == expected_statuses
    )
    thresholds = read_thresholds(warehouse)
    by_state_df = overview.kpi_rag_status(
        spark, book, ["incident_state"], thresholds=thresholds
    )
    assert (
        collect_sorted_strings(by_state_df, "incident_state", "status")
        == expected_statuses
    )
