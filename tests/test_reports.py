"""Test reports and dashboard datasets against hand-calculated results for eight claims.

The data covers an empty month (March 2015), a year boundary, tied amounts and tier boundaries.
"""

from datetime import date
from decimal import Decimal

import pytest

from claimlake.dashboard import details, fraud, overview, timeline
from claimlake.operators.slicing import Between
from claimlake.operators.tallies import aggregate_claims, with_rollups
from claimlake.reports import listings, portfolio, routines, trends
from tests.records import make_claim_amounts, stored
from tests.support import (
    create_book,
    collect_as_strings,
    collect_sorted_rows,
    collect_sorted_values,
)

# Incident date, policy state, incident state, amount and fraud flag of claims 1 to 8.
CLAIMS = [
    ("2014-12-31", "OH", "OH", "4999.99", False),
    ("2015-01-01", "OH", "OH", "70000.00", True),
    ("2015-01-15", "OH", "OH", "70000.00", True),
    ("2015-01-15", "IN", "SC", "5000.00", False),
    ("2015-02-01", "IN", "SC", "29999.99", True),
    ("2015-02-28", "IN", "WV", "30000.00", False),
    ("2015-04-01", "IL", "WV", "45000.01", False),
    ("2015-04-30", "IL", "WV", "105000.05", False),
]


@pytest.fixture(scope="module")
def book(spark):
    records = [
        stored(
            key,
            incident_date=date.fromisoformat(incident_date),
            policy_state=policy_state,
            incident_state=incident_state,
            policy_annual_premium=Decimal(800 + 100 * key),
            fraud_reported=is_fraud,
            **make_claim_amounts(amount),
        )
        for key, (
            incident_date,
            policy_state,
            incident_state,
            amount,
            is_fraud,
        ) in enumerate(CLAIMS, 1)
    ]
    return create_book(spark, records)


def test_portfolio_kpis_round_half_up(spark, book):
    assert collect_as_strings(portfolio.portfolio_kpis(spark, book)) == [
        "8 45000.01 37.50 62.50"
    ]


def test_states_are_sorted_by_fraud_rate_descending(spark, book):
    rates_df = portfolio.fraud_by_policy_state(spark, book)
    assert collect_as_strings(rates_df) == [
        "OH 3 2 66.67",
        "IN 3 1 33.33",
        "IL 2 0 0.00",
    ]


def test_overall_fraud_rate_is_weighted_by_claim_count(spark, book):
    assert collect_as_strings(portfolio.states_above_overall_fraud(spark, book)) == [
        "OH 3 2 66.67 37.50"
    ]


def test_coverage_tier_claim_count_threshold_is_exclusive(spark, book):
    assert portfolio.coverage_tier_summary(spark, book, more_than=8).isEmpty()
    tiers_df = portfolio.coverage_tier_summary(spark, book, more_than=7)
    assert collect_as_strings(tiers_df) == ["250/500 8 1250.00 45000.01"]


def test_claim_tier_lower_bounds_are_inclusive(spark, book):
    tiers = collect_as_strings(
        portfolio.claim_tier_distribution(spark, book), "claim_tier", "claim_count"
    )
    assert tiers == ["Low 1", "Medium 2", "High 5"]


def test_trend_reports_skip_empty_months(spark, book):
    changes = collect_as_strings(
        trends.monthly_volume_change(spark, book), "mom_volume_change_pct"
    )
    assert changes == ["None", "200.00", "-33.33", "0.00"]
    averages = collect_as_strings(
        trends.monthly_moving_average(spark, book), "moving_avg_3mo"
    )
    assert averages == ["1.00", "2.00", "2.00", "2.33"]


def test_dashboard_timeline_includes_empty_months(spark, book):
    timeline_df = timeline.monthly_timeline(spark, book).orderBy("claim_month")
    assert collect_as_strings(
        timeline_df, "claim_month", "mom_change_pct", "ytd_claims", "change_pp"
    ) == [
        "2014-12-01 None 1 None",
        "2015-01-01 200.00 3 66.67",
        "2015-02-01 -33.33 5 -16.67",
        "2015-03-01 -100.00 5 None",
        "2015-04-01 None 7 None",
    ]


def test_median_is_interpolated_without_rounding(spark, book):
    above_median = collect_as_strings(
        listings.claims_above_median(spark, book, limit=20), "claim_id", "median_amount"
    )
    assert above_median == [f"{claim_id} 37500.005" for claim_id in (8, 2, 3, 7)]


@pytest.mark.parametrize(
    ("report", "columns", "head"),
    [
        (listings.claim_details, ["claim_id"], ["1", "2", "3"]),
        (listings.policies_with_fraud, ["policy_number"], ["2", "3", "5"]),
        (listings.above_occupation_average, ["claim_id"], ["8", "2", "3"]),
        (
            listings.rank_claims_in_state,
            ["claim_id", "rank_in_state"],
            ["2 1", "3 1", "1 3"],
        ),
        (
            listings.premium_quartiles,
            ["policy_number", "premium_quartile"],
            ["8 4", "7 4", "6 3"],
        ),
        (
            listings.running_claim_total,
            ["running_total_claim_amount"],
            ["4999.99", "74999.99", "144999.99"],
        ),
    ],
)
def test_limit_returns_first_rows_of_listing(spark, book, report, columns, head):
    assert collect_as_strings(report(spark, book, limit=3), *columns) == head


def test_registered_routines_and_tables_are_queryable_from_sql(spark, book):
    routines.register_sql(spark, book)
    snapshot_sql = "SELECT * FROM kpi_snapshot(DATE '{}', DATE '{}')".format
    assert collect_as_strings(spark.sql("SELECT count(*) FROM dim_vehicles")) == ["8"]
    assert collect_as_strings(spark.sql("SELECT * FROM state_fraud_rate('IN')")) == [
        "IN 3 1 33.33"
    ]
    assert collect_as_strings(spark.sql("SELECT * FROM state_fraud_rate('in')")) == []
    assert collect_as_strings(spark.sql(snapshot_sql("2015-02-01", "2015-02-28"))) == [
        "2 30000.00 50.00 50.00"
    ]
    assert collect_as_strings(spark.sql(snapshot_sql("2015-02-28", "2015-02-01"))) == [
        "0 None None None"
    ]


def test_dashboard_count_and_rates_are_zero_when_no_claims_match(spark, book):
    assert collect_as_strings(overview.sliced_kpis(spark, book, severities=[])) == [
        "0 None 0.00 0.00"
    ]


def test_filters_on_different_tables_are_combined(spark, book):
    date_range = Between(date(2015, 1, 15), date(2015, 2, 1))
    filters = {"incident_date": date_range, "policy_state": ["IN", "IL"], "age": [40]}
    assert collect_as_strings(
        fraud.rank_regions_by_fraud(spark, book, slicers=filters)
    ) == ["SC 2 50.00 1 True True"]
    assert collect_sorted_values(
        details.all_claim_details(spark, book, filters), "claim_id"
    ) == [4, 5]


def test_top_fraud_claims_breaks_ties_by_lowest_id(spark, book):
    assert collect_as_strings(
        fraud.top_fraud_claims(spark, book, limit=1), "claim_id"
    ) == ["2"]


def test_rollup_is_reused_only_for_aggregations_over_the_same_claims(spark, book):
    book_with_orphan = book.with_claims(
        book.claims.union(create_book(spark, [stored(99)]).claims)
    )
    book_with_rollups = with_rollups(
        book_with_orphan, [("claim_month", "incident_state")]
    )
    group_by = ["claim_month"]
    filters = {"incident_state": ["OH", "SC"]}
    from_rollup_df = aggregate_claims(book_with_rollups, group_by, filters)
    assert from_rollup_df.inputFiles()
    assert collect_sorted_rows(from_rollup_df) == collect_sorted_rows(
        aggregate_claims(book_with_orphan, group_by, filters)
    )
    assert collect_sorted_values(
        aggregate_claims(book_with_rollups), "total_claims"
    ) == [9]


@pytest.mark.parametrize(
    ("by", "slicers", "error"),
    [
        (["colour"], {}, ValueError),
        (["auto_make"], {}, ValueError),
        ([], {"age": "40"}, TypeError),
    ],
)
def test_invalid_grouping_columns_and_filters_are_rejected(book, by, slicers, error):
    with pytest.raises(error):
        aggregate_claims(book, by, slicers)
