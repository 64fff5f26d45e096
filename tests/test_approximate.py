"""Check that sketch-based approximations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from claimlake.reports import approximate
from claimlake.schema import CLAIMS, INCIDENTS, POLICIES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.records import stored
from tests.support import (
    create_book,
    read_records,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)

RANK_TOLERANCE = 0.005


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small_data):
    path = tmp_path_factory.mktemp("sketched")
    for schema in (POLICIES, INCIDENTS, CLAIMS):
        write_table(
            path, schema, read_records(small_data, schema) + EDGE_CASE_ROWS[schema]
        )
    return str(path)


@pytest.fixture(scope="module")
def claims(folder):
    """Return claims inner-joined to their incidents."""
    incidents_by_id = {
        row["incident_id"]: row for row in read_records(folder, INCIDENTS)
    }
    matched_claims = (
        row
        for row in read_records(folder, CLAIMS)
        if row["incident_id"] in incidents_by_id
    )
    return [incidents_by_id[row["incident_id"]] | row for row in matched_claims]


def test_percentiles_are_within_rank_tolerance(spark, folder, claims):
    amounts_by_state = defaultdict(list)
    for claim in sorted(claims, key=lambda claim: claim["total_claim_amount"]):
        amounts_by_state[claim["incident_state"]].append(
            float(claim["total_claim_amount"])
        )
    rows = collect_sorted_rows(approximate.approx_claim_percentiles(spark, folder))
    assert len(rows) == 4 * len(amounts_by_state)
    for state, percentile, claim_count, amount in rows:
        rank = percentile / 100 * claim_count
        tolerance = RANK_TOLERANCE * claim_count + 1
        assert claim_count == len(amounts_by_state[state])
        assert bisect_left(amounts_by_state[state], amount) <= rank + tolerance
        assert bisect_right(amounts_by_state[state], amount) >= rank - tolerance


def test_distinct_policy_counts_are_within_tolerance(spark, folder, claims):
    policies_by_period = defaultdict(list)
    for claim in claims:
        for period in (
            f"{claim['incident_date']:%Y-%m}",
            f"{claim['incident_date']:%Y}",
            "all",
        ):
            policies_by_period[period].append(claim["policy_number"])
    rows = collect_sorted_rows(approximate.approx_distinct_policies(spark, folder))
    assert [period for period, *_ in rows] == sorted(policies_by_period)
    for period, claim_count, estimate in rows:
        assert claim_count == len(policies_by_period[period])
        assert estimate == pytest.approx(len(set(policies_by_period[period])), rel=0.03)


def test_premium_bands_are_ordered_and_balanced(spark, folder):
    bands_df = approximate.approx_premium_quartiles(spark, folder)
    rows = collect_sorted_rows(bands_df, "policy_annual_premium", "premium_band")
    premiums, bands = zip(*rows)
    assert len(rows) == len(read_records(folder, POLICIES))
    assert list(bands) == sorted(bands)
    assert len(set(rows)) == len(set(premiums))
    for premium, band in rows:
        assert bisect_left(premiums, premium) <= (band / 4 + RANK_TOLERANCE) * len(rows)
        assert bisect_right(premiums, premium) >= (
            (band - 1) / 4 - RANK_TOLERANCE
        ) * len(rows)


@pytest.mark.parametrize("size", [0, 9])
def test_equal_premiums_share_one_band(spark, size):
    book = create_book(
        spark, [stored(n, policy_annual_premium=Decimal("0.07")) for n in range(size)]
    )
    bands_df = approximate.approx_premium_quartiles(spark, book)
    assert collect_sorted_values(bands_df, "premium_band") == [1] * size
