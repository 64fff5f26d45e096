"""Test that materialized joins preserve report results, even with duplicate, orphan or null keys."""

from datetime import date

import pytest

from claimlake.operators.details import (
    select_claim_details,
    read_materialized_join,
    with_materialized_join,
)
from claimlake.operators.tallies import aggregate_claims, with_rollups
from claimlake.plans.summary import SUMMARY, SUMMARY_AGGREGATE, update_summary
from claimlake.reports import listings, portfolio, routines
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, TABLES, VEHICLES
from claimlake.session import overriding
from claimlake.sources.book import Book
from claimlake.sources.tables import open_book, open_or_clone
from tests.records import make_claim_amounts, stored
from tests.support import (
    LARGE_DATA_CONF,
    create_book,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)

RECORDS = [
    stored(1, incident_state="OH", **make_claim_amounts("10.25")),
    stored(2, incident_state="SC", incident_date=date(2015, 3, 1), fraud_reported=True),
    stored(3, incident_state="OH", incident_date=None, **make_claim_amounts("7000.00")),
]
EDGE_CASE_RECORDS = {
    CUSTOMERS: [stored(2, age=77)],
    POLICIES: [stored(4, policy_number=1), stored(5, customer_id=None)],
    VEHICLES: [stored(4, policy_number=2), stored(5)],
    INCIDENTS: [stored(1, incident_date=date(2016, 1, 1))],
    CLAIMS: [
        RECORDS[1],
        stored(5, incident_id=2),
        stored(6),
        stored(7, incident_id=None),
    ],
}


@pytest.fixture
def folder(tmp_path):
    for layout in TABLES:
        write_table(tmp_path / "data", layout, [*RECORDS, *EDGE_CASE_RECORDS[layout]])
    return str(tmp_path / "data")


@pytest.fixture
def joined(spark, folder):
    shared_columns = [*CLAIMS.columns, *listings.DETAIL_COLUMNS, "claim_month"]
    book = with_materialized_join(
        open_book(spark, folder), CLAIMS, INCIDENTS, shared_columns
    )
    return with_materialized_join(book, POLICIES, CUSTOMERS, shared_columns)


def test_materialized_joins_preserve_report_results(spark, folder, joined):
    for report in (
        listings.claim_details,
        listings.claims_in_incident_state,
        listings.above_occupation_average,
        listings.rank_claims_in_state,
        portfolio.claims_by_severity,
        routines.kpi_snapshot,
    ):
        assert (
            collect_sorted_rows(report(spark, joined))
            == collect_sorted_rows(report(spark, folder))
            != []
        )


def test_join_is_recomputed_for_unmaterialized_columns(spark, folder, joined):
    book = open_book(spark, folder)
    columns = ["claim_id", "witnesses"]
    group_by = ["policy_state"]
    assert read_materialized_join(joined, CLAIMS, INCIDENTS, columns) is None
    assert collect_sorted_rows(
        select_claim_details(joined, columns)
    ) == collect_sorted_rows(select_claim_details(book, columns))
    book_with_rollups = with_rollups(joined, [group_by], ["total_claims"])
    assert collect_sorted_rows(
        aggregate_claims(book_with_rollups, group_by)
    ) == collect_sorted_rows(aggregate_claims(book, group_by))


def test_summary_from_materialized_join_retains_pending_claims(
    spark, folder, joined, target
):
    baseline, materialized = (
        open_or_clone(spark, folder, f"{target}/{n}") for n in (1, 2)
    )
    update_summary(baseline)
    update_summary(materialized, book=joined)
    for name in (SUMMARY.name, SUMMARY_AGGREGATE.name, SUMMARY_AGGREGATE.waiting):
        assert materialized.read(name).dtypes == baseline.read(name).dtypes
        assert collect_sorted_rows(materialized.read(name)) == collect_sorted_rows(
            baseline.read(name)
        )
    assert collect_sorted_values(
        materialized.read(SUMMARY_AGGREGATE.waiting), "incident_id"
    ) == [None, 6]
    assert not update_summary(materialized)


def test_claim_details_include_every_vehicle_of_a_large_fleet(spark):
    base_book = create_book(spark, RECORDS)
    vehicles_df = spark.range(5_000).selectExpr(
        "id AS vehicle_id", "IF(id = 0, 2L, 1L) AS policy_number"
    )
    book = Book(lambda layout: vehicles_df if layout is VEHICLES else base_book[layout])
    with overriding(spark, LARGE_DATA_CONF):
        details_df = select_claim_details(book, ["claim_id", "vehicle_id"])
        assert collect_sorted_rows(details_df) == [
            *((1, vehicle_id) for vehicle_id in range(1, 5_000)),
            (2, 0),
        ]
