"""Test status repairs, policy upserts, compaction and incremental summary refreshes."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimlake.plans import compaction
from claimlake.plans.compaction import compact_tables, merge_small_folders
from claimlake.plans.summary import (
    SUMMARY,
    drop_summary,
    ensure_summary,
    refresh_summary,
)
from claimlake.plans.updates import merge_policies, repair_statuses
from claimlake.schema import CLAIMS, FEED, INCIDENTS, POLICIES, TABLES
from claimlake.sources.tables import open_or_clone
from tests.records import make_claim_amounts, delivered, stored
from tests.support import collect_sorted_rows, table, collect_sorted_values, write_table

JANUARY = date(2015, 1, 1)
MARCH = date(2015, 3, 1)

RECORDS = [
    stored(1, fraud_reported=True, claim_status="Approved"),
    stored(2, claim_status="approved "),
    stored(3),
]
UNCLAIMED_RECORD = stored(4, incident_date=date(2015, 3, 9))


@pytest.fixture
def warehouse(spark, tmp_path, target):
    for layout in TABLES:
        write_table(
            tmp_path,
            layout,
            RECORDS if layout is CLAIMS else [*RECORDS, UNCLAIMED_RECORD],
        )
    return open_or_clone(spark, str(tmp_path), target)


def add_claims(warehouse, *claims):
    warehouse.append(CLAIMS.name, table(warehouse.spark, CLAIMS, claims))
    warehouse.publish()


def read_summary(warehouse, column):
    return collect_sorted_rows(warehouse.read(SUMMARY.name), "claim_month", column)


def test_repair_updates_only_stale_statuses_and_is_idempotent(warehouse):
    before_df = warehouse.book.claims
    assert collect_sorted_rows(
        repair_statuses(warehouse), "claim_id", "claim_status", "changed"
    ) == [
        (1, "Denied", True),
        (2, "Approved", True),
        (3, "Approved", False),
    ]
    after_df = warehouse.book.claims
    paths = warehouse.paths(CLAIMS.name)
    assert after_df.dtypes == before_df.dtypes
    assert collect_sorted_rows(after_df.drop("claim_status")) == collect_sorted_rows(
        before_df.drop("claim_status")
    )
    assert collect_sorted_values(repair_statuses(warehouse), "changed") == [False] * 3
    assert warehouse.paths(CLAIMS.name) == paths


def test_merge_upserts_latest_valid_policy_terms_and_preserves_keys(spark, warehouse):
    records = [
        delivered(1, 1, policy_csl="first"),
        delivered(2, 1, policy_csl="latest valid"),
        delivered(3, 1, policy_csl="invalid", age=7),
        delivered(4, 2, policy_annual_premium=Decimal("1200.0049")),
        delivered(5, 9),
        delivered(6, 8),
    ]
    feed_df = table(spark, FEED, records)
    created_at = RECORDS[0]["created_at"]
    merged_at = datetime(2018, 1, 1)
    columns = ["policy_id", "policy_number", "policy_csl", "created_at", "merge_action"]
    assert collect_sorted_rows(
        merge_policies(warehouse, feed_df, merged_at), *columns
    ) == [
        (1, 1, "latest valid", created_at, "updated"),
        (2, 2, "250/500", created_at, "unchanged"),
        (3, 3, "250/500", created_at, "unchanged"),
        (4, 4, "250/500", created_at, "unchanged"),
        (5, 9, "250/500", merged_at, "inserted"),
        (6, 8, "250/500", merged_at, "inserted"),
    ]
    book, release = warehouse.book, warehouse.release
    assert dict(book.policies.dtypes) == POLICIES.types
    new_customers = collect_sorted_rows(
        book.customers.filter("customer_id > 4"), "customer_id", "insured_zip"
    )
    assert new_customers == [(5, "000009"), (6, "000008")]
    assert (
        collect_sorted_values(merge_policies(warehouse, feed_df), "merge_action")
        == ["unchanged"] * 6
    )
    assert warehouse.release == release


def test_compaction_merges_folders_and_preserves_rows(warehouse):
    add_claims(warehouse, stored(0))
    warehouse.record_facts(CLAIMS.name, row_count=4, last_key=3)
    original_rows = collect_sorted_rows(warehouse.book.claims)
    compact_tables(warehouse, [CLAIMS])
    assert len(warehouse.paths(CLAIMS.name)) == 1
    assert [tuple(row) for row in warehouse.book.claims.collect()] == original_rows
    assert warehouse.facts(CLAIMS.name) == {"row_count": 4, "last_key": 3}


def test_existing_summary_is_unchanged_until_refreshed(warehouse):
    assert collect_sorted_values(ensure_summary(warehouse), "total_claims") == [3]
    late_claim_fields = {"created_at": datetime(2016, 6, 1), **make_claim_amounts(3000)}
    add_claims(
        warehouse,
        stored(4, **late_claim_fields),
        stored(5, incident_id=1, **late_claim_fields),
    )
    assert collect_sorted_values(ensure_summary(warehouse), "total_claims") == [3]

    refresh_summary(warehouse)
    assert read_summary(warehouse, "avg_claim_amount") == [
        (JANUARY, 1500),
        (MARCH, 3000),
    ]
    release = warehouse.release
    refresh_summary(warehouse)
    assert warehouse.release == release


def test_summary_refresh_includes_backdated_claims(warehouse):
    refresh_summary(warehouse)
    add_claims(warehouse, stored(4, created_at=datetime(2001, 1, 1)))
    refresh_summary(warehouse)
    assert read_summary(warehouse, "total_claims") == [(JANUARY, 3), (MARCH, 1)]


def test_pending_claim_is_counted_after_its_incident_arrives(spark, warehouse):
    add_claims(warehouse, stored(7), stored(8, incident_id=7), stored(9))
    refresh_summary(warehouse)
    assert read_summary(warehouse, "total_claims") == [(JANUARY, 3)]
    for incident_id, expected_counts in (
        (7, [(JANUARY, 3), (MARCH, 2)]),
        (9, [(JANUARY, 3), (MARCH, 3)]),
    ):
        incident_df = table(
            spark, INCIDENTS, [stored(incident_id, incident_date=MARCH)]
        )
        warehouse.append(INCIDENTS.name, incident_df)
        refresh_summary(warehouse)
        assert read_summary(warehouse, "total_claims") == expected_counts
    incremental_rows = collect_sorted_rows(warehouse.read(SUMMARY.name))
    drop_summary(warehouse)
    assert collect_sorted_rows(ensure_summary(warehouse)) == incremental_rows


def test_compaction_merges_small_folders_and_skips_large_ones(warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 4)
    warehouse.replace(
        CLAIMS.name, table(warehouse.spark, CLAIMS, map(stored, range(10, 9000)))
    )
    (large_folder,) = warehouse.paths(CLAIMS.name)
    for key in range(4):
        add_claims(warehouse, stored(key))
        merge_small_folders(warehouse, [CLAIMS.name, "absent"])
        assert len(warehouse.paths(CLAIMS.name)) == [2, 3, 4, 2][key]
    assert large_folder in warehouse.paths(CLAIMS.name)
    assert collect_sorted_values(warehouse.book.claims, "claim_id") == [
        *range(4),
        *range(10, 9000),
    ]


def test_summary_refresh_reflects_repaired_statuses(warehouse):
    add_claims(warehouse, stored(4, claim_status="Denied"))
    refresh_summary(warehouse)
    assert read_summary(warehouse, "approval_rate_pct")[1] == (MARCH, 0)
    repair_statuses(warehouse)
    refresh_summary(warehouse)
    assert read_summary(warehouse, "approval_rate_pct")[1] == (MARCH, 100)
