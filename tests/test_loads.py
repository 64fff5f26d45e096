"""Test load modes, restarts and failure handling for the feed and staged loads."""

from datetime import datetime
from decimal import Decimal

import pytest

from claimlake.errors import DataQualityError
from claimlake.operators.constraints import count_violations
from claimlake.operators.modelling import conform, conform_dropping_oversized, flatten
from claimlake.operators.profiling import find_row_warnings, quality_report
from claimlake.operators.screening import (
    ALREADY_STORED,
    DUPLICATE_POLICY,
    SHARED_CUSTOMER,
    SHARED_POLICY,
)
from claimlake.plans.feed_load import (
    DELIVERY_VERDICTS,
    DELIVERY_REJECTED,
    DeliveryLoad,
    FeedLoad,
)
from claimlake.plans.file_load import FileLoad
from claimlake.plans.load_routes import FILE_ROUTE, STAGED_ROUTE, load_by_both_routes
from claimlake.plans.loading import (
    LoadOptions,
    Mode,
    prepare_tables,
    reset_warehouse,
    truncate_warehouse,
)
from claimlake.plans.staged_load import (
    ViolationCounts,
    StagedLoad,
    append_all_or_nothing,
)
from claimlake.plans.summary import SUMMARY
from claimlake.schema import (
    CUSTOMERS,
    FEED,
    INCIDENTS,
    KEY_COLUMNS,
    STAGING,
    TABLES,
    VEHICLES,
)
from claimlake.sources.tables import open_book, open_or_clone
from claimlake.sources.warehouse import Warehouse
from tests.records import (
    data_line,
    delivered,
    make_header_line,
    make_staging_record,
    stored,
)
from tests.support import (
    create_book,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_table,
)

# An existing policy with a different surrogate key in each table.
EXISTING_RECORD = stored(
    100, customer_id=10, policy_id=20, vehicle_id=30, incident_id=40, claim_id=50
)


@pytest.fixture
def filled(spark, tmp_path, target):
    for table_spec in TABLES:
        write_table(tmp_path / "stored", table_spec, [EXISTING_RECORD])
    return open_or_clone(spark, str(tmp_path / "stored"), target).root


def read_keys_and_policy_numbers(spark, target):
    return collect_sorted_rows(
        flatten(open_book(spark, target)), *KEY_COLUMNS, "policy_number"
    )


def test_append_continues_key_sequences_and_deduplicates_policies(spark, filled):
    rows = [delivered(90, 2), delivered(10, 3), delivered(50, 100), delivered(70, 3)]
    first = FeedLoad(table(spark, FEED, rows), filled).run()
    second = FeedLoad(table(spark, FEED, [*rows, delivered(95, 1)]), filled).run()
    assert (first.kept_rows, first.rejected) == (
        2,
        {ALREADY_STORED: 1, DUPLICATE_POLICY: 1},
    )
    assert (second.kept_rows, second.rejected) == (
        1,
        {ALREADY_STORED: 3, DUPLICATE_POLICY: 1},
    )
    assert read_keys_and_policy_numbers(spark, filled) == [
        (10, 20, 30, 40, 50, 100),
        (11, 21, 31, 41, 51, 3),
        (12, 22, 32, 42, 52, 2),
        (13, 23, 33, 43, 53, 1),
    ]
    assert second.warehouse.read(FeedLoad.quarantine_table).count() == 6


def test_feed_row_warnings_are_listed_and_counted(spark):
    rows = [
        delivered(5, 1, umbrella_limit=-1, age=None),
        delivered(
            2, 1, total_claim_amount=Decimal("1000.01"), age=100, collision_type="?"
        ),
        delivered(7, 2, total_claim_amount=Decimal("1000.0101"), age=16),
        delivered(8, 3, injury_claim=None, age=15),
    ]
    feed_df = table(spark, FEED, rows)
    assert collect_sorted_rows(
        find_row_warnings(feed_df), "feed_position", "warning"
    ) == [
        (5, "age_out_of_range"),
        (5, "duplicate_policy_number"),
        (5, "negative_umbrella_limit"),
        (7, "claim_sum_mismatch"),
        (8, "age_out_of_range"),
    ]
    assert [row.value for row in quality_report(feed_df).collect()] == [
        1,
        0,
        0,
        1,
        1,
        2,
        1,
    ]


def test_load_mode_defaults_to_append_and_reset_overrides_truncate():
    assert Mode.from_flags() is Mode.APPEND
    assert Mode.from_flags(truncate=True) is Mode.TRUNCATE
    assert Mode.from_flags(reset=True, truncate=True) is Mode.RESET


@pytest.mark.parametrize(
    ("mode", "rows", "has_summary"),
    [(Mode.APPEND, 1, True), (Mode.TRUNCATE, 0, True), (Mode.RESET, 0, False)],
)
def test_load_mode_controls_row_and_summary_retention(
    spark, filled, mode, rows, has_summary
):
    warehouse = Warehouse(spark, filled)
    warehouse.create(SUMMARY)
    prepare_tables(warehouse, mode)
    assert [warehouse.book[table_spec].count() for table_spec in TABLES] == [rows] * 5
    assert warehouse.has(SUMMARY.name) is has_summary


@pytest.mark.parametrize(
    ("clear", "months"), [(truncate_warehouse, 1), (reset_warehouse, None)]
)
def test_only_reset_drops_summary_table(spark, filled, clear, months):
    row_counts = {
        name: counts for name, *counts in clear(spark, filled, filled).collect()
    }
    assert row_counts == {table_spec.name: [1, 0] for table_spec in TABLES} | {
        SUMMARY.name: [1, months]
    }
    assert Warehouse(spark, filled).has(SUMMARY.name) is bool(months)


def test_file_and_staged_loads_match_except_for_rule_differences(
    spark, tmp_path, target
):
    lines = [
        data_line(1),
        data_line(2, authorities_contacted="?", collision_type="None"),
        data_line(3, fraud_reported="y"),
        *[data_line(4)] * 2,
        data_line(5, age=7),
    ]
    (tmp_path / "export.csv").write_text("\n".join([make_header_line(), *lines]))
    assert collect_sorted_rows(
        load_by_both_routes(spark, str(tmp_path / "export.csv"), target)
    ) == [
        (1, "same", None),
        (2, "different", "authorities_contacted,collision_type"),
        (3, "staged_only", None),
        (4, "file_only", None),
    ]
    for route, load_cls, rejected_policy in (
        (FILE_ROUTE, FileLoad, 3),
        (STAGED_ROUTE, StagedLoad, 4),
    ):
        quarantine_df = Warehouse(spark, f"{target}/{route}").read(
            load_cls.quarantine_table
        )
        assert collect_sorted_values(quarantine_df, "policy_number") == [
            rejected_policy,
            4,
            5,
        ]


def test_failed_strict_reload_preserves_existing_rows(spark, filled):
    feed_df = table(
        spark, FEED, [delivered(1, 1), delivered(2, 2, fraud_reported="maybe")]
    )
    with pytest.raises(DataQualityError, match="fraud_reported is missing"):
        FeedLoad(feed_df, filled, Mode.RESET, LoadOptions(strict=True)).run()
    assert read_keys_and_policy_numbers(spark, filled) == [(10, 20, 30, 40, 50, 100)]


def test_load_with_missing_rows_is_not_published(spark, target):
    class IncidentDroppingLoad(FeedLoad):
        def build(self, keyed_df, table_spec):
            df = super().build(keyed_df, table_spec)
            return df.filter("incident_id > 1") if table_spec is INCIDENTS else df

    with pytest.raises(DataQualityError, match="fact_incidents.*orphan_claims"):
        IncidentDroppingLoad(
            table(spark, FEED, [delivered(1, 1), delivered(2, 2)]), target
        ).run()
    assert Warehouse(spark, target).release == 0


def test_interrupted_load_resumes_from_checkpoint_after_each_table(spark, target):
    options = LoadOptions(load_id="night-1")
    feed_df = table(spark, FEED, [delivered(2, 8), delivered(1, 9), delivered(3, 8)])
    empty_df = table(spark, FEED, [])
    for table_spec in TABLES:
        FeedLoad(
            feed_df if table_spec is CUSTOMERS else empty_df, target, options=options
        ).write(table_spec)
        assert Warehouse(spark, target).release == 0
    for _ in range(2):
        result = FeedLoad(empty_df, target, options=options).run()
        assert (result.kept_rows, result.warehouse.release) == (2, 1)
    assert read_keys_and_policy_numbers(spark, target) == [
        (1, 1, 1, 1, 1, 9),
        (2, 2, 2, 2, 2, 8),
    ]
    book = result.warehouse.book
    assert (
        len(
            {
                timestamp
                for table_spec in TABLES
                for timestamp in collect_sorted_values(book[table_spec], "created_at")
            }
        )
        == 1
    )


def test_single_invalid_row_rejects_entire_delivery(spark, filled):
    rows = [
        delivered(1, 1, source_file="invalid"),
        delivered(2, 2, source_file="invalid", age=7),
        delivered(3, 3, source_file="sound", umbrella_limit=-1),
        delivered(4, 1, source_file="repeats a refused row"),
        delivered(5, 100, source_file="stored"),
    ]
    result = DeliveryLoad(table(spark, FEED, rows), filled).run()
    assert collect_sorted_values(result.added.policies, "policy_number") == [3]
    assert result.rejected == {DELIVERY_REJECTED: 4}
    assert collect_sorted_rows(
        result.warehouse.read(DELIVERY_VERDICTS), "source_file", "refusal"
    ) == [
        ("invalid", "file has rows: 1 invalid"),
        ("repeats a refused row", "file has rows: 1 repeated"),
        ("sound", None),
        ("stored", "file has rows: 1 stored"),
    ]


def test_staged_load_rejects_ambiguous_rows(spark, filled):
    rows = [
        make_staging_record(9, fraud_reported=None),
        make_staging_record(1),
        make_staging_record(1, age=7),
        *[make_staging_record(2)] * 2,
        make_staging_record(3, insured_zip="same"),
        make_staging_record(4, insured_zip="same"),
        make_staging_record(5, insured_zip=EXISTING_RECORD["insured_zip"]),
    ]
    result = StagedLoad(table(spark, STAGING, rows), filled).run()
    assert result.rejected == {
        "age fails its check": 1,
        SHARED_POLICY: 2,
        SHARED_CUSTOMER: 3,
    }
    claims = collect_sorted_rows(
        result.added.claims, "claim_id", "policy_number", "claim_status"
    )
    assert claims == [(51, 1, "Approved"), (52, 9, "Approved")]
    assert (
        collect_sorted_values(result.added.customers, "created_at")
        == [datetime(2012, 5, 17)] * 2
    )


def test_single_violation_aborts_atomic_append(spark, filled):
    rows = [make_staging_record(2), make_staging_record(1)]
    invalid_batch_df = table(spark, STAGING, [*rows, make_staging_record(100, age=41)])
    assert append_all_or_nothing(invalid_batch_df, filled) == ViolationCounts(
        0, 1, 0, offending_rows=1
    )
    assert Warehouse(spark, filled).release == 1
    assert append_all_or_nothing(table(spark, STAGING, rows), filled).committed
    assert read_keys_and_policy_numbers(spark, filled)[1:] == [
        (11, 21, 31, 41, 51, 1),
        (12, 22, 32, 42, 52, 2),
    ]


def test_count_violations_reports_each_constraint_type(spark):
    book = create_book(
        spark, [stored(1), stored(2, age=7, auto_make=None, policy_state="Ohio")]
    )
    claims_df = create_book(
        spark, [stored(1), stored(1, incident_id=8), stored(2, incident_id=8)]
    ).claims
    assert collect_sorted_rows(count_violations(book.with_claims(claims_df))) == [
        ("claim_id repeats", 1),
        ("dim_customers: age fails its check", 1),
        ("dim_policies: policy_state does not fit", 1),
        ("dim_vehicles: auto_make is missing", 1),
        ("incident_id has no parent", 2),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    staging_df = table(
        spark,
        STAGING,
        [
            make_staging_record(1, capital_gains=None),
            make_staging_record(2, age=40_000),
        ],
    )
    columns = ["age", "capital_gains", "capital_loss", "created_at"]
    load_time = datetime(2018, 1, 1)
    assert collect_sorted_rows(
        conform_dropping_oversized(staging_df.drop("capital_loss"), columns, load_time)
    ) == [(40, None, 0, load_time)]
    with pytest.raises(ValueError, match="vehicle_id, which has no default"):
        conform(staging_df, VEHICLES.columns, load_time)
