"""Test that report suites read one warehouse snapshot and publish all results in one release."""

from pathlib import Path

import pytest

from claimlake.dashboard import duckdb_sql as dashboard_sql
from claimlake.plans import duckdb_sql as plans_sql
from claimlake.plans import publishing
from claimlake.plans.summary import SUMMARY
from claimlake.reports import listings, portfolio, routines
from claimlake.schema import CLAIMS, TABLES
from claimlake.session import overriding
from claimlake.sources.warehouse import Warehouse
from tests.records import stored
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    create_book,
    get_executed_plan,
    read_records,
    collect_sorted_values,
    write_table,
)
from tests.test_against_sql import QUERIES


def assert_all_written(warehouse, manifest_df, sections, source_dir):
    row_counts = {row.table_name: row.row_count for row in manifest_df.collect()}
    for report in (report for reports in sections.values() for report in reports):
        written_df = warehouse.read(report.__name__)
        assert written_df.count() == row_counts[report.__name__]
        if report in QUERIES:
            assert_matches_sql(written_df, source_dir, QUERIES[report])


def test_analysis_suite_uses_repaired_claims(spark, tiny_data, tmp_path, target):
    repaired_dir = str(tmp_path / "repaired")
    stale_ids = []
    for layout in TABLES:
        records = read_records(tiny_data, layout)
        for claim in records if layout is CLAIMS else ():
            expected_status = "Denied" if claim["fraud_reported"] else "Approved"
            if claim["claim_status"] != expected_status:
                claim["claim_status"] = expected_status
                stale_ids.append(claim["claim_id"])
        write_table(Path(repaired_dir), layout, records)

    manifest_df = publishing.run_analysis_suite(spark, tiny_data, target)
    warehouse = Warehouse(spark, target)
    assert_all_written(
        warehouse, manifest_df, publishing.ANALYSIS_SECTIONS, repaired_dir
    )
    assert_matches_sql(
        warehouse.read(SUMMARY.name), repaired_dir, plans_sql.MONTHLY_KPI_SUMMARY
    )
    assert (
        collect_sorted_values(warehouse.read(publishing.REPAIRED_CLAIMS), "claim_id")
        == sorted(stale_ids)
        != []
    )
    assert spark.sql("SELECT * FROM state_fraud_rate('OH')").count() == 1


def test_analysis_suite_reuses_joins_across_reports(
    spark, tmp_path, target, monkeypatch
):
    source_dir, plans = tmp_path / "data", []
    for layout in TABLES:
        write_table(source_dir, layout, [stored(1, incident_state="OH"), stored(2)])

    def capture_plans(spark, source):
        reports = (
            listings.claim_details,
            listings.claims_in_incident_state,
            routines.kpi_snapshot,
        )
        plans.extend(get_executed_plan(report(spark, source)) for report in reports)
        return listings.claim_details(spark, source)

    monkeypatch.setattr(publishing, "ANALYSIS_SECTIONS", {"listings": [capture_plans]})
    with overriding(spark, LARGE_DATA_CONF):
        publishing.run_analysis_suite(spark, str(source_dir), target)
    assert len(plans) == 3
    for join_key in ("incident_id", "customer_id"):
        assert f"hashpartitioning({join_key}" not in "".join(plans)


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_suite_uses_zstd_unless_session_overrides_codec(
    spark, target, monkeypatch, settings, codec
):
    monkeypatch.setattr(
        publishing, "DASHBOARD_PAGES", {"overview": [portfolio.portfolio_kpis]}
    )
    with overriding(spark, settings):
        publishing.refresh_dashboard_datasets(
            spark, create_book(spark, [stored(1)]), target
        )
    (output_file,) = Warehouse(spark, target).read("portfolio_kpis").inputFiles()
    assert output_file.endswith(f".{codec}.parquet")


def test_dashboard_datasets_are_published_in_one_release(spark, tiny_data, target):
    manifest_df = publishing.refresh_dashboard_datasets(spark, tiny_data, target)
    warehouse = Warehouse(spark, target)
    assert warehouse.release == 1
    assert_all_written(warehouse, manifest_df, publishing.DASHBOARD_PAGES, tiny_data)
    assert_matches_sql(
        warehouse.read(publishing.KPI_CUBE), tiny_data, dashboard_sql.KPI_CUBE
    )


def test_nothing_is_published_if_any_dataset_fails(spark, target, monkeypatch):
    def failing_report(spark, source):
        raise OSError("made-up failure")

    pages = {"overview": [portfolio.portfolio_kpis, failing_report]}
    monkeypatch.setattr(publishing, "DASHBOARD_PAGES", pages)
    with pytest.raises(OSError, match="made-up failure"):
        publishing.refresh_dashboard_datasets(
            spark, create_book(spark, [stored(1)]), target
        )
    assert Warehouse(spark, target).release == 0
