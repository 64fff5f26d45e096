"""Test physical plans for the pushdown, pruning and shuffle behavior that large tables need."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimlake.dashboard import cube, details, fraud, overview
from claimlake.intake import checks, cleaned, modelled
from claimlake.operators import sizing
from claimlake.reports import listings, portfolio, routines, trends
from claimlake.session import overriding
from claimlake.sources.catalog import save_bucketed
from claimlake.sources.tables import open_book
from tests.support import LARGE_DATA_CONF, get_executed_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def _as_if_large(spark):
    with overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (
            trends.monthly_incidents_in_state,
            "GreaterThanOrEqual(incident_date,2015-01-01)",
        ),
        (listings.claims_in_incident_state, "EqualTo(incident_state,OH)"),
        (listings.policies_with_fraud, "EqualTo(fraud_reported,true)"),
        (routines.state_fraud_rate, "EqualTo(policy_state,KY)"),
        (routines.kpi_snapshot, "LessThanOrEqual(incident_date,2015-03-31)"),
        (overview.sliced_kpis, "In(incident_severity, [Heavy,Write-Off])"),
        (details.drill_through, "EqualTo(policy_csl,250/500)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_data, report, pushed):
    assert pushed in get_executed_plan(report(spark, tiny_data))


def test_month_filter_is_pushed_down_as_date_range(spark, tiny_data):
    filters = {"claim_month": [date(2016, 2, 1), date(2015, 11, 1)]}
    plan = get_executed_plan(portfolio.claims_by_severity(spark, tiny_data, filters))
    assert "GreaterThanOrEqual(incident_date,2015-11-01)" in plan
    assert "LessThanOrEqual(incident_date,2016-02-29)" in plan


def test_scans_prune_unused_columns(spark, tiny_data):
    plan = get_executed_plan(portfolio.fraud_by_policy_state(spark, tiny_data))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "policy_number:bigint,fraud_reported:boolean",
        "policy_number:bigint,policy_state:string",
    }


def test_claims_are_preaggregated_before_shuffle_by_policy_or_customer(
    spark, tiny_data
):
    plan = get_executed_plan(fraud.fraud_by_occupation(spark, tiny_data))
    for key in ("policy_number", "customer_id"):
        assert f"HashAggregate(keys=[{key}], functions=[partial_sum" in plan


@pytest.mark.parametrize(
    "report",
    [cleaned.clean_feed, listings.premium_quartiles, listings.claims_above_median],
)
def test_derived_columns_require_no_shuffle(spark, tiny_data, report):
    assert "Exchange" not in get_executed_plan(report(spark, tiny_data))


@pytest.mark.parametrize(
    "report",
    [
        listings.claim_details,
        modelled.lookup_customer_key,
        checks.flagged_feed_rows,
        cleaned.feed_file_shapes,
        cube.kpi_cube,
    ],
)
def test_row_level_transforms_run_in_parallel_in_the_jvm(spark, tiny_data, report):
    plan = get_executed_plan(report(spark, tiny_data))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_skewed_incident_join_is_salted_unless_broadcast(spark, small_data):
    book = open_book(spark, small_data)
    hot_key = F.expr(
        f"IF(claim_id % 3 = 0, {book.incidents.first().incident_id}, incident_id)"
    )
    skewed_book = book.with_claims(book.claims.withColumn("incident_id", hot_key))
    salted_df = portfolio.claims_by_severity(spark, skewed_book)
    assert "hashpartitioning(incident_id, _salt" in get_executed_plan(salted_df)
    assert "_salt" not in get_executed_plan(portfolio.claims_by_severity(spark, book))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        broadcast_df = portfolio.claims_by_severity(spark, skewed_book)
        assert "_salt" not in get_executed_plan(broadcast_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(broadcast_df)


def test_claims_join_policies_and_vehicles_in_one_salted_shuffle(spark, small_data):
    book = open_book(spark, small_data)
    hot_key = F.expr(
        f"IF(claim_id % 3 = 0, {book.vehicles.first().policy_number}, policy_number)"
    )
    skewed_book = book.with_claims(book.claims.withColumn("policy_number", hot_key))
    plan = get_executed_plan(listings.claim_details(spark, skewed_book))
    assert (
        re.findall(r"Exchange hashpartitioning\(policy_number, (\w+)", plan)
        == ["_salt"] * 3
    )


def test_repartitions_only_medium_inputs_with_few_row_groups(
    spark, small_data, monkeypatch
):
    claims_df = open_book(spark, small_data).claims
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert sizing.repartition_for_parallelism(claims_df) is claims_df
    monkeypatch.setattr(sizing, "_MIN_BYTES_PER_TASK", 1)
    repartitioned_df = sizing.repartition_for_parallelism(claims_df)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == 8
    assert sizing.repartition_for_parallelism(repartitioned_df) is repartitioned_df
    monkeypatch.setattr(sizing, "_AMPLE_BYTES_PER_CORE", 1)
    assert sizing.repartition_for_parallelism(claims_df) is claims_df


def test_bucketed_tables_join_without_a_shuffle(spark, tiny_data, tmp_path):
    bucketed = save_bucketed(
        spark, open_book(spark, tiny_data), "bucketed", str(tmp_path), 4
    )
    report_df = portfolio.claims_by_severity(spark, bucketed)
    assert "hashpartitioning(incident_id" not in get_executed_plan(report_df)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        portfolio.claims_by_severity(spark, tiny_data)
    )
