"""Test that partitioning a warehouse by month enables partition pruning and preserves all data."""

import re
from datetime import date

import pytest

from claimlake.errors import DataQualityError
from claimlake.operators.slicing import Between
from claimlake.plans import reorganizing
from claimlake.plans.feed_load import FeedLoad
from claimlake.plans.reorganizing import reorganize_tables, reorganize_warehouse
from claimlake.reports.trends import monthly_claim_trend
from claimlake.schema import CLAIMS, FEED, TABLES
from claimlake.sources.tables import open_book, open_or_clone
from claimlake.sources.warehouse import Warehouse
from tests.records import delivered, stored
from tests.support import collect_sorted_rows, table, collect_sorted_values, write_table

RECORDS = [stored(month, incident_date=date(2015, month, 28)) for month in (1, 2, 3)]
ORPHAN_CLAIM = stored(9, incident_id=4)
FEBRUARY_FILTER = {"claim_month": Between(date(2015, 2, 1), date(2015, 2, 1))}


@pytest.fixture
def folder(tmp_path):
    for layout in TABLES:
        write_table(
            tmp_path, layout, [*RECORDS, ORPHAN_CLAIM] if layout is CLAIMS else RECORDS
        )
    return str(tmp_path)


def test_reorganize_preserves_rows_and_partitions_by_incident_month(
    spark, folder, target
):
    first_run, second_run = (
        collect_sorted_rows(reorganize_warehouse(spark, folder, target))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[1:4] for row in first_run if row[0] == CLAIMS.name] == [
        ("2015-01", 1, 1),
        ("2015-02", 1, 2),
        ("2015-03", 1, 3),
        ("unmatched", 1, 9),
    ]
    before = open_book(spark, folder)
    after = open_book(spark, target)
    assert all(
        collect_sorted_rows(before[layout]) == collect_sorted_rows(after[layout])
        for layout in TABLES
    )


def test_month_filter_prunes_partitions_and_includes_later_appends(
    spark, folder, target
):
    reorganize_tables(open_or_clone(spark, folder, target))
    report_df = monthly_claim_trend(spark, target, FEBRUARY_FILTER)
    assert (
        re.findall("section=([^/]+)", " ".join(report_df.inputFiles()))
        == ["2015-02"] * 2
    )
    assert collect_sorted_values(report_df, "claim_count") == [1]

    # The new incident is assigned the ID that the orphan claim already references.
    FeedLoad(
        table(spark, FEED, [delivered(1, 50, incident_date="2015-02-03")]), target
    ).run()
    assert collect_sorted_values(
        monthly_claim_trend(spark, target, FEBRUARY_FILTER), "claim_count"
    ) == [3]


def test_corrupted_rewrite_replaces_no_tables(spark, folder, target, monkeypatch):
    def corrupt_value(book, layout, original_fn=reorganizing._with_section):
        return original_fn(book, layout).replace("2 Sample Road", "2 Sample Lane")

    monkeypatch.setattr(reorganizing, "_with_section", corrupt_value)
    with pytest.raises(DataQualityError, match=r"\['fact_incidents'\]"):
        reorganize_warehouse(spark, folder, target)
    assert Warehouse(spark, target).release == 1
