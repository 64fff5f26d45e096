"""Test loading CSV files into the five warehouse tables. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from claimlake.operators.modelling import flatten
from claimlake.operators.screening import DUPLICATE_POLICY
from claimlake.plans.file_load import (
    REJECTED_LINES,
    FileLoad,
    load_exports,
    stage_exports,
)
from claimlake.plans.loading import LoadOptions
from claimlake.schema import FLAT_COLUMNS, KEY_COLUMNS, STAGING, TABLES
from claimlake.session import overriding
from claimlake.sources.exports import MALFORMED, read_csv_lines
from claimlake.sources.warehouse import Warehouse
from tests.records import data_line, make_header_line
from tests.support import collect_sorted_rows, collect_sorted_values

LOAD_TIME = datetime(2018, 3, 4, 5, 6)
REVERSED_COLUMNS = FLAT_COLUMNS[::-1]

FILES = {
    "a.csv": [
        make_header_line(),
        data_line(30, age=15),
        data_line(30, incident_location='"Old" Mill, C:\\yard', collision_type="?"),
        "",
        data_line(
            20, policy_annual_premium="10.005", umbrella_limit=-1, fraud_reported="Y"
        ),
        data_line(40) + ',"one cell too many"',
        data_line(50, incident_date="2015-02-30"),
    ],
    "b.csv": [
        make_header_line(REVERSED_COLUMNS),
        data_line(20, REVERSED_COLUMNS),
        data_line(
            10, REVERSED_COLUMNS, authorities_contacted="None", property_damage="yes"
        ),
    ],
    "c.csv": [make_header_line()],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for file_name, lines in FILES.items():
        (export_dir / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def result(spark, exports, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    return load_exports(
        spark, exports, target, options=LoadOptions(load_time=LOAD_TIME)
    )


def collect_with_file_name(lines_df, *columns):
    rows = collect_sorted_rows(lines_df, "source_file", "line_no", *columns)
    return [(Path(path).name, *rest) for path, *rest in rows]


def test_surrogate_keys_are_assigned_in_file_and_line_order(result):
    keys = collect_sorted_rows(
        flatten(result.warehouse.book), *KEY_COLUMNS, "policy_number"
    )
    assert keys == [(1, 1, 1, 1, 1, 30), (2, 2, 2, 2, 2, 20), (3, 3, 3, 3, 3, 10)]


def test_values_are_cleaned_without_imputation(result):
    rows = {row.policy_number: row for row in flatten(result.added).collect()}
    assert (rows[30].incident_location, rows[30].collision_type) == (
        '"Old" Mill, C:\\yard',
        None,
    )
    assert (rows[20].policy_annual_premium, rows[20].umbrella_limit) == (
        Decimal("10.01"),
        -1,
    )
    assert (rows[20].fraud_reported, rows[20].claim_status) == (True, "Denied")
    assert (rows[10].authorities_contacted, rows[10].property_damage) == (None, None)
    assert (rows[10].insured_zip, rows[10].incident_date) == (
        "000010",
        date(2015, 1, 20),
    )


def test_tables_match_schema_and_share_load_time(spark, result):
    for table_spec in TABLES:
        written_df = spark.read.parquet(*result.warehouse.paths(table_spec.name))
        assert dict(written_df.dtypes) == table_spec.types
        assert collect_sorted_values(written_df, "created_at") == [LOAD_TIME] * 3


def test_rejected_lines_are_quarantined_with_reason(result):
    quarantine_df = result.warehouse.read(FileLoad.quarantine_table)
    assert collect_with_file_name(
        quarantine_df, "reject_reason", "policy_number", "line_text"
    ) == [
        ("a.csv", 2, "age fails its check", 30, FILES["a.csv"][1]),
        ("a.csv", 6, MALFORMED, None, FILES["a.csv"][5]),
        ("a.csv", 7, "incident_date is missing", 50, FILES["a.csv"][6]),
        ("b.csv", 2, DUPLICATE_POLICY, 20, None),
    ]
    assert (result.kept_rows, sum(result.rejected.values())) == (3, 4)


def test_quality_metrics_are_computed_on_raw_rows(result):
    assert result.quality == {
        "collision_type_placeholders_nulled": 1,
        "property_damage_placeholders_nulled": 0,
        "police_report_available_placeholders_nulled": 0,
        "negative_umbrella_limit_rows": 1,
        "claim_sum_mismatches": 0,
        "age_out_of_range_rows": 1,
        "duplicate_policy_numbers": 2,
    }


def test_staging_maps_fields_by_position_and_skips_warehouse_rules(
    spark, exports, target
):
    staging_df = stage_exports(spark, exports, target)
    assert dict(staging_df.dtypes) == STAGING.types
    assert collect_sorted_rows(
        staging_df, "policy_number", "age", "collision_type"
    ) == [
        (20, 40, "Sideswipe"),
        (30, 15, "Sideswipe"),
        (30, 40, "?"),
    ]
    assert collect_with_file_name(
        Warehouse(spark, target).read(REJECTED_LINES.name), "reject_reason"
    ) == [
        ("a.csv", 6, MALFORMED),
        ("a.csv", 7, "incident_date is unreadable"),
        ("b.csv", 2, "line does not have 40 cells"),
        ("b.csv", 3, "line does not have 40 cells"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 2001)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"line 1\nline 2\n"))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_with_file_name(
            read_csv_lines(spark, str(tmp_path)), "line_text"
        )
    assert actual == [
        *(("large.csv", line_no, line) for line_no, line in enumerate(lines, 1)),
        ("zipped.csv.gz", 1, "line 1"),
        ("zipped.csv.gz", 2, "line 2"),
    ]
