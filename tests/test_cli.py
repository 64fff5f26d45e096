"""End-to-end CLI tests, from CSV ingestion to report output."""

from datetime import date
from functools import partial

import pytest

from claimlake.cli import main
from claimlake.plans.summary import SUMMARY
from claimlake.schema import CLAIMS, FEED, TABLES
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.feed import QUALITY_REPORT
from tests.records import data_line, delivered, make_header_line, stored
from tests.support import collect_sorted_values, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    make_line = partial(
        data_line, policy_bind_date="5/17/2012", incident_date="1/20/2015"
    )
    lines = [
        make_line(1),
        make_line(2, fraud_reported="Y"),
        make_line(3, incident_date="2/30/2015"),
    ]
    path.write_text("\n".join([make_header_line(), *lines]))
    return str(path)


def test_load_summarise_and_report_end_to_end(spark, export, target, capsys):
    assert (
        main(
            ["load", target, export, "--date-pattern", "M/d/yyyy", "--load-id", "first"]
        )
        == 0
    )
    assert main(["load", target, "no longer there.csv", "--load-id", "first"]) == 0
    assert main(["summarise", target]) == 0
    assert main(["report", target, "fraud_by_policy_state"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.count("Loaded 2 rows and set 1 aside") == 2
    assert "|OH|2|1|50.00|" in stdout.replace(" ", "")
    assert collect_sorted_values(
        Warehouse(spark, target).read(SUMMARY.name), "total_claims"
    ) == [2]


def test_failed_audit_returns_exit_code_1(tmp_path, caplog):
    for schema in TABLES:
        write_table(
            tmp_path, schema, [stored(1, incident_id=2 if schema is CLAIMS else 1)]
        )
    assert main(["audit", str(tmp_path)]) == 1
    assert "incident_id has no parent" in caplog.text


def test_repair_requires_adopting_parquet_tables_first(
    tmp_path, target, capsys, caplog
):
    for schema in TABLES:
        write_table(tmp_path, schema, [stored(1, claim_status="Denied")])
    assert main(["repair", target]) == 1
    assert "No table fact_claims" in caplog.text
    assert main(["adopt", target, str(tmp_path)]) == main(["repair", target]) == 0
    assert "Repaired 1 claims" in capsys.readouterr().out


def test_stream_processes_files_in_landing_directory(spark, tmp_path, target):
    write_table(
        tmp_path / "landing" / f"{FEED.name}.parquet", FEED, [delivered(1, 1, age=7)]
    )
    assert main(["stream", target, str(tmp_path / "landing"), "quality"]) == 0
    assert collect_sorted_values(
        Warehouse(spark, target).read(QUALITY_REPORT), "age_out_of_range_rows"
    ) == [1]


@pytest.fixture
def two_claims(tmp_path, target):
    georgia_overrides = {
        "policy_state": "GA",
        "incident_state": "GA",
        "incident_date": date(2016, 3, 9),
    }
    for schema in TABLES:
        write_table(
            tmp_path,
            schema,
            [stored(1), stored(2, fraud_reported=True, **georgia_overrides)],
        )
    main(["adopt", target, str(tmp_path)])
    return target


@pytest.mark.parametrize(
    ("options", "row"),
    [
        ("state_fraud_rate --state GA", "|GA|1|1|100.00|"),
        (
            "kpi_snapshot --period 2016-03-09 2016-03-09",
            "|2016-03-09|2016-03-09|1|1000.00|",
        ),
        ("drill_through --state GA --tier 250/500", "|2|2|2|40|"),
        ("sliced_kpis --severity Light", "|0|NULL|0.00|0.00|"),
        (
            "portfolio_kpis --slice claim_month=2016-01..2016-03 --slice age=39,40",
            "|1|1000.00|100",
        ),
        (
            "kpi_rag_status --by policy_state --slice fraud_reported=false",
            "|OH|fraud_rate_pct|0",
        ),
    ],
)
def test_reports_accept_arguments_and_slicers(two_claims, capsys, options, row):
    assert main(["report", two_claims, *options.split()]) == 0
    assert row in capsys.readouterr().out.replace(" ", "")


def test_report_rejects_unsupported_options(two_claims, caplog, capsys):
    assert main(["report", two_claims, "portfolio_kpis", "--limit", "3"]) == 1
    assert "portfolio_kpis cannot take the given limit" in caplog.text
    with pytest.raises(SystemExit):
        main(["report", two_claims, "portfolio_kpis", "--slice", "colour=red"])
    assert "No warehouse table has the attribute 'colour'" in capsys.readouterr().err


def test_sliced_dashboard_uses_derived_thresholds(two_claims, capsys):
    command = ["sliced-dashboard", two_claims, "--months", "2016-01", "2016-12"]
    assert main([*command, "--derived-thresholds"]) == 1
    assert (
        main(["thresholds", two_claims])
        == main([*command, "--derived-thresholds"])
        == 0
    )
    assert "|cards|all|1|1000.00|" in capsys.readouterr().out.replace(" ", "")
