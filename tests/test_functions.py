"""Test row-level SQL expressions against exact fractions and Python's CSV writer."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.functions.arithmetic import percent, rate_diff_pp, rate_sort_key, ratio
from claimlake.functions.literals import text
from claimlake.functions.measures import bucketize
from claimlake.functions.parsing import (
    MISSING_TOKENS,
    parse_cell,
    parse_value,
    split_cells,
)
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from tests.records import csv_line
from tests.support import create_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)

counts = st.integers(1, 10**15)
part_whole_pairs = counts.flatmap(
    lambda total: st.tuples(st.integers(0, total), st.just(total))
)

TOTALS_SCHEMA = (
    "total_claims bigint, fraud_claims bigint, approved_claims bigint, "
    "total_claim_amount decimal(22,2)"
)


def evaluate_expression(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def evaluate_on_cells(spark, expression, cells):
    return evaluate_expression(
        spark, expression, "cell string", [(cell,) for cell in cells]
    )


def rounded(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths) / 100


def test_percent_rounds_half_up_without_floating_point_error(spark):
    rows = [(23, 160), (1, 3), (0, 5), (0, 0)]
    actual = evaluate_expression(
        spark, percent("part", "whole"), "part bigint, whole bigint", rows
    )
    assert actual == [Decimal("14.38"), Decimal("33.33"), 0, None]


def test_ratio_rounds_once_with_ties_away_from_zero(spark):
    rows = [(Decimal("100.00"), 20_001), (Decimal("0.01"), 2), (Decimal("-0.01"), 2)]
    actual = evaluate_expression(
        spark, ratio("total", "size", 12), "total decimal(22,2), size bigint", rows
    )
    assert actual == [0, Decimal("0.01"), Decimal("-0.01")]


@few_examples
@given(
    pairs=st.lists(
        st.tuples(part_whole_pairs, part_whole_pairs), min_size=20, max_size=40
    )
)
def test_rate_differences_are_exact_for_any_counts(spark, pairs):
    rows = [(*left, *right) for left, right in pairs]
    schema = "a bigint, b bigint, c bigint, d bigint"
    expected = [rounded(100 * (Fraction(a, b) - Fraction(c, d))) for a, b, c, d in rows]
    assert (
        evaluate_expression(spark, rate_diff_pp("a", "b", "c", "d"), schema, rows)
        == expected
    )


def test_rate_sort_key_orders_beyond_double_precision(spark):
    large_count = 10**15
    rows = [
        (1, 3),
        (2, 6),
        (large_count - 2, large_count - 1),
        (large_count - 1, large_count),
    ]
    rank_expr = f"rank() OVER (ORDER BY {rate_sort_key('part', 'whole')})"
    assert evaluate_expression(spark, rank_expr, "part bigint, whole bigint", rows) == [
        1,
        1,
        3,
        4,
    ]


@few_examples
@given(
    rows=st.lists(st.lists(st.text('ab ,"\\é🚗', max_size=6), min_size=1), min_size=10)
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    assert evaluate_on_cells(spark, split_cells("cell"), map(csv_line, rows)) == rows


def test_split_cells_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines = ['"open', 'a"b', '"a"b', 'a, "b"', '"a" ,b', '"""']
    assert evaluate_on_cells(spark, split_cells("cell"), lines) == [None] * len(lines)


def test_split_cells_handles_very_long_lines(spark):
    cells = ['"' * 100_000, *["a,b"] * 20_000]
    assert evaluate_on_cells(spark, split_cells("cell"), [csv_line(cells)]) == [cells]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {"-7": -7, "007": 7},
            ["+7", " 7", "7\n", "7.0", "1e3", "٧", "2147483648"],
        ),
        (
            "decimal(18,4)",
            {"1.5": Decimal("1.5"), "-3": -3},
            ["1.", ".5", "1.23456", "1" * 15],
        ),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2015-1-5", "2015-01-05 "],
        ),
    ],
)
def test_parse_value_requires_strict_format(spark, sql_type, readable, unreadable):
    actual = evaluate_on_cells(
        spark, parse_value("cell", sql_type), [*readable, *unreadable]
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_missing_tokens_require_exact_case_sensitive_match(spark):
    non_null_values = ["none", " NA", "NAN", "?"]
    actual = evaluate_on_cells(
        spark, parse_cell("cell", "string"), [*non_null_values, *MISSING_TOKENS]
    )
    assert actual == [*non_null_values, *[None] * len(MISSING_TOKENS)]


def test_string_literal_escapes_special_characters(spark):
    raw_text = "it's a \\ or \\' -- "
    assert evaluate_on_cells(spark, text(raw_text), [""]) == [raw_text]


def test_bucketize_uses_inclusive_lower_bounds(spark):
    bucket_expr = bucketize("n", [10, 20], ["low", "middle", "high"])
    actual = evaluate_expression(
        spark, bucket_expr, "n int", [(9,), (10,), (19,), (20,)]
    )
    assert actual == ["low", "middle", "middle", "high"]
    with pytest.raises(ValueError, match="must ascend"):
        bucketize("n", [20, 10], ["low", "middle", "high"])


def test_statuses_compare_unrounded_values_to_thresholds(spark):
    claim_count = 100_000
    rows = [
        (claim_count, 19_999, 80_000, 45_000 * claim_count - Decimal("0.01")),
        (claim_count, 20_000, 79_999, Decimal(45_000 * claim_count)),
        (claim_count, 30_000, 60_000, Decimal(70_000 * claim_count)),
        (claim_count, 30_001, 59_999, 70_000 * claim_count + Decimal("0.01")),
        (0, 0, 0, Decimal(0)),
    ]
    for kpi in ("fraud_status", "approval_status", "amount_status", "overall_status"):
        actual = evaluate_expression(
            spark, getattr(DEFAULT_THRESHOLDS, kpi), TOTALS_SCHEMA, rows
        )
        assert actual == ["Green", "Amber", "Amber", "Red", None]


def test_overall_status_is_worst_kpi_status(spark):
    rows = [
        (100, 10, 90, Decimal(100)),
        (100, 10, 70, Decimal(100)),
        (100, 25, 50, Decimal(100)),
    ]
    default = DEFAULT_THRESHOLDS
    strict = Thresholds(fraud_green_below=5, fraud_red_above=9)
    assert evaluate_expression(spark, default.overall_status, TOTALS_SCHEMA, rows) == [
        "Green",
        "Amber",
        "Red",
    ]
    assert (
        evaluate_expression(spark, strict.overall_status, TOTALS_SCHEMA, rows)
        == ["Red"] * 3
    )
