"""Profile raw feed rows, counting and listing data quality issues without modifying the data."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.literals import text
from claimlake.operators.cleaning import FEED_PLACEHOLDER_COLUMNS, PLACEHOLDER
from claimlake.operators.counting import count_where

SUM_TOLERANCE = Decimal("0.01")
YOUNGEST, OLDEST = 16, 100

_NEGATIVE_UMBRELLA = "umbrella_limit < 0"


def _is_placeholder(column: str) -> str:
    return f"`{column}` = {text(PLACEHOLDER)}"


def _sum_mismatch(tolerance: Decimal = SUM_TOLERANCE) -> str:
    return f"abs(total_claim_amount - injury_claim - property_claim - vehicle_claim) > {tolerance}"


def _implausible_age(min_age: int = YOUNGEST, max_age: int = OLDEST) -> str:
    return f"age IS NULL OR age < {min_age} OR age > {max_age}"


# Quality report metrics: the row-level checks, then the duplicate count, which compares rows.
ROW_METRICS = {
    **{
        f"{name}_placeholders_nulled": _is_placeholder(name)
        for name in FEED_PLACEHOLDER_COLUMNS
    },
    "negative_umbrella_limit_rows": _NEGATIVE_UMBRELLA,
    "claim_sum_mismatches": _sum_mismatch(),
    "age_out_of_range_rows": _implausible_age(),
}
DUPLICATES_METRIC = "duplicate_policy_numbers"

_ROW_WARNINGS = {
    "negative_umbrella_limit": _NEGATIVE_UMBRELLA,
    "claim_sum_mismatch": _sum_mismatch(),
    "age_out_of_range": _implausible_age(),
}


def count_placeholders(
    feed_df: DataFrame, columns: Sequence[str] = FEED_PLACEHOLDER_COLUMNS
) -> DataFrame:
    """Count the missing-value placeholders in each column."""
    conditions = {column: _is_placeholder(column) for column in columns}
    return count_where(feed_df, conditions, "column_name", "placeholders")


def count_negative_umbrella(feed_df: DataFrame) -> DataFrame:
    """Count negative umbrella limits, which are reported but still loaded."""
    return feed_df.selectExpr(
        f"count_if({_NEGATIVE_UMBRELLA}) AS negative_umbrella_limit_rows"
    )


def count_sum_mismatches(
    feed_df: DataFrame, tolerance: Decimal = SUM_TOLERANCE
) -> DataFrame:
    """Count totals that differ from the sum of their components by more than ``tolerance``."""
    return feed_df.selectExpr(
        f"count_if({_sum_mismatch(tolerance)}) AS claim_sum_mismatches"
    )


def count_implausible_ages(
    feed_df: DataFrame, min_age: int = YOUNGEST, max_age: int = OLDEST
) -> DataFrame:
    """Count ages that are null or outside the inclusive range."""
    condition = _implausible_age(min_age, max_age)
    return feed_df.selectExpr(f"count_if({condition}) AS age_out_of_range_rows")


def count_duplicate_policies(feed_df: DataFrame) -> DataFrame:
    """Count duplicate policy numbers, excluding first occurrences. Nulls compare as equal."""
    counts_df = feed_df.groupBy("policy_number").count()
    return counts_df.selectExpr(f"coalesce(sum(count - 1), 0) AS {DUPLICATES_METRIC}")


def quality_report(feed_df: DataFrame) -> DataFrame:
    """Compute all seven metrics in one pass over the feed, as (``metric``, ``value``) rows."""
    per_policy_df = feed_df.groupBy("policy_number").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in ROW_METRICS.items()
        ),
        F.expr(f"count(*) - 1 AS {DUPLICATES_METRIC}"),
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in (*ROW_METRICS, DUPLICATES_METRIC)
    ]
    return per_policy_df.selectExpr(*sum_exprs).unpivot([], None, "metric", "value")


def find_row_warnings(feed_df: DataFrame) -> DataFrame:
    """Return one row for each warning that a feed row triggers.

    Duplicates are found by joining on feed position, because policy number may be skewed.
    """
    context_cols = ("source_file", "policy_number")
    warning_exprs = ", ".join(
        f"IF({rule}, {text(name)}, NULL)" for name, rule in _ROW_WARNINGS.items()
    )
    warnings_df = feed_df.selectExpr(
        "feed_position", f"explode(array({warning_exprs})) AS warning", *context_cols
    )
    first_seen_df = feed_df.groupBy("policy_number").agg(
        F.min("feed_position").alias("feed_position")
    )
    duplicates_df = feed_df.join(
        first_seen_df.select("feed_position"), "feed_position", "left_anti"
    ).selectExpr("feed_position", "'duplicate_policy_number' AS warning", *context_cols)
    return warnings_df.filter("warning IS NOT NULL").unionByName(duplicates_df)
