"""Cleaning steps for flat records. Each is a projection that matches whole values exactly.

Nothing is trimmed or imputed: unparseable values become null, meaning unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.literals import text
from claimlake.functions.measures import IMPLIED_STATUS
from claimlake.functions.parsing import parse_value
from claimlake.schema import EXPORT_COLUMN, HEADER_ALIASES

# The exports' placeholder for unknown values, and the columns where each load treats it as null.
PLACEHOLDER = "?"
FEED_PLACEHOLDER_COLUMNS = (
    "collision_type",
    "property_damage",
    "police_report_available",
)
STAGING_PLACEHOLDER_COLUMNS = ("collision_type", "authorities_contacted")

DATE_COLUMNS = ("policy_bind_date", "incident_date")
YES_NO_COLUMNS = ("property_damage", "police_report_available")


def drop_export_column(rows: DataFrame) -> DataFrame:
    """Drop the exports' empty trailing column, if present."""
    return rows.drop(EXPORT_COLUMN)


def normalize_names(rows: DataFrame) -> DataFrame:
    """Rename source header aliases to their canonical column names."""
    return rows.withColumnsRenamed(HEADER_ALIASES)


def null_placeholders(
    rows: DataFrame,
    columns: Sequence[str] = FEED_PLACEHOLDER_COLUMNS,
    token: str = PLACEHOLDER,
) -> DataFrame:
    """Replace values that exactly match the placeholder with null."""
    return _transform_columns(
        rows, columns, lambda column: f"IF({column} = {text(token)}, NULL, {column})"
    )


def parse_dates(
    rows: DataFrame, columns: Sequence[str] = DATE_COLUMNS, pattern: str | None = None
) -> DataFrame:
    """Parse valid dates in strict yyyy-MM-dd format, or in the given Spark datetime ``pattern``."""
    if pattern:
        return _transform_columns(
            rows, columns, lambda column: f"try_to_date({column}, {text(pattern)})"
        )
    return _transform_columns(rows, columns, lambda column: parse_value(column, "date"))


def parse_yes_no(rows: DataFrame, columns: Sequence[str] = YES_NO_COLUMNS) -> DataFrame:
    """Parse YES/NO as booleans. A cast is avoided because it would also accept ``yes`` and ``1``."""
    return _transform_columns(
        rows, columns, lambda column: _parse_flag_sql(column, "YES", "NO")
    )


def parse_fraud_strict(rows: DataFrame) -> DataFrame:
    """Parse the Y/N fraud flag. Any other value becomes null, so the row cannot be loaded."""
    return _transform_columns(
        rows, ["fraud_reported"], lambda column: _parse_flag_sql(column, "Y", "N")
    )


def parse_fraud_lenient(rows: DataFrame) -> DataFrame:
    """Parse the fraud flag as true for Y and false for any other value, including null."""
    return _transform_columns(
        rows, ["fraud_reported"], lambda column: f"{column} <=> 'Y'"
    )


def derive_claim_status(rows: DataFrame) -> DataFrame:
    """Derive ``claim_status`` from the parsed fraud flag."""
    return rows.withColumn("claim_status", F.expr(IMPLIED_STATUS))


def flag_unparseable(feed: DataFrame) -> DataFrame:
    """Add ``fails_run`` to raw rows: true if a non-null date or the fraud flag is unparseable."""
    invalid_dates = [
        f"{column} IS NOT NULL AND {parse_value(column, 'date')} IS NULL"
        for column in DATE_COLUMNS
    ]
    invalid_flag = f"{_parse_flag_sql('fraud_reported', 'Y', 'N')} IS NULL"
    return feed.withColumn(
        "fails_run", F.expr(" OR ".join([*invalid_dates, invalid_flag]))
    )


def clean_feed(feed: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Apply the file load's strict cleaning rules to rows whose dates are still strings."""
    return (
        feed.transform(drop_export_column)
        .transform(normalize_names)
        .transform(null_placeholders, FEED_PLACEHOLDER_COLUMNS)
        .transform(parse_dates, pattern=date_pattern)
        .transform(parse_yes_no)
        .transform(parse_fraud_strict)
        .transform(derive_claim_status)
    )


def clean_staging(staging: DataFrame) -> DataFrame:
    """Apply the staged load's lenient cleaning rules to rows whose dates are already typed."""
    return (
        staging.transform(drop_export_column)
        .transform(normalize_names)
        .transform(null_placeholders, STAGING_PLACEHOLDER_COLUMNS)
        .transform(parse_yes_no)
        .transform(parse_fraud_lenient)
        .transform(derive_claim_status)
    )


def _parse_flag_sql(column: str, true_value: str, false_value: str) -> str:
    return f"CASE {column} WHEN {text(true_value)} THEN true WHEN {text(false_value)} THEN false END"


def _transform_columns(
    rows: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    return rows.withColumns(
        {column: F.expr(build_expr(f"`{column}`")) for column in columns}
    )
