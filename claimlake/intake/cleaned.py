"""Previews of input parsing and cleaning, both end to end and for individual steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.literals import text_list
from claimlake.operators import cleaning
from claimlake.schema import FEED, FEED_LINES, FLAT_COLUMNS, STAGING
from claimlake.sources import exports
from claimlake.sources.tables import read_table


def feed_file_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, header drift and malformed lines of each delivered CSV file.

    This reveals changes in the source system before any of its files are loaded.
    """
    return exports.profile_files(read_table(spark, folder, FEED_LINES))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each header cell of each CSV file to its target column, or null if it is ignored."""
    is_mapped = f"name IN ({text_list(FLAT_COLUMNS)}) AND array_position(names, name) = place + 1"
    return (
        exports.parse_headers(read_table(spark, folder, FEED_LINES))
        .selectExpr("*", "posexplode(names) AS (place, name)")
        .selectExpr(
            "source_file",
            "place + 1 AS cell_no",
            "header[place] AS header_cell",
            f"IF({is_mapped}, name, NULL) AS column_name",
        )
    )


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed as the file load does: parse dates and flags, and derive the claim status.

    ``fails_run`` marks rows with an unparseable date or fraud flag, which abort a strict load.
    """
    cleaned_df = cleaning.clean_feed(
        cleaning.flag_unparseable(read_table(spark, folder, FEED))
    )
    return cleaned_df.select(
        "feed_position", *FLAT_COLUMNS, "claim_status", "fails_run"
    )


def clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Clean staged rows as the staged load does, treating any fraud flag other than Y as false."""
    return cleaning.clean_staging(read_table(spark, folder, STAGING))


def drop_export_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed without the spurious column added by the export."""
    return cleaning.drop_export_column(read_table(spark, folder, FEED))


def null_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and cleaned values of the three feed columns that use ``?`` for unknown."""
    columns = cleaning.FEED_PLACEHOLDER_COLUMNS
    return _preview_cleaning_step(spark, folder, cleaning.null_placeholders, columns)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and parsed values of the feed's two date columns."""
    return _preview_cleaning_step(
        spark, folder, cleaning.parse_dates, cleaning.DATE_COLUMNS
    )


def parse_yes_no(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and parsed values of the feed's two yes/no flags."""
    return _preview_cleaning_step(
        spark, folder, cleaning.parse_yes_no, cleaning.YES_NO_COLUMNS
    )


def parse_fraud_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's fraud flag before and after the file load's strict parsing."""
    return _preview_cleaning_step(
        spark, folder, cleaning.parse_fraud_strict, ["fraud_reported"]
    )


def parse_fraud_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's fraud flag before and after the staged load's lenient parsing."""
    return _preview_cleaning_step(
        spark, folder, cleaning.parse_fraud_lenient, ["fraud_reported"]
    )


def derive_claim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the claim status that a load would assign to each feed row."""
    parsed_df = cleaning.parse_fraud_strict(read_table(spark, folder, FEED))
    output_columns = ["feed_position", "fraud_reported", "claim_status"]
    return cleaning.derive_claim_status(parsed_df).select(*output_columns)


def _preview_cleaning_step(
    spark: SparkSession,
    folder: str,
    step: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    raw_exprs = [f"{column} AS delivered_{column}" for column in columns]
    return step(
        read_table(spark, folder, FEED).selectExpr(
            "feed_position", *raw_exprs, *columns
        )
    )
