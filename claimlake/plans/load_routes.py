"""Load the same exports through both load routes and compare the results.

The file load parses fields by header and validates the fraud flag strictly. The staged load parses
them by position, preserves strings such as ``None`` and rejects policies with ambiguous keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.literals import first_matching_label, text
from claimlake.operators.modelling import flatten
from claimlake.plans.file_load import load_exports, stage_exports
from claimlake.plans.loading import Mode
from claimlake.plans.staged_load import StagedLoad
from claimlake.schema import FEED_LINES, FLAT_COLUMNS
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder
from claimlake.sources.tables import get_table_path

FILE_ROUTE = "file_route"
STAGED_ROUTE = "staged_route"


def reconcile_load_routes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load a data folder's archived exports through both routes and compare the results."""
    csv_path = get_table_path(folder, FEED_LINES)
    return load_by_both_routes(spark, csv_path, target or create_scratch_folder(spark))


def load_by_both_routes(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Load and compare two fresh warehouses under ``target``, each with its own quarantine."""
    file_result = load_exports(spark, csv_path, f"{target}/{FILE_ROUTE}", Mode.RESET)
    staging_df = stage_exports(spark, csv_path, f"{target}/{STAGED_ROUTE}")
    staged_result = StagedLoad(staging_df, f"{target}/{STAGED_ROUTE}", Mode.RESET).run()
    return compare_policies(file_result.warehouse.book, staged_result.warehouse.book)


def compare_policies(file_book: Book, staged_book: Book) -> DataFrame:
    """Return the ``outcome`` and any ``differing_columns`` for each policy in either load.

    The outcome is ``file_only``, ``staged_only``, ``same`` or ``different``. Equality is null-safe.
    """
    file_df, staged_df = (
        flatten(book).select("policy_number", F.struct(*FLAT_COLUMNS).alias(route))
        for book, route in ((file_book, "file"), (staged_book, "staged"))
    )
    column_diffs_sql = ", ".join(
        f"IF(file.{name} <=> staged.{name}, NULL, {text(name)})"
        for name in sorted(FLAT_COLUMNS)
    )
    outcome_conditions = {
        "file_only": "staged IS NULL",
        "staged_only": "file IS NULL",
        "same": "file <=> staged",
        "different": "true",
    }
    return (
        file_df.join(staged_df, "policy_number", "full")
        .selectExpr("*", f"{first_matching_label(outcome_conditions)} AS outcome")
        .selectExpr(
            "policy_number",
            "outcome",
            f"IF(outcome = 'different', concat_ws(',', {column_diffs_sql}), NULL) AS differing_columns",
        )
    )
