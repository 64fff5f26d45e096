"""Load data from the staging table, which has no row order or primary key.

Staged policies match customers on age and zip, and claims match incidents on policy number.
Rows with multiple matches in either lookup are rejected. For all other rows, the only match is
the customer or incident derived from the same row, so no join is needed.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import DataQualityError
from claimlake.operators.cleaning import clean_staging
from claimlake.operators.constraints import count_violations
from claimlake.operators.modelling import flatten
from claimlake.operators.reconciling import compare_sizes
from claimlake.operators.screening import (
    validate_staging,
    find_key_conflicts,
    screen_staging,
)
from claimlake.plans.loading import DEFAULT_OPTIONS, Load, LoadOptions
from claimlake.schema import CUSTOMERS, STAGING, Table
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder, scratch_scope
from claimlake.sources.tables import open_book, open_or_clone, read_table

log = logging.getLogger(__name__)


class StagedLoad(Load):
    """Load valid, unambiguous staged rows in policy number order and quarantine the rest."""

    quarantine_table = "rejected_staged_rows"

    def screen(self, existing_book: Book) -> DataFrame:
        return screen_staging(self.rows, existing_book)

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return clean_staging(valid_df)

    def build(self, keyed_df: DataFrame, table: Table) -> DataFrame:
        """Build a table. Customers get the policy bind date, not the load time, as ``created_at``."""
        if table is CUSTOMERS:
            keyed_df = keyed_df.selectExpr("*", "policy_bind_date AS created_at")
        return super().build(keyed_df, table)

    def audit(self, added_book: Book) -> None:
        """Run the base audit, then check the written rows against all warehouse constraints."""
        super().audit(added_book)
        if violations := dict(count_violations(added_book).collect()):
            raise DataQualityError(
                f"The written tables break warehouse rules: {violations}"
            )


@dataclass(frozen=True)
class ViolationCounts:
    """Counts of invalid staged rows, per violation type and overall. Types can overlap."""

    rule_rows: int = 0
    policy_clash_rows: int = 0
    customer_clash_rows: int = 0
    offending_rows: int = 0

    @property
    def committed(self) -> bool:
        return self.offending_rows == 0


def append_all_or_nothing(
    staging_df: DataFrame, target: str, options: LoadOptions = DEFAULT_OPTIONS
) -> ViolationCounts:
    """Append all staged rows, or leave the warehouse unchanged if any row fails validation."""
    load = StagedLoad(staging_df, target, options=replace(options, strict=True))
    # A load with checkpointed steps already passed validation when it first started.
    is_resumed = bool(load.warehouse.steps)
    violations = (
        ViolationCounts()
        if is_resumed
        else _count_staging_violations(staging_df, load.warehouse.book)
    )
    if violations.committed:
        load.run()
    else:
        log.warning("Nothing was appended: %s", violations)
    return violations


def load_from_staging(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load a data folder's staging table and return a denormalized view of the written rows.

    All constraints are checked on the written rows before the five tables are published atomically.
    """
    result = StagedLoad(
        read_table(spark, folder, STAGING), target or create_scratch_folder(spark)
    ).run()
    return flatten(result.added)


def staged_append_all_or_nothing(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Try to append the whole staging table to a copy of the stored tables in one transaction.

    Returns each table's row count before and after, the violation counts and a ``committed`` flag.
    """
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    violations = append_all_or_nothing(
        read_table(spark, folder, STAGING), warehouse.root
    )
    return compare_sizes(warehouse.book, open_book(spark, warehouse.root)).selectExpr(
        "table_name",
        "rows_before",
        "rows_after",
        *(f"{row_count}L AS {name}" for name, row_count in asdict(violations).items()),
        f"{violations.committed} AS committed",
    )


def _count_staging_violations(
    staging_df: DataFrame, existing_book: Book
) -> ViolationCounts:
    with scratch_scope():
        counts_df = find_key_conflicts(
            validate_staging(staging_df), existing_book
        ).selectExpr(
            "count(broken) AS rule_rows",
            "count_if(policy_clash) AS policy_clash_rows",
            "count_if(customer_clash) AS customer_clash_rows",
            "count_if(broken IS NOT NULL OR policy_clash OR customer_clash) AS offending_rows",
        )
        return ViolationCounts(**counts_df.first().asDict())
