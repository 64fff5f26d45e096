"""Partition the two fact tables by incident month to enable partition pruning.

Claims are partitioned by the month of their incident. Reports that filter on ``claim_month`` or
``incident_date`` then scan only the matching partitions, plus any data appended since the rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.errors import DataQualityError
from claimlake.functions.literals import text
from claimlake.functions.measures import AMOUNT_TOTAL_TYPE, MONTH_LABEL
from claimlake.operators.counting import union_by_name
from claimlake.operators.details import join_to_claims
from claimlake.operators.reconciling import CONTROL_TOTALS, compute_checksums
from claimlake.schema import CLAIMS, INCIDENTS, TABLES, Table
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder
from claimlake.sources.sections import (
    SECTION,
    UNMATCHED,
    WHOLE_TABLE,
    section_label_column,
)
from claimlake.sources.tables import open_or_clone
from claimlake.sources.warehouse import Warehouse


def reorganize_tables(warehouse: Warehouse) -> None:
    """Rewrite the five tables into partitions and publish if their checksums are unchanged."""
    original_book = warehouse.book
    for table in TABLES:
        # Using the primary key as the last sort column lets a large month span multiple files.
        sort_cols = (SECTION, *table.sorted_by, table.key)
        metadata = warehouse.facts(table.name)
        sorted_df = (
            _with_section(original_book, table)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        warehouse.replace_in_sections(table.name, sorted_df)
        warehouse.record_facts(table.name, **metadata)
    old_checksums = compute_checksums(original_book)
    new_checksums = compute_checksums(warehouse.book)
    if changed_tables := [
        table.name
        for table in TABLES
        if old_checksums.get(table.name) != new_checksums.get(table.name)
    ]:
        raise DataQualityError(f"Rewriting would change the rows of {changed_tables}")
    warehouse.publish()


def reorganize_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Repartition a copy of the stored tables and return statistics for each partition.

    The statistics are the row count, the key range and, for policies and claims, the total amount.
    """
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    reorganize_tables(warehouse)
    combined_df = union_by_name(
        warehouse.read(table.name).select(
            F.lit(table.name).alias("table_name"),
            section_label_column().alias(SECTION),
            F.col(table.key).alias("key"),
            F.expr(
                f"CAST({CONTROL_TOTALS.get(table, 'NULL')} AS {AMOUNT_TOTAL_TYPE}) AS money"
            ),
        )
        for table in TABLES
    )
    return combined_df.groupBy("table_name", SECTION).agg(
        F.count("*").alias("row_count"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        F.sum("money").cast(AMOUNT_TOTAL_TYPE).alias("money_total"),
    )


def _with_section(book: Book, table: Table) -> DataFrame:
    month_expr = f"{MONTH_LABEL} AS {SECTION}"
    if table is INCIDENTS:
        return book.incidents.selectExpr("*", month_expr)
    if table is CLAIMS:
        incident_months = book.incidents.selectExpr("incident_id", month_expr)
        return join_to_claims(
            book, book.claims, incident_months, "incident_id", "left"
        ).selectExpr(
            *book.claims.columns, f"coalesce({SECTION}, {text(UNMATCHED)}) AS {SECTION}"
        )
    return book[table].withColumn(SECTION, F.lit(WHOLE_TABLE))
