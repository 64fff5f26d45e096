"""Steps shared by all loads: prepare, validate, write the five tables, audit and publish."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum
from functools import cached_property
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.errors import DataQualityError
from claimlake.operators.counting import create_literal_df
from claimlake.operators.modelling import build_table, with_surrogate_keys
from claimlake.operators.reconciling import (
    compute_table_stats,
    compare_sizes,
    require_reconciled,
)
from claimlake.plans.summary import (
    SUMMARY,
    drop_summary,
    ensure_summary,
    mark_summary_stale,
)
from claimlake.schema import TABLES, Table
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder, scratch_scope
from claimlake.sources.tables import open_or_clone
from claimlake.sources.warehouse import ParquetDataset, Warehouse

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """How a load handles existing rows. Changes become visible only when the load is published."""

    APPEND = "append"
    TRUNCATE = "truncate"
    RESET = "reset"

    @classmethod
    def from_flags(cls, reset: bool = False, truncate: bool = False) -> Mode:
        """Return the mode, defaulting to append. Reset implies truncate, so it takes precedence."""
        if reset:
            return cls.RESET
        return cls.TRUNCATE if truncate else cls.APPEND


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        load_id: an ID used to resume an interrupted load. Rerunning a completed load is a no-op.
        load_time: the ``created_at`` of the new rows, by default the current time in UTC.
        strict: fail if any row is rejected, instead of quarantining it.
        date_pattern: the Spark datetime pattern for date strings, if not ``yyyy-MM-dd``.
    """

    load_id: str | None = None
    load_time: datetime | None = None
    strict: bool = False
    date_pattern: str | None = None


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """The result of a published load.

    Attributes:
        added: the rows written to the five tables.
        rejected: the number of quarantined rows per reject reason.
        quality: the data-quality counts of the input, for loads that profile it.
    """

    warehouse: Warehouse
    added: Book
    kept_rows: int
    rejected: dict[str, int]
    quality: dict[str, int]


class TableStats(TypedDict):
    """A table's row count and maximum key (0 if the table is empty)."""

    row_count: int
    last_key: int


class LoadPlan(TypedDict):
    """Load state, fixed before the first table is written to keep all five tables consistent."""

    kept: ParquetDataset
    kept_rows: int
    rejected: dict[str, int]
    quality: dict[str, int]
    before: dict[str, TableStats]
    load_time: str


def prepare_tables(warehouse: Warehouse, mode: Mode) -> None:
    """Create missing tables, and truncate or recreate existing ones if ``mode`` requires it.

    Truncating keeps the stored table definitions and the monthly summary; a reset drops both.
    """
    for table in TABLES:
        if mode is Mode.RESET or not warehouse.has(table.name):
            warehouse.create(table)
        elif mode is Mode.TRUNCATE:
            warehouse.truncate(table.name)
    if mode is Mode.TRUNCATE:
        mark_summary_stale(warehouse)
    elif mode is Mode.RESET:
        drop_summary(warehouse)


def get_table_stats(warehouse: Warehouse) -> dict[str, TableStats]:
    """Return stats for each table, skipping the scan for tables last written by a load."""
    stats, tables_to_scan = {}, []
    for table in TABLES:
        if not warehouse.paths(table.name):
            stats[table.name] = TableStats(row_count=0, last_key=0)
        elif recorded_stats := warehouse.facts(table.name):
            stats[table.name] = TableStats(**recorded_stats)
        else:
            tables_to_scan.append(table)
    if tables_to_scan:
        for row in compute_table_stats(warehouse.book, tables_to_scan).collect():
            stats[row.table_name] = TableStats(
                row_count=row.row_count, last_key=row.max_key or 0
            )
    return stats


class Load(ABC):
    """Base class for loading flat rows. Each accepted row adds one row per table, with new keys.

    Changes are not visible until ``run`` has audited and published all five tables, so readers
    still see the previous state if a load fails or is interrupted.
    """

    quarantine_table: str

    def __init__(
        self,
        rows: DataFrame,
        target: str,
        mode: Mode | str = Mode.APPEND,
        options: LoadOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.rows = rows
        self.options = options
        self.warehouse = Warehouse(rows.sparkSession, target, job=options.load_id)
        self.quality: dict[str, int] = {}
        if not self.warehouse.steps:
            prepare_tables(self.warehouse, Mode(mode))

    def run(self) -> LoadResult:
        """Run the remaining steps: ingest, write the tables (parents first), audit and publish."""
        plan = self.take_in()
        datasets = {table: self.write(table) for table in TABLES}
        added = Book(lambda table: self.warehouse.read_files(datasets[table]))
        if not self.warehouse.finished:
            self.audit(added)
            self.warehouse.publish()
        published = Warehouse(self.warehouse.spark, self.warehouse.root)
        return LoadResult(
            published, added, plan["kept_rows"], plan["rejected"], plan["quality"]
        )

    def take_in(self) -> LoadPlan:
        """Number and checkpoint the accepted rows and quarantine the rest, unless already done."""
        return self.warehouse.once("intake", self._take_in)

    def write(self, table: Table) -> ParquetDataset:
        """Write a table's new rows, unless this load has already written them."""
        self.take_in()
        return self.warehouse.once(table.name, lambda: self._write(table))

    @abstractmethod
    def screen(self, existing: Book) -> DataFrame:
        """Return the input rows, each with either a ``reject_reason`` or a ``row_no``."""

    @abstractmethod
    def clean(self, accepted_df: DataFrame) -> DataFrame:
        """Normalize the values of the accepted rows for the warehouse."""

    def build(self, keyed_df: DataFrame, table: Table) -> DataFrame:
        """Build a table's new rows, timestamped with the load time."""
        return build_table(
            keyed_df, table, datetime.fromisoformat(self.take_in()["load_time"])
        )

    def audit(self, added: Book) -> None:
        """Check that each table grew by the accepted row count and new claims have incidents."""
        expected_counts = {
            table.name: self._extent_after(table)["row_count"] for table in TABLES
        }
        require_reconciled(self.warehouse.book, expected_counts, added)

    def _take_in(self) -> LoadPlan:
        with scratch_scope():
            screened_df = self.screen(self.warehouse.book)
            accepted, rejected = self.warehouse.write_apart(
                self.quarantine_table, screened_df, F.isnull("reject_reason")
            )
        combined = ParquetDataset(
            columns=accepted["columns"],
            folders=accepted["folders"] + rejected["folders"],
        )
        reason_counts = dict(
            self.warehouse.read_files(combined)
            .groupBy("reject_reason")
            .count()
            .collect()
        )
        accepted_count = reason_counts.pop(None, 0)
        log.info(
            "Keeping %d rows and rejecting %d: %s",
            accepted_count,
            sum(reason_counts.values()),
            reason_counts,
        )
        if reason_counts and self.options.strict:
            raise DataQualityError(f"A strict load cannot reject rows: {reason_counts}")
        self.warehouse.attach(self.quarantine_table, rejected)
        return LoadPlan(
            kept=accepted,
            kept_rows=accepted_count,
            rejected=reason_counts,
            quality=self.quality,
            before=get_table_stats(self.warehouse),
            load_time=(self.options.load_time or datetime.now(UTC)).isoformat(),
        )

    def _write(self, table: Table) -> ParquetDataset:
        df = self.build(self._keyed, table)
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.sorted_by)
        dataset = self.warehouse.append(table.name, df)
        self.warehouse.record_facts(table.name, **self._extent_after(table))
        return dataset

    @cached_property
    def _keyed(self) -> DataFrame:
        plan = self.take_in()
        max_keys = {
            table.key: plan["before"][table.name]["last_key"] for table in TABLES
        }
        return with_surrogate_keys(
            self.clean(self.warehouse.read_files(plan["kept"])), max_keys
        )

    def _extent_after(self, table: Table) -> TableStats:
        plan = self.take_in()
        before = plan["before"][table.name]
        added_count = plan["kept_rows"]
        return TableStats(
            row_count=before["row_count"] + added_count,
            last_key=before["last_key"] + added_count,
        )


def truncate_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Truncate a copy of the five tables, restarting keys at 1 and keeping the monthly summary.

    Returns the before and after row counts of each table and the summary.
    """
    return _clear_tables(spark, folder, target, Mode.TRUNCATE)


def reset_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Drop and recreate a copy of the five tables, and drop their monthly summary.

    Returns the before and after row counts of each table, and the summary's previous row count.
    """
    return _clear_tables(spark, folder, target, Mode.RESET)


def _clear_tables(
    spark: SparkSession, folder: str, target: str | None, mode: Mode
) -> DataFrame:
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    book_before = warehouse.book
    months_before = ensure_summary(warehouse).count()
    prepare_tables(warehouse, mode)
    warehouse.publish()
    row_counts_df = compare_sizes(book_before, warehouse.book).drop(
        "min_key", "max_key"
    )
    months_after = (
        warehouse.read(SUMMARY.name).count() if warehouse.has(SUMMARY.name) else None
    )
    summary_row = (SUMMARY.name, months_before, months_after)
    return row_counts_df.unionByName(
        create_literal_df(spark, [summary_row], dict(row_counts_df.dtypes))
    )
