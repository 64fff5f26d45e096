"""Write-audit-publish for multiple Parquet tables, with atomic commits.

Plain Parquet has no transactions, so a job only writes new folders, audits them, and then commits
a small release manifest that lists the folders of every table. Readers use the latest release and
see either all of a job's changes or none. Published data is never modified or deleted.

    tables/<table>/<random name>/   Parquet files
    releases/<number>.json          manifest of each table's folders
    jobs/<job>/<number>.json        progress checkpoints of a named job
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from datetime import date
from itertools import count
from typing import Any, NotRequired, TypedDict, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from claimlake.errors import ConcurrentPublishError, MissingTableError
from claimlake.schema import INCIDENTS, Layout, Table, as_ddl
from claimlake.session import codegen_method_limit
from claimlake.sources.book import Book, create_empty_df
from claimlake.sources.filesystem import HadoopPath, TempFolder
from claimlake.sources.sections import SECTION, prune_folders_by_month

T = TypeVar("T")


class ParquetDataset(TypedDict):
    """Parquet folders, the schema to read them with, and optional metadata about their rows."""

    columns: dict[str, str]
    folders: list[str]
    facts: NotRequired[dict[str, Any]]


class _CommitLog:
    """An append-only log stored as a folder of JSON entries, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        upper = next(2**power for power in count() if self._is_unused(2**power))
        self.length = (
            bisect_left(range(upper), True, upper // 2 + 1, key=self._is_unused) - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._entry(version).read_text())

    def add(self, content: dict[str, Any]) -> None:
        """Append an entry, failing if another process has committed since the log was opened."""
        if not self._entry(self.length + 1).create_text(json.dumps(content, indent=1)):
            raise ConcurrentPublishError(f"Another job wrote to {self._folder} first")
        self.length += 1

    def _is_unused(self, version: int) -> bool:
        return not self._entry(version).exists()

    def _entry(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{version:08d}.json")


class Warehouse:
    """The latest release under ``root``, plus the changes staged through this instance.

    Passing a ``job`` name makes the job resumable: steps wrapped in ``once`` are checkpointed, an
    instance opened with the same name resumes after the last one, and the job publishes only once.

    Attributes:
        steps: the result of each step completed in this run or an earlier one.
        finished: whether the named job has published.
    """

    def __init__(self, spark: SparkSession, root: str, job: str | None = None) -> None:
        if job is not None and not re.fullmatch(r"\w[\w.-]*", job):
            raise ValueError(
                f"A job name takes letters, digits, '_', '.' and '-', got {job!r}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.job = job
        self.steps: dict[str, Any] = {}
        self.finished = False
        self._releases = _CommitLog(spark, f"{self.root}/releases")
        self._progress = _CommitLog(spark, f"{self.root}/jobs/{job}") if job else None
        self._tables: dict[str, ParquetDataset] = {}
        self._unattached: dict[str, tuple[TempFolder, str]] = {}
        if self.release:
            self._tables = self._releases.read(self.release)["tables"]
        if self._progress and self._progress.length:
            self._resume(self._progress.read(self._progress.length))

    @property
    def release(self) -> int:
        """The release number this instance is based on, or 0 if there is none."""
        return self._releases.length

    @property
    def book(self) -> Book:
        """A snapshot of the five tables, unaffected by later changes."""
        tables = dict(self._tables)

        def read_months(table: Table, start: date, end: date) -> DataFrame:
            dataset, incidents = (
                self._files_in(tables, t.name) for t in (table, INCIDENTS)
            )
            folders = prune_folders_by_month(
                dataset["folders"], start, end, incidents["folders"]
            )
            return self.read_files(
                ParquetDataset(columns=dataset["columns"], folders=folders)
            )

        return Book(
            lambda table: self.read_files(self._files_in(tables, table.name)),
            read_months=read_months,
        )

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        return self.read_files(self.files(name))

    def files(self, name: str) -> ParquetDataset:
        return self._files_in(self._tables, name)

    def read_files(self, dataset: ParquetDataset) -> DataFrame:
        ddl = as_ddl(dataset["columns"])
        if not dataset["folders"]:
            return create_empty_df(self.spark, ddl)
        return self.spark.read.schema(ddl).parquet(*self._resolve(dataset))

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folder paths, for tools that read them directly."""
        return self._resolve(self._tables[name])

    def facts(self, name: str) -> dict[str, Any]:
        """Return the metadata saved by ``record_facts``, or ``{}`` if the table changed since."""
        return self._tables[name].get("facts", {}) if self.has(name) else {}

    def record_facts(self, name: str, **facts: Any) -> None:
        """Store metadata about a table's current rows so later jobs can avoid a scan."""
        self._tables[name] = {**self._tables[name], "facts": facts}

    def create(self, schema: Layout) -> None:
        """Create an empty table with ``schema``, replacing any existing one."""
        self._tables[schema.name] = ParquetDataset(columns=schema.types, folders=[])

    def truncate(self, name: str) -> None:
        """Remove all rows from the table, keeping its schema."""
        self._tables[name] = ParquetDataset(
            columns=self._tables[name]["columns"], folders=[]
        )

    def drop(self, name: str) -> None:
        self._tables.pop(name, None)

    def attach(self, name: str, dataset: ParquetDataset) -> None:
        """Add existing Parquet folders to a table, creating the table if needed.

        The dataset must contain all of the table's columns. Extra columns are ignored on read.
        """
        existing = self._tables.get(
            name, ParquetDataset(columns=dataset["columns"], folders=[])
        )
        if missing := existing["columns"].items() - dataset["columns"].items():
            raise ValueError(
                f"Rows for {name} lack the columns {as_ddl(dict(sorted(missing)))}"
            )
        folders = existing["folders"] + dataset["folders"]
        self._tables[name] = ParquetDataset(
            columns=existing["columns"], folders=folders
        )
        for folder in dataset["folders"]:
            self._unattached.pop(folder, None)

    def append(self, name: str, df: DataFrame) -> ParquetDataset:
        """Append rows to a table, creating it if needed, and return the written dataset."""
        dataset = self._write(name, df)
        self.attach(name, dataset)
        return dataset

    def replace(self, name: str, df: DataFrame) -> ParquetDataset:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._tables[name] = self._write(name, df)
        return self._tables[name]

    def replace_in_sections(self, name: str, df: DataFrame) -> None:
        """Like ``replace``, but partition the output by the extra ``section`` column."""
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        with codegen_method_limit(df.sparkSession):
            df.write.partitionBy(SECTION).parquet(f"{self.root}/{folder}")
        partitions = HadoopPath(
            self.spark, f"{self.root}/{folder}/{SECTION}=*"
        ).matching_names()
        folders = [f"{folder}/{partition}" for partition in partitions]
        self._tables[name] = ParquetDataset(
            columns=dict(df.drop(SECTION).dtypes), folders=folders
        )

    def write_apart(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[ParquetDataset, ParquetDataset]:
        """Write rows matching ``condition`` and the rest as two unattached datasets, in one pass.

        On publish, a dataset that this instance has not attached to a table is deleted.
        """
        folder = TempFolder(self.spark, f"{self.root}/tables/{name}", "split")
        flagged_df = df.withColumn("chosen", condition.eqNullSafe(True))
        with codegen_method_limit(df.sparkSession):
            flagged_df.write.mode("append").partitionBy("chosen").parquet(folder.path)

        def stage_partition(partition: str) -> ParquetDataset:
            if not HadoopPath(self.spark, f"{folder.path}/{partition}").exists():
                return ParquetDataset(columns=dict(df.dtypes), folders=[])
            relative_path = f"tables/{name}/{folder.name}/{partition}"
            self._unattached[relative_path] = (folder, partition)
            return ParquetDataset(columns=dict(df.dtypes), folders=[relative_path])

        return stage_partition("chosen=true"), stage_partition("chosen=false")

    def once(self, step: str, func: Callable[[], T]) -> T:
        """Run a step at most once per job. Return its result, which must be JSON-serializable."""
        if step not in self.steps:
            self.steps[step] = func()
            self._save_progress()
        return self.steps[step]

    def publish(self) -> None:
        """Atomically commit all staged changes, making them visible to readers.

        Raises:
            ConcurrentPublishError: another job has published since this instance was opened.
        """
        if self.finished:
            return
        if not self.steps:
            # Record the base release, so crash recovery knows which release to check for this job.
            self._save_progress()
        self._releases.add({"job": self.job, "tables": self._tables})
        self.finished = self.job is not None
        for folder, partition in self._unattached.values():
            folder.remove_child(partition)
        self._unattached.clear()

    def _files_in(self, tables: dict[str, ParquetDataset], name: str) -> ParquetDataset:
        if name not in tables:
            raise MissingTableError(
                f"No table {name} has been published in {self.root}"
            )
        return tables[name]

    def _resolve(self, dataset: ParquetDataset) -> list[str]:
        """Return full paths. Managed folders are root-relative so the warehouse can be moved."""
        return [
            f"{self.root}/{folder}" if folder.startswith("tables/") else folder
            for folder in dataset["folders"]
        ]

    def _write(self, name: str, df: DataFrame) -> ParquetDataset:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        with codegen_method_limit(df.sparkSession):
            df.write.parquet(f"{self.root}/{folder}")
        return ParquetDataset(columns=dict(df.dtypes), folders=[folder])

    def _save_progress(self) -> None:
        if self._progress:
            self._progress.add(
                {"base": self.release, "steps": self.steps, "tables": self._tables}
            )

    def _resume(self, progress: dict[str, Any]) -> None:
        """Restore saved progress, discarding it if another job has published in the meantime."""
        if progress["base"] < self.release:
            self.finished = self._releases.read(progress["base"] + 1)["job"] == self.job
            self.steps = progress["steps"] if self.finished else {}
        elif progress["steps"]:
            self.steps, self._tables = progress["steps"], progress["tables"]
