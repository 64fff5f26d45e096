"""Run the jobs from a shell or a scheduler: ``python -m claimlake <job> ...``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimlake import report_options
from claimlake.errors import DataQualityError, JobError
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.intake.checks import audit_warehouse
from claimlake.plans.compaction import compact_tables
from claimlake.plans.database_export import write_jdbc
from claimlake.plans.feed_load import DeliveryLoad, FeedLoad
from claimlake.plans.file_load import load_exports, stage_exports
from claimlake.plans.load_routes import load_by_both_routes
from claimlake.plans.loading import LoadOptions, LoadResult, Mode
from claimlake.plans.publishing import (
    REPORTS,
    publish_selection,
    refresh_dashboard_datasets,
    run_analysis_suite,
)
from claimlake.plans.reorganizing import reorganize_warehouse
from claimlake.plans.staged_load import StagedLoad
from claimlake.plans.summary import refresh_summary
from claimlake.plans.thresholds import derive_rag_thresholds, read_thresholds
from claimlake.plans.updates import merge_policies, repair_statuses
from claimlake.schema import CLAIMS, FEED, INCIDENTS, STAGING, Layout
from claimlake.session import build_session
from claimlake.sources.catalog import save_bucketed
from claimlake.sources.database import Database
from claimlake.sources.tables import (
    open_book,
    open_or_clone,
    read_table,
    get_table_path,
)
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import FILES_PER_BATCH, read_landing_stream
from claimlake.streaming.feed import start_feed_load, start_quality_report
from claimlake.streaming.kpis import start_fraud_watch, start_monthly_kpis
from claimlake.streaming.unclaimed import start_unclaimed_watch

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]

# The password is read from the environment, so that it shows in no list of processes.
PASSWORD_VARIABLE = "CLAIMLAKE_JDBC_PASSWORD"

_FEED_STREAMING_JOBS = {"load": start_feed_load, "quality": start_quality_report}
_CLAIM_STREAMING_JOBS = {"kpis": start_monthly_kpis, "fraud-watch": start_fraud_watch}
_MAX_DISPLAY_ROWS = 100


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from five existing Parquet tables, without copying them."""
    open_or_clone(spark, args.folder, args.warehouse)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into the five tables, setting bad lines aside."""
    _print_load_summary(
        load_exports(spark, args.csv, args.warehouse, *_parse_load_settings(args))
    )


def load_feed(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet table of feed rows into the five tables, setting bad rows aside."""
    kind = DeliveryLoad if args.whole_files else FeedLoad
    _print_load_summary(
        kind(_read_feed(spark, args), args.warehouse, *_parse_load_settings(args)).run()
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Fill the warehouse's staging table from CSV exports."""
    print(f"Staged {stage_exports(spark, args.csv, args.warehouse).count()} rows")


def load_staged(spark: SparkSession, args: Namespace) -> None:
    """Load the staging table into the five tables, setting bad rows aside."""
    staging = read_table(spark, args.warehouse, STAGING)
    _print_load_summary(
        StagedLoad(staging, args.warehouse, *_parse_load_settings(args)).run()
    )


def compare_routes(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports directly and by way of staging, and count how the policies differ."""
    policies = load_by_both_routes(spark, args.csv, args.warehouse)
    _show(
        policies.groupBy("outcome", "differing_columns")
        .count()
        .sort("count", ascending=False)
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the policy terms of a Parquet table of feed rows into the stored policies."""
    merged = merge_policies(Warehouse(spark, args.warehouse), _read_feed(spark, args))
    _show(merged.groupBy("merge_action").count())


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reset every claim status that disagrees with its fraud flag."""
    warehouse = Warehouse(spark, args.warehouse)
    claims = repair_statuses(warehouse)
    warehouse.publish()
    print(f"Repaired {claims.filter('changed').count()} claims")


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check the stored tables against every rule and key."""
    if broken := dict(audit_warehouse(spark, args.warehouse).collect()):
        raise DataQualityError(f"The stored tables break warehouse rules: {broken}")
    print("Every rule holds")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the five tables into few, well-sorted files."""
    compact_tables(Warehouse(spark, args.warehouse))


def reorganize(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables by incident month, so that reports on some months read only those."""
    _show(
        reorganize_warehouse(spark, args.warehouse, args.warehouse).sort(
            "table_name", "section"
        )
    )


def thresholds(spark: SparkSession, args: Namespace) -> None:
    """Derive and store status thresholds from the book's quartiles, and rate each state."""
    _show(derive_rag_thresholds(spark, args.warehouse, args.warehouse))


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored monthly KPI summary up to date."""
    refresh_summary(Warehouse(spark, args.warehouse))


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of one report or dashboard dataset, or write all of it."""
    chosen = REPORTS[args.name]
    arguments = report_options.build_report_arguments(
        chosen, args, Warehouse(spark, args.warehouse)
    )
    rows = chosen(spark, args.warehouse, **arguments)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Repair claim statuses and write every report into the warehouse."""
    _show(run_analysis_suite(spark, args.warehouse, args.warehouse))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the datasets of all dashboard pages into the warehouse."""
    rated_by = _resolve_thresholds(spark, args)
    _show(refresh_dashboard_datasets(spark, args.warehouse, args.warehouse, rated_by))


def sliced_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's datasets for one selection of months, states, severities and tiers."""
    slicers = (args.months, args.states, args.severities, args.coverage_tiers)
    rated_by = _resolve_thresholds(spark, args)
    kpis = publish_selection(spark, args.warehouse, args.warehouse, *slicers, rated_by)
    _show(kpis.sort("dataset", "label"))


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the five tables into a relational database, and reconcile what arrived."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        args.url, {name: value for name, value in login.items() if value}
    )
    _show(write_jdbc(spark, args.warehouse, database))


def bucket(spark: SparkSession, args: Namespace) -> None:
    """Copy the five tables into a new catalog database, bucketed for joins without a shuffle."""
    save_bucketed(
        spark,
        open_book(spark, args.warehouse),
        args.database,
        args.folder,
        args.buckets,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive under a landing folder."""

    def arrivals(layout: Layout) -> DataFrame:
        return read_landing_stream(
            spark, get_table_path(args.landing, layout), layout, args.files_per_batch
        )

    if args.name in _FEED_STREAMING_JOBS:
        start = _FEED_STREAMING_JOBS[args.name]
        inputs = [arrivals(FEED)]
    elif args.name in _CLAIM_STREAMING_JOBS:
        start = _CLAIM_STREAMING_JOBS[args.name]
        inputs = [arrivals(CLAIMS), args.warehouse]
    else:
        start = partial(start_unclaimed_watch, state_partitions=args.state_partitions)
        inputs = [arrivals(INCIDENTS), arrivals(CLAIMS)]
    start(*inputs, args.warehouse, args.every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it refused to go on, as after a failed check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimlake").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="claimlake", description="Jobs of the motor claims warehouse"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Job, **arguments: str) -> ArgumentParser:
        options = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        options.set_defaults(job=job)
        for name, meaning in {
            "warehouse": "the folder of the warehouse",
            **arguments,
        }.items():
            options.add_argument(name, help=meaning)
        return options

    def load_command(job: Job, **arguments: str) -> ArgumentParser:
        options = command(job, **arguments)
        options.add_argument(
            "--truncate", action="store_true", help="empty the tables first"
        )
        options.add_argument(
            "--reset", action="store_true", help="recreate the tables first"
        )
        options.add_argument(
            "--strict", action="store_true", help="fail on any bad row"
        )
        options.add_argument(
            "--load-id", help="a name that makes the load safe to run again"
        )
        options.add_argument(
            "--date-pattern", help="if dates are not yyyy-MM-dd, e.g. M/d/yyyy"
        )
        return options

    csv = "a CSV file, or a folder or glob of them"
    feed = "a Parquet table of feed rows"
    command(adopt, folder="holds a <table>.parquet file or folder for each table")
    load_command(load, csv=csv)
    load_command(load_feed, feed=feed).add_argument(
        "--whole-files",
        action="store_true",
        help="let one bad row refuse its whole delivery",
    )
    command(stage, csv=csv)
    load_command(load_staged)
    command(compare_routes, csv=csv)
    command(upsert, feed=feed)
    for job in (repair, audit, compact, reorganize, thresholds, summarise, analyse):
        command(job)
    report_options.add_thresholds_option(command(dashboard))

    options = command(sliced_dashboard)
    options.add_argument(
        "--months",
        nargs=2,
        type=report_options.month,
        metavar=("FIRST", "LAST"),
        help="as yyyy-MM",
    )
    report_options.add_selection_options(options)

    options = command(report)
    options.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )
    options.add_argument(
        "--output", help="a new folder to write the rows to, as Parquet"
    )
    report_options.add_report_options(options)

    options = command(export, url="the JDBC URL of the database")
    options.add_argument(
        "--user", help=f"its password is read from {PASSWORD_VARIABLE}"
    )

    options = command(
        bucket, database="the database to create", folder="where it keeps its files"
    )
    options.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )

    options = command(
        stream, landing="holds a <table>.parquet folder for each streamed table"
    )
    options.add_argument(
        "name", choices=[*_FEED_STREAMING_JOBS, *_CLAIM_STREAMING_JOBS, "unclaimed"]
    )
    options.add_argument(
        "--every", help="keep running, with a batch this often, e.g. '5 minutes'"
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    options.add_argument(
        "--state-partitions", type=int, help="fixed when 'unclaimed' first starts"
    )
    return parser


def _resolve_thresholds(spark: SparkSession, args: Namespace) -> Thresholds:
    if args.derived_thresholds:
        return read_thresholds(Warehouse(spark, args.warehouse))
    return DEFAULT_THRESHOLDS


def _parse_load_settings(args: Namespace) -> tuple[Mode, LoadOptions]:
    options = LoadOptions(
        args.load_id, strict=args.strict, date_pattern=args.date_pattern
    )
    return Mode.from_flags(args.reset, args.truncate), options


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(FEED.ddl).parquet(args.feed)


def _print_load_summary(result: LoadResult) -> None:
    print(
        f"Loaded {result.kept_rows} rows and set {sum(result.rejected.values())} aside"
    )
    for name, count in [*sorted(result.rejected.items()), *result.quality.items()]:
        print(f"{count:>12}  {name}")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
