"""Jobs that extract CSV exports, stage them, or load them into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.modelling import flatten
from claimlake.operators.screening import screen_feed
from claimlake.plans.feed_load import FeedLoad
from claimlake.plans.loading import DEFAULT_OPTIONS, LoadOptions, LoadResult, Mode
from claimlake.schema import FEED_FIELDS, FEED_LINES, STAGING, Field, Layout
from claimlake.sources.book import Book, create_empty_df
from claimlake.sources.exports import (
    MALFORMED,
    parse_by_header,
    parse_by_position,
    read_csv_lines,
)
from claimlake.sources.scratch import materialize, create_scratch_folder, scratch_scope
from claimlake.sources.tables import get_table_path
from claimlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXTRACTED_FEED = Layout("extracted_feed", (Field("source_file"), *FEED_FIELDS))
REJECTED_LINES = Layout("rejected_lines", (*FEED_LINES.fields, Field("reject_reason")))


class FileLoad(FeedLoad):
    """Load CSV export lines, parsed by header and ordered by file name and line number.

    Rejected lines are quarantined with their file, line number, reject reason and values. Malformed
    or invalid lines also retain their raw text, so they can be corrected and resubmitted.
    """

    quarantine_table = "rejected_file_rows"

    def screen(self, existing: Book) -> DataFrame:
        validated_df = materialize(
            self.check(parse_by_header(self.rows))
            .withColumn("broken", F.coalesce("reject_reason", "broken"))
            .drop("reject_reason")
            .transform(_drop_valid_line_text, "broken")
        )
        self.profile(validated_df.filter(~F.col("broken").eqNullSafe(MALFORMED)))
        return screen_feed(validated_df, existing, position=["source_file", "line_no"])


def load_exports(
    spark: SparkSession,
    csv_path: str,
    target: str,
    mode: Mode | str = Mode.APPEND,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the CSV file, folder or glob at ``csv_path`` into the warehouse at ``target``.

    Lines are profiled, cleaned and validated. The first valid line of each new policy becomes a
    customer, policy, vehicle, incident and claim, and every other data line is quarantined. A load
    resumed by ``load_id`` reads its checkpointed rows and does not need the source files.
    """
    is_resuming = bool(Warehouse(spark, target, job=options.load_id).steps)
    with scratch_scope():
        lines = (
            create_empty_df(spark, FEED_LINES.ddl)
            if is_resuming
            else read_csv_lines(spark, csv_path)
        )
        return FileLoad(lines, target, mode, options).run()


def extract_exports(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Parse exports by header into a new typed, uncleaned table and quarantine malformed lines."""
    with scratch_scope():
        feed_df = _write_and_quarantine_lines(
            parse_by_header(read_csv_lines(spark, csv_path)), target, EXTRACTED_FEED
        )
    log.info(
        "Read %d rows of %d columns from %s",
        feed_df.count(),
        len(FEED_FIELDS),
        csv_path,
    )
    return feed_df


def stage_exports(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Parse exports by position into a new staging table and quarantine schema mismatches."""
    with scratch_scope():
        return _write_and_quarantine_lines(
            parse_by_position(read_csv_lines(spark, csv_path)), target, STAGING
        )


def read_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read a data folder's archived exports as one typed feed, regardless of column order.

    Dates, flags and ZIP codes remain strings, and columns outside the feed schema are dropped.
    """
    return extract_exports(
        spark,
        get_table_path(folder, FEED_LINES),
        target or create_scratch_folder(spark),
    )


def stage_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Populate and return the 40-column staging table from a data folder's archived exports.

    Strings are preserved exactly as delivered, and warehouse rules are not applied yet.
    """
    return stage_exports(
        spark,
        get_table_path(folder, FEED_LINES),
        target or create_scratch_folder(spark),
    )


def load_from_file(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load a data folder's archived exports into fresh tables and return the flattened rows."""
    csv_path = get_table_path(folder, FEED_LINES)
    result = load_exports(
        spark, csv_path, target or create_scratch_folder(spark), Mode.RESET
    )
    return flatten(result.added).drop("customer_created_at")


def _write_and_quarantine_lines(
    parsed_df: DataFrame, target: str, schema: Layout
) -> DataFrame:
    """Overwrite a table with the accepted lines and quarantine the rest in a single pass."""
    warehouse = Warehouse(parsed_df.sparkSession, target)
    accepted, rejected = warehouse.write_apart(
        schema.name,
        _drop_valid_line_text(parsed_df, "reject_reason"),
        F.isnull("reject_reason"),
    )
    warehouse.create(schema)
    warehouse.attach(schema.name, accepted)
    if not warehouse.has(REJECTED_LINES.name):
        warehouse.create(REJECTED_LINES)
    warehouse.attach(REJECTED_LINES.name, rejected)
    warehouse.publish()
    return warehouse.read(schema.name)


def _drop_valid_line_text(lines: DataFrame, reason: str) -> DataFrame:
    """Null out the raw text of valid lines, since it is redundant and would double their size."""
    return lines.withColumn(
        "line_text", F.when(F.isnotnull(reason), F.col("line_text"))
    )
