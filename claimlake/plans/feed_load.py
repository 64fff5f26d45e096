"""Load jobs for feed rows, which are parsed from delivered files but not yet cleaned."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.cleaning import clean_feed
from claimlake.operators.joins import lookup_join
from claimlake.operators.modelling import flatten
from claimlake.operators.profiling import quality_report
from claimlake.operators.reconciling import compare_sizes
from claimlake.operators.screening import (
    validate_feed,
    number_accepted_rows,
    screen_deliveries,
    screen_feed,
)
from claimlake.operators.sizing import repartition_for_parallelism
from claimlake.plans.loading import Load, LoadOptions, Mode
from claimlake.plans.summary import get_rated_summary, refresh_summary
from claimlake.schema import FEED, KEY_COLUMNS, TABLES
from claimlake.sources.book import Book
from claimlake.sources.scratch import create_scratch_folder
from claimlake.sources.tables import open_or_clone, read_table

log = logging.getLogger(__name__)

DELIVERY_VERDICTS = "delivery_verdicts"
DELIVERY_REJECTED = "delivery was refused"


class FeedLoad(Load):
    """Load the first valid row of each new policy, in arrival order, and quarantine the rest."""

    quarantine_table = "rejected_feed_rows"

    def screen(self, existing: Book) -> DataFrame:
        self.profile(self.rows)
        return screen_feed(self.check(self.rows), existing)

    def clean(self, accepted_df: DataFrame) -> DataFrame:
        return clean_feed(accepted_df, self.options.date_pattern)

    def check(self, feed_df: DataFrame) -> DataFrame:
        return validate_feed(feed_df, self.options.date_pattern)

    def profile(self, feed_df: DataFrame) -> None:
        """Compute and log the seven data-quality counts for the raw rows."""
        self.quality = dict(quality_report(feed_df).collect())
        log.info("Data quality: %s", self.quality)


class DeliveryLoad(FeedLoad):
    """Accept or reject each delivered file as a whole, and record the outcome and reason."""

    def screen(self, existing: Book) -> DataFrame:
        verdicts_df = screen_deliveries(self.check(self.rows), existing)
        saved_verdicts_df = self.warehouse.read_files(
            self.warehouse.append(DELIVERY_VERDICTS, verdicts_df)
        )
        reject_reason = F.when(~F.col("loaded"), DELIVERY_REJECTED).alias(
            "reject_reason"
        )
        positions_df = lookup_join(
            self.rows.select("feed_position", "source_file"),
            saved_verdicts_df.select("source_file", reject_reason),
            ["source_file"],
        )
        numbered_df = number_accepted_rows(
            positions_df.drop("source_file"), ["feed_position"]
        )
        return repartition_for_parallelism(self.rows, "feed_position").join(
            numbered_df, "feed_position", "left"
        )


def append_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the feed to a copy of the existing tables and return the added policies.

    New keys continue from each table's maximum key. Existing policies are quarantined, so
    appending the same feed again adds nothing.
    """
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    result = FeedLoad(read_table(spark, folder, FEED), warehouse.root).run()
    return flatten(result.added).select(
        "policy_number",
        *KEY_COLUMNS,
        "incident_date",
        "total_claim_amount",
        "fraud_reported",
        "claim_status",
    )


def truncate_and_reload(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Truncate a copy of the existing tables, reload the feed and reconcile row counts.

    Table definitions are preserved, and keys restart at 1.
    """
    warehouse = open_or_clone(spark, folder, target or create_scratch_folder(spark))
    result = FeedLoad(
        read_table(spark, folder, FEED), warehouse.root, Mode.TRUNCATE
    ).run()
    return compare_sizes(warehouse.book, result.warehouse.book).selectExpr(
        "table_name",
        "rows_before",
        f"{result.kept_rows}L AS expected_rows",
        "rows_after AS actual_rows",
        "min_key",
        "max_key",
        f"IF(rows_after = {result.kept_rows}, 'OK', 'MISMATCH') AS status",
    )


def load_deliveries_strict(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the fully valid feed files into an empty warehouse and return each file's outcome.

    A single invalid or duplicate row rejects the whole file. For loaded files, the result also
    includes the range of claim keys and the total amount written.
    """
    feed_df = read_table(spark, folder, FEED)
    result = DeliveryLoad(feed_df, target or create_scratch_folder(spark)).run()
    # Each loaded policy comes from the first row with its policy number.
    first_positions_df = feed_df.groupBy("policy_number").agg(
        F.min("feed_position").alias("feed_position")
    )
    file_stats_df = (
        result.added.claims.join(first_positions_df, "policy_number")
        .join(feed_df.select("feed_position", "source_file"), "feed_position")
        .groupBy("source_file")
        .agg(
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
            F.sum("total_claim_amount").alias("loaded_amount"),
        )
    )
    verdicts_df = result.warehouse.read(DELIVERY_VERDICTS).drop(
        "stored_rows", "refusal"
    )
    return verdicts_df.join(file_stats_df, "source_file", "left")


def resume_interrupted_load(
    spark: SparkSession, folder: str, target: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Simulate a load interrupted after ``stop_after`` tables, then resume it from its checkpoint.

    Returns the flattened tables, which match those of an uninterrupted load.
    """
    feed_df = read_table(spark, folder, FEED)
    target = target or create_scratch_folder(spark)
    options = LoadOptions(load_id="recovery-drill")
    interrupted_load = FeedLoad(feed_df, target, options=options)
    for table in TABLES[:stop_after]:
        interrupted_load.write(table)
    result = FeedLoad(feed_df, target, options=options).run()
    return flatten(result.warehouse.book).select(
        *KEY_COLUMNS,
        "policy_number",
        "insured_zip",
        "policy_state",
        "auto_make",
        "incident_date",
        "total_claim_amount",
        "claim_status",
    )


def feed_to_executive_kpis(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the feed into a fresh warehouse, store its monthly KPIs and rate each month."""
    feed_df = read_table(spark, folder, FEED)
    warehouse = (
        FeedLoad(feed_df, target or create_scratch_folder(spark), Mode.RESET)
        .run()
        .warehouse
    )
    refresh_summary(warehouse)
    return get_rated_summary(warehouse)
