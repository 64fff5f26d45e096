"""Load and profile feed files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.operators.counting import union_by_name
from claimlake.operators.profiling import DUPLICATES_METRIC, ROW_METRICS
from claimlake.operators.reconciling import require_reconciled, uniform_sizes
from claimlake.operators.screening import screen_feed
from claimlake.plans.feed_load import FeedLoad
from claimlake.plans.loading import LoadOptions
from claimlake.schema import POLICIES, TABLES
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import start_job
from claimlake.streaming.sorted_copy import SortedCopy

QUALITY_REPORT = "delivery_quality"
_SEEN_POLICIES = "delivery_policy_numbers"
_POLICIES_BY_NUMBER = SortedCopy(POLICIES, "policy_number")


class _IncrementalLoad(FeedLoad):
    """A feed load whose cost scales with batch size rather than warehouse size."""

    def screen(self, existing: Book) -> DataFrame:
        policies_df = _POLICIES_BY_NUMBER.look_up(
            self.warehouse, self.warehouse.root, self.rows
        )
        return screen_feed(self.check(self.rows), Book.of(dim_policies=policies_df))

    def audit(self, appended: Book) -> None:
        """Reconcile row counts for the new folders only, since published ones are immutable."""
        require_reconciled(appended, uniform_sizes(self.take_in()["kept_rows"]))


def start_feed_load(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to the five tables as a load with its own quarantine and audit.

    Rows are deduplicated against the stored policies, so duplicates are caught however late they
    arrive and the stream itself is stateless.
    """

    def load_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        _IncrementalLoad(
            batch, warehouse.root, options=LoadOptions(load_id=warehouse.job)
        ).run()

    tables_to_compact = [*(table.name for table in TABLES), FeedLoad.quarantine_table]
    return start_job(feed, target, "feed_load", load_batch, every, tables_to_compact)


def start_quality_report(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the row count and the seven data quality metrics for each source file."""
    profiled_df = feed.selectExpr(
        "source_file",
        "policy_number",
        *(f"{condition} AS {metric}" for metric, condition in ROW_METRICS.items()),
    )
    return start_job(
        profiled_df,
        target,
        QUALITY_REPORT,
        _update_quality_report,
        every,
        [_SEEN_POLICIES],
    )


def _update_quality_report(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch into the report. Duplicates per file are rows minus distinct policy numbers."""
    policy_counts_df = materialize(
        batch.groupBy("source_file", "policy_number").agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"count_if({metric}) AS {metric}") for metric in ROW_METRICS),
        )
    )
    new_keys_df = _record_new_policy_numbers(
        warehouse, policy_counts_df.select("source_file", "policy_number")
    )
    count_dfs = [
        policy_counts_df.selectExpr(
            "* EXCEPT (policy_number)", f"row_count AS {DUPLICATES_METRIC}"
        ),
        new_keys_df.selectExpr("source_file", f"-1 AS {DUPLICATES_METRIC}"),
    ]
    if warehouse.has(QUALITY_REPORT):
        count_dfs.append(warehouse.read(QUALITY_REPORT))
    metrics = ("row_count", *ROW_METRICS, DUPLICATES_METRIC)
    sum_exprs = [F.expr(f"sum({metric}) AS {metric}") for metric in metrics]
    report_df = (
        union_by_name(count_dfs, fill_missing=True)
        .groupBy("source_file")
        .agg(*sum_exprs)
    )
    warehouse.replace(QUALITY_REPORT, report_df)
    warehouse.publish()


def _record_new_policy_numbers(warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
    """Store and return the (source file, policy number) pairs not seen in earlier batches.

    A file's rows can arrive at any time, so the pairs never expire. As streaming state they would
    grow without bound on the executors; a table is only read for the batch's range of file names.
    """
    if warehouse.has(_SEEN_POLICIES):
        min_file, max_file = keys_df.selectExpr(
            "min(source_file)", "max(source_file)"
        ).first()
        seen_df = (
            warehouse.read(_SEEN_POLICIES)
            .filter(F.col("source_file").between(min_file, max_file))
            .selectExpr("source_file AS seen_file", "policy_number AS seen_number")
        )
        join_condition = F.expr(
            "source_file = seen_file AND policy_number <=> seen_number"
        )
        keys_df = keys_df.join(seen_df, join_condition, "left_anti")
    return warehouse.read_files(warehouse.append(_SEEN_POLICIES, keys_df))
