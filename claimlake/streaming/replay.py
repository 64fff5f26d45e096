"""Replay historical data through the streaming jobs to backfill their tables before going live.

A table is written to a landing folder in chunks (waves), in its original arrival order. The job
starts and stops once per wave, so every run after the first resumes from the checkpoint. Each
``stream_`` function returns the table its job maintains. ``target`` must be a new location; if it
is omitted, the replay is a dry run against a scratch warehouse.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.operators.modelling import flatten
from claimlake.operators.reconciling import require_reconciled, uniform_sizes
from claimlake.schema import CLAIMS, FEED, INCIDENTS, KEY_COLUMNS, Layout
from claimlake.sources.filesystem import HadoopPath
from claimlake.sources.scratch import create_scratch_folder
from claimlake.sources.tables import open_book, read_table, get_table_path
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import FILES_PER_BATCH, read_landing_stream
from claimlake.streaming.feed import (
    QUALITY_REPORT,
    start_feed_load,
    start_quality_report,
)
from claimlake.streaming.kpis import (
    STREAMED_SUMMARY,
    WATCH_LIST,
    start_fraud_watch,
    start_monthly_kpis,
)
from claimlake.streaming.unclaimed import (
    finalize_unclaimed_incidents,
    start_unclaimed_watch,
    get_watermark,
)

# For each table, a numeric SQL expression that increases with a row's arrival time.
_LOAD_TIME_SECONDS = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', created_at)"
_ARRIVAL_ORDER = {
    FEED: "feed_position",
    INCIDENTS: _LOAD_TIME_SECONDS,
    CLAIMS: _LOAD_TIME_SECONDS,
}


@dataclass(frozen=True)
class ReplayConfig:
    """Replay settings: the number of waves and the maximum number of files per micro-batch."""

    waves: int = 3
    files_per_batch: int = FILES_PER_BATCH


DEFAULT_REPLAY_CONFIG = ReplayConfig()


def replay(
    spark: SparkSession,
    folder: str,
    schemas: Sequence[Layout],
    target: str,
    pace: ReplayConfig,
    start_query: Callable[..., StreamingQuery],
) -> StreamingQuery:
    """Replay tables in waves through a job with one stream per table. Return the last query."""
    landing_folders = {
        schema: _LandingFolder(get_table_path(_get_landing_path(target), schema))
        for schema in schemas
    }
    waves_per_table = [
        _split_into_waves(
            read_table(spark, folder, schema), _ARRIVAL_ORDER[schema], pace.waves
        )
        for schema in schemas
    ]
    for wave in zip(*waves_per_table):
        streams = []
        for df, (schema, landing) in zip(wave, landing_folders.items()):
            landing.deliver(
                df.orderBy(F.expr(_ARRIVAL_ORDER[schema]), schema.columns[0])
            )
            streams.append(
                read_landing_stream(spark, landing.path, schema, pace.files_per_batch)
            )
        query = start_query(*streams)
        query.awaitTermination()
    return query


@dataclass
class _LandingFolder:
    """A new landing folder. Files get distinct modification times, as streams read oldest first."""

    path: str
    delivered: set[str] = field(default_factory=set)
    opened: float = field(default_factory=time.time)

    def deliver(self, sorted_df: DataFrame) -> None:
        """Write the rows and set modification times in file name order, which matches row order."""
        spark = sorted_df.sparkSession
        sorted_df.write.mode("append" if self.delivered else "errorifexists").parquet(
            self.path
        )
        file_names = HadoopPath(spark, f"{self.path}/part-*").matching_names()
        for name in sorted(
            set(file_names) - self.delivered, key=lambda name: (len(name), name)
        ):
            HadoopPath(spark, f"{self.path}/{name}").set_modified(
                self.opened + len(self.delivered)
            )
            self.delivered.add(name)


def stream_load_feed(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Load the feed as a stream and return the five tables, validated and flattened.

    Each policy is loaded once, from its first valid row, and key sequences continue across batches.
    """
    target = target or create_scratch_folder(spark)
    replay(
        spark, folder, [FEED], target, pace, lambda feed: start_feed_load(feed, target)
    )
    book = open_book(spark, target)
    require_reconciled(book, uniform_sizes(book.policies.count()))
    return flatten(book).select(
        *KEY_COLUMNS,
        "policy_number",
        "insured_zip",
        "auto_make",
        "incident_date",
        "total_claim_amount",
        "claim_status",
    )


def stream_quality_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Profile the feed as a stream and return the data quality metrics for each source file."""
    target = target or create_scratch_folder(spark)
    replay(
        spark,
        folder,
        [FEED],
        target,
        pace,
        lambda feed: start_quality_report(feed, target),
    )
    return Warehouse(spark, target).read(QUALITY_REPORT)


def stream_monthly_kpis(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Replay all claims and return the monthly KPI summary."""
    warehouse = _replay_claims(spark, folder, target, pace, start_monthly_kpis)
    return warehouse.read(STREAMED_SUMMARY.name)


def stream_red_fraud_regions(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Replay all claims and return the (state, month) pairs whose fraud rate is still rated red."""
    return _replay_claims(spark, folder, target, pace, start_fraud_watch).read(
        WATCH_LIST
    )


def stream_unclaimed_incidents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: ReplayConfig = DEFAULT_REPLAY_CONFIG,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay incidents and claims, and return the incidents with no claim by their deadline.

    A live query that resumes from this replay keeps its ``state_partitions``. A dry run never goes
    live, so it defaults to one state partition per core.
    """
    if target is None:
        target = create_scratch_folder(spark)
        state_partitions = state_partitions or spark.sparkContext.defaultParallelism
    start_query = partial(
        start_unclaimed_watch, target=target, state_partitions=state_partitions
    )
    last_query = replay(spark, folder, [INCIDENTS, CLAIMS], target, pace, start_query)
    landed = open_book(spark, _get_landing_path(target))
    return finalize_unclaimed_incidents(
        landed.incidents, landed.claims, target, get_watermark(last_query)
    )


def _replay_claims(
    spark: SparkSession,
    folder: str,
    target: str | None,
    pace: ReplayConfig,
    start_query: Callable[[DataFrame, str, str], StreamingQuery],
) -> Warehouse:
    target = target or create_scratch_folder(spark)
    replay(
        spark,
        folder,
        [CLAIMS],
        target,
        pace,
        lambda claims: start_query(claims, folder, target),
    )
    return Warehouse(spark, target)


def _get_landing_path(target: str) -> str:
    return f"{target.rstrip('/')}/landing"


def _split_into_waves(
    df: DataFrame, arrival_expr: str, num_waves: int
) -> list[DataFrame]:
    """Split all rows into consecutive, non-overlapping arrival ranges of similar size."""
    if num_waves < 2:
        raise ValueError(f"A replay takes at least two waves, got {num_waves}")
    fractions = [wave / num_waves for wave in range(1, num_waves)]
    arrival = F.expr(f"double({arrival_expr})")
    quantiles = (
        df.select(arrival.alias("time")).approxQuantile("time", fractions, 0.01)
        or fractions
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.filter((arrival > lower) & (arrival <= upper))
        for lower, upper in pairwise(bounds)
    ]
