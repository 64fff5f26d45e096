"""Distributed row numbers, running totals and ranks over whole tables.

A window over a whole table, or over one large group, runs in a single task. These functions instead
range-partition the rows in one shuffle, process each partition independently, and add per-partition
offsets to get the global result. There are never more ranges than shuffle partitions, so the
offsets are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.ranges import RangeBounds
from claimlake.sources.scratch import materialize

Order = Sequence[Column | str]

_PRECEDING_RUNS_WINDOW = (
    "OVER (ORDER BY _run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``.

    Tie order is nondeterministic, so the partitions are materialized before use. Using the source
    partition ID as the last range key lets a large group of ties be split across partitions.
    """
    sorted_df = materialize(
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*order_by, "_origin")
        .selectExpr("* EXCEPT (_origin)", "spark_partition_id() AS _run")
        .sortWithinPartitions(*order_by)
        .selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    offsets_df = (
        sorted_df.groupBy("_run")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .selectExpr(
            "_run",
            f"coalesce(sum(size) {_PRECEDING_RUNS_WINDOW}, 0) - first_serial AS _shift",
        )
    )
    row_number = F.expr(f"_serial + _shift + {after + 1}")
    return sorted_df.join(F.broadcast(offsets_df), "_run").select(
        *df.columns, row_number.alias(output_col)
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` through the current row, treating nulls as 0.

    Args:
        df: a materialized table, since ``order_by`` and ``value_col`` are scanned more than once.
        order_by: ascending sort columns that together uniquely identify a row.
        size: a weight column for balancing partitions when row sizes vary widely.
    """
    sort_key = F.struct(*order_by)
    bounds = RangeBounds.of(df, sort_key, size)
    bucketed_df = df.withColumn("_run", bounds.run_of(sort_key))
    offsets_df = (
        bucketed_df.groupBy("_run")
        .agg(F.sum(value_col).alias("total"))
        .selectExpr(
            "_run", f"coalesce(sum(total) {_PRECEDING_RUNS_WINDOW}, 0) AS _carried"
        )
    )
    window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = bucketed_df.repartitionById(bounds.runs, "_run").withColumn(
        "_in_run", F.coalesce(F.sum(value_col).over(window), F.lit(0))
    )
    total = F.expr("_carried + _in_run").cast(summed_df.schema["_in_run"].dataType)
    joined_df = summed_df.join(F.broadcast(offsets_df), "_run", "left")
    return joined_df.select(*df.columns, total.alias(output_col))


def rank_within_group(
    df: DataFrame, group_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Rank materialized rows per group by descending score. Ties share a rank and leave a gap.

    Rows equal to a range boundary get a separate bucket (``_band``) after their range. They all
    tie, so they can be spread across tasks to avoid skew. Only the last group in a bucket can
    continue into higher buckets, so its row count in those is the only offset needed.
    """
    sort_key = F.struct(group_col, score_col)
    bounds = RangeBounds.of(df, sort_key)
    is_boundary = bounds.ends_run(sort_key, F.col("_run"))
    bucketed_df = df.withColumn("_run", bounds.run_of(sort_key)).withColumn(
        "_band", 2 * F.col("_run") + is_boundary.cast("int")
    )
    offset_window = "OVER (PARTITION BY _group ORDER BY _group_band DESC)"
    offsets_df = (
        bucketed_df.groupBy(
            F.col("_band").alias("_group_band"), F.col(group_col).alias("_group")
        )
        .count()
        .selectExpr(
            "_group_band", "_group", f"sum(count) {offset_window} - count AS _higher"
        )
        .filter("_higher > 0")
    )
    hash_partition_id = F.pmod(F.hash(*df.columns), F.lit(bounds.runs))
    partition_id = F.when(F.col("_band") % 2 == 1, hash_partition_id).otherwise(
        F.col("_run")
    )
    rank_window = Window.partitionBy("_task", "_band", group_col).orderBy(
        F.desc(score_col)
    )
    ranked_df = (
        bucketed_df.withColumn("_task", partition_id)
        .repartitionById(bounds.runs, "_task")
        .withColumn("_rank", F.rank().over(rank_window))
    )
    join_condition = F.expr(f"_band = _group_band AND `{group_col}` <=> _group")
    rank = F.expr("coalesce(_higher, 0) + _rank")
    joined_df = ranked_df.join(F.broadcast(offsets_df), join_condition, "left")
    return joined_df.select(*df.columns, rank.alias(output_col))
