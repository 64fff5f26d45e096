"""Broadcast and parallelism heuristics based on Spark's file-based DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum compressed input size that justifies a separate task.
_MIN_BYTES_PER_TASK = 256 * 2**10

# With this much input per core there are enough row groups to keep the cores busy.
_AMPLE_BYTES_PER_CORE = 32 * 2**20

# Shuffling wide rows is expensive, so only repartition if parallelism grows by at least this factor.
_MIN_SPEED_UP = 3


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without triggering a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcast_by_default(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate a task count from input size. Only large inputs get more tasks than cores."""
    num_cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(map(estimated_bytes, inputs))
    return max(
        1,
        min(num_cores, total_bytes // _MIN_BYTES_PER_TASK),
        total_bytes // _AMPLE_BYTES_PER_CORE,
    )


def repartition_for_parallelism(rows: DataFrame, *row_id: str) -> DataFrame:
    """Repartition an input with few row groups ahead of expensive per-row processing.

    A row group is read by a single task, so a daily batch would leave most cores idle. Large inputs
    are never shuffled. A later join on the unique key ``row_id`` can reuse the partitioning.
    """
    num_tasks = estimate_task_count(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    threshold = num_tasks // _MIN_SPEED_UP
    if num_tasks > num_cores or max(1, len(rows.inputFiles())) > threshold:
        return rows
    non_empty_partitions = rows.select(F.spark_partition_id()).distinct().count()
    return (
        rows.repartition(num_tasks, *row_id)
        if non_empty_partitions <= threshold
        else rows
    )
