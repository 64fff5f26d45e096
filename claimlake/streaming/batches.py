"""Read incoming files as a stream and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimlake.errors import ConcurrentPublishError
from claimlake.plans.compaction import merge_small_folders
from claimlake.schema import Layout
from claimlake.session import codegen_method_limit
from claimlake.sources.filesystem import HadoopPath
from claimlake.sources.scratch import scratch_scope
from claimlake.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

_MAX_ATTEMPTS = 5


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: Layout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first, with an explicit schema.

    A backlog larger than ``files_per_batch`` is split across multiple micro-batches.
    """
    reader = spark.readStream.schema(schema.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_job(
    stream_df: DataFrame,
    target: str,
    name: str,
    publish_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
    tables_to_compact: Sequence[str] = (),
) -> StreamingQuery:
    """Run ``publish_batch`` on each micro-batch, resuming from the checkpoint under ``target``.

    Spark replays the last batch after a crash. Each batch runs as a named warehouse job, so one
    that was already published is detected and not applied twice. If another job publishes first,
    the batch is retried on top of that job's release.

    Args:
        tables_to_compact: tables that gain a folder per batch, compacted as the folders accumulate.
    """
    checkpoint = f"{target.rstrip('/')}/streams/{name}"

    def process_batch(
        batch: DataFrame, batch_id: int, attempts_left: int = _MAX_ATTEMPTS
    ) -> None:
        spark = batch.sparkSession
        # Batch IDs restart with a new checkpoint, but its new stream ID keeps job names unique.
        stream_id = json.loads(HadoopPath(spark, f"{checkpoint}/metadata").read_text())[
            "id"
        ]
        job = f"{name}-{stream_id}-{batch_id}"
        if Warehouse(spark, target, job).finished:
            # Stateful operators only commit their state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        try:
            merge_small_folders(Warehouse(spark, target), tables_to_compact)
            with scratch_scope():
                publish_batch(Warehouse(spark, target, job), batch)
        except ConcurrentPublishError:
            if attempts_left == 1:
                raise
            process_batch(batch, batch_id, attempts_left - 1)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with codegen_method_limit(stream_df.sparkSession):
        return writer.start()
