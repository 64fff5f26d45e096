"""Spark session setup and performance settings for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes, which the generated validation code for a
# 40-column row exceeds. With this limit Spark splits up such a stage, and it runs twice as fast.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

PARQUET_CODEC = "spark.sql.parquet.compression.codec"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    METHOD_LIMIT: "8000",
    # Write valid and rejected rows to separate files concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # One load generates more classes than the default cache holds, and a stream needs them all in
    # every micro-batch. A stream only hits the cache if its session shares the class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A month of buffered incidents is too much streaming state for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName("claimlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block retain the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def codegen_method_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``METHOD_LIMIT``, unless the session already sets it.

    This is the only high-impact setting that is safe to change while other threads run queries.
    """
    is_set = spark.conf.get(METHOD_LIMIT, None) is not None
    return overriding(spark, {} if is_set else {METHOD_LIMIT: SETTINGS[METHOD_LIMIT]})


def use_parquet_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use zstd for smaller Parquet files, unless the session already sets a codec."""
    is_set = spark.conf.get(PARQUET_CODEC, None) is not None
    return overriding(spark, {} if is_set else {PARQUET_CODEC: "zstd"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and disk."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"
