"""A copy of the five tables in the Spark catalog, bucketed by their join keys.

Bucketing plays the role of foreign key indexes in a database. The data is shuffled once, on write;
after that, claims join to incidents and policies join to vehicles without a shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from claimlake.functions.literals import text
from claimlake.operators.joins import find_hot_keys
from claimlake.schema import CLAIMS, CUSTOMERS, INCIDENTS, POLICIES, VEHICLES
from claimlake.session import get_shuffle_partitions
from claimlake.sources.book import Book
from claimlake.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

BUCKET_KEYS = {
    CUSTOMERS: "customer_id",
    POLICIES: "policy_number",
    VEHICLES: "policy_number",
    INCIDENTS: "incident_id",
    CLAIMS: "incident_id",
}


def open_catalog_book(spark: SparkSession, database: str) -> Book:
    """Open the five tables of a catalog database as a source for any report."""
    return Book(lambda table: spark.table(f"{database}.{table.name}"))


def save_bucketed(
    spark: SparkSession,
    book: Book,
    database: str,
    location: str,
    num_buckets: int | None = None,
) -> Book:
    """Save the book as bucketed tables in a new catalog database at ``location``.

    A table with a hot key is left unbucketed, since splitting a skewed join key requires a shuffle.
    """
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {text(HadoopPath(spark, location).qualified())}"
    )
    for table, key in BUCKET_KEYS.items():
        df = book[table]
        if find_hot_keys(df, [key]):
            log.warning("One %s is too frequent for %s to be bucketed", key, table.name)
            writer = df.write
        else:
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{table.name}", format="parquet")
    return open_catalog_book(spark, database)
