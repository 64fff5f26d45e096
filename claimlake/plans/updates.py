"""Copy-on-write updates. Parquet files are immutable, so each table is rewritten and swapped in.

The rewritten files include a change-tracking column that is hidden from table readers. Jobs use
it to report changes without comparing old and new rows. The write is skipped if no rows would
change.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.errors import DataQualityError
from claimlake.functions.measures import IMPLIED_STATUS
from claimlake.operators.cleaning import clean_feed, derive_claim_status
from claimlake.operators.constraints import find_duplicate_values, round_money
from claimlake.operators.counting import union_by_name
from claimlake.operators.modelling import build_table, last_key, with_surrogate_keys
from claimlake.operators.ordering import add_row_numbers
from claimlake.operators.screening import validate_feed
from claimlake.plans.summary import mark_summary_stale
from claimlake.schema import CLAIMS, CUSTOMERS, FEED, POLICIES, Table
from claimlake.sources.scratch import create_scratch_folder, scratch_scope
from claimlake.sources.tables import open_or_clone, read_table
from claimlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Policy columns that never change, and the term columns that a later feed may update.
_IMMUTABLE_COLUMNS = ("policy_id", "customer_id", "created_at")
TERM_COLUMNS = tuple(
    name
    for name in POLICIES.columns
    if name not in (*_IMMUTABLE_COLUMNS, "policy_number")
)

_IS_STALE = f"NOT claim_status <=> {IMPLIED_STATUS}"


def repair_statuses(warehouse: Warehouse) -> DataFrame:
    """Correct each claim status that does not exactly match the one implied by its fraud flag.

    Returns all claims after the update, with ``changed`` set on repaired rows. The caller must
    publish, which makes the update visible atomically.
    """
    claims = warehouse.book.claims.withColumn("changed", F.expr(_IS_STALE))
    if claims.filter("changed").isEmpty():
        log.info("Every claim status agrees with its fraud flag")
        return claims
    repaired_df = _overwrite_table(warehouse, CLAIMS, derive_claim_status(claims))
    if not repaired_df.filter(_IS_STALE).isEmpty():
        raise DataQualityError("A second pass still finds claim statuses to repair")
    mark_summary_stale(warehouse)
    return repaired_df


def merge_policies(
    warehouse: Warehouse, feed: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Upsert the latest valid terms for each policy in the feed and publish.

    Existing policies keep their keys and load time. New policies are inserted in arrival order,
    each with a new customer. Returns all policies after the merge, with their ``merge_action``.
    """
    existing_book, load_time = warehouse.book, load_time or datetime.now(UTC)
    unchanged_df = existing_book.policies.withColumn("merge_action", F.lit("unchanged"))

    def build_policies(df: DataFrame, action: str) -> DataFrame:
        return build_table(df, POLICIES, load_time).withColumn(
            "merge_action", F.lit(action)
        )

    with scratch_scope():
        changes_df = _find_changes(feed, existing_book.policies)
        if changes_df.isEmpty():
            log.info("The feed changes no policy")
            return unchanged_df
        max_keys = {
            t.key: last_key(existing_book[t], t.key) for t in (CUSTOMERS, POLICIES)
        }
        inserts_df = with_surrogate_keys(
            changes_df.filter("policy_id IS NULL").drop(*_IMMUTABLE_COLUMNS), max_keys
        )
        warehouse.append(CUSTOMERS.name, build_table(inserts_df, CUSTOMERS, load_time))
        policy_dfs = [
            build_policies(inserts_df, "inserted"),
            build_policies(changes_df.filter("policy_id IS NOT NULL"), "updated"),
            unchanged_df.join(
                changes_df.select("policy_id").dropna(), "policy_id", "left_anti"
            ),
        ]
        merged_df = _overwrite_table(warehouse, POLICIES, union_by_name(policy_dfs))
    _require_unique_keys(merged_df)
    warehouse.publish()
    return merged_df


def repair_claim_status(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Repair statuses in a copy of the stored claims and return it with a ``changed`` flag."""
    warehouse = open_or_clone(
        spark, folder, target or create_scratch_folder(spark), [CLAIMS]
    )
    claims = repair_statuses(warehouse)
    warehouse.publish()
    return claims.select(
        "claim_id", "total_claim_amount", "fraud_reported", "claim_status", "changed"
    )


def upsert_policy_terms(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into a copy of the stored policies and return it with ``merge_action``."""
    warehouse = open_or_clone(
        spark, folder, target or create_scratch_folder(spark), [CUSTOMERS, POLICIES]
    )
    policies = merge_policies(warehouse, read_table(spark, folder, FEED))
    return policies.select(
        "policy_number", "policy_id", "customer_id", *TERM_COLUMNS, "merge_action"
    )


def _overwrite_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table's data, keeping its definition, and read back all written columns."""
    warehouse.truncate(table.name)
    return warehouse.read_files(warehouse.append(table.name, df))


def _find_changes(feed: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the latest valid feed row for each new or changed policy, numbering inserts first."""
    latest_positions = (
        validate_feed(feed)
        .groupBy("policy_number")
        .agg(
            F.expr("max(feed_position) FILTER (WHERE broken IS NULL) AS feed_position")
        )
    )
    existing_df = policies.select(
        "policy_number",
        *_IMMUTABLE_COLUMNS,
        F.struct(*TERM_COLUMNS).alias("stored_terms"),
    )
    customer_cols = [
        name for name in CUSTOMERS.columns if name not in _IMMUTABLE_COLUMNS
    ]
    changes_df = (
        round_money(clean_feed(feed))
        .select("feed_position", *TERM_COLUMNS, *customer_cols)
        .join(
            latest_positions.join(existing_df, "policy_number", "left"), "feed_position"
        )
        .filter(
            " OR ".join(f"NOT {term} <=> stored_terms.{term}" for term in TERM_COLUMNS)
        )
        .drop("stored_terms")
    )
    return add_row_numbers(
        changes_df, [F.isnotnull("policy_id"), "feed_position"], "row_no"
    )


def _require_unique_keys(policies: DataFrame) -> None:
    keys = (POLICIES.key, *POLICIES.unique)
    if not union_by_name(
        find_duplicate_values(policies, key).select("count") for key in keys
    ).isEmpty():
        raise DataQualityError(f"The merged policies would repeat one of {keys}")
