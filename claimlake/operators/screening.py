"""Validate, deduplicate and number flat rows for loading.

Screening returns every row with its raw values, a ``reject_reason`` that is null for accepted rows,
and a ``row_no`` that numbers the accepted rows from 1. Results are computed on a narrow projection
and joined back, so the wide rows are shuffled at most once. The data may be heavily skewed toward
one policy or customer, so that join uses a key that is unique per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.literals import first_matching_label, text
from claimlake.operators.cleaning import clean_feed, clean_staging
from claimlake.operators.constraints import round_money, row_rules
from claimlake.operators.counting import union_by_name
from claimlake.operators.modelling import CUSTOMER_NATURAL_KEY
from claimlake.operators.ordering import add_row_numbers
from claimlake.operators.sizing import repartition_for_parallelism
from claimlake.schema import FLAT_COLUMNS, TABLES
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize

ALREADY_STORED = "policy_number is already stored"
DUPLICATE_POLICY = "policy_number repeats an earlier row"
SHARED_POLICY = "policy_number is shared with another row"
SHARED_CUSTOMER = "age and insured_zip are shared with another row"


def validate_feed(feed_df: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Add ``broken``: the first warehouse rule each feed row violates, or null if it is valid."""
    return _with_violated_rule(feed_df, lambda df: clean_feed(df, date_pattern))


def screen_feed(
    validated_df: DataFrame,
    existing: Book,
    position: Sequence[str] = ("feed_position",),
) -> DataFrame:
    """Accept the first valid feed row for each policy that is not already in the warehouse.

    The ``position`` columns define the arrival order and together uniquely identify a row.
    """
    position_expr = (
        position[0] if len(position) == 1 else f"struct({', '.join(position)})"
    )
    unpack_expr = f"place AS {position[0]}" if len(position) == 1 else "place.*"
    # Deduplicate valid rows by policy, keeping each invalid row in its own group.
    results_df = (
        validated_df.selectExpr("policy_number", "broken", f"{position_expr} AS place")
        .unionByName(
            _find_existing_policies(validated_df, existing), allowMissingColumns=True
        )
        .groupBy(
            "policy_number",
            "broken",
            F.expr("IF(broken IS NULL, NULL, place) AS own_group"),
        )
        .agg(F.min("place").alias("place"), F.bool_or("stored").alias("stored"))
        .filter("place IS NOT NULL")
        .selectExpr(
            unpack_expr, f"IF(stored, {text(ALREADY_STORED)}, broken) AS reject_reason"
        )
    )
    # A row with no result is a duplicate of an earlier row for the same policy.
    reason_expr = (
        f"IF(row_no IS NULL, coalesce(reject_reason, {text(DUPLICATE_POLICY)}), NULL)"
    )
    return (
        repartition_for_parallelism(validated_df.drop("broken"), *position)
        .join(number_accepted_rows(results_df, position), list(position), "left")
        .withColumn("reject_reason", F.expr(reason_expr))
    )


def screen_deliveries(validated_df: DataFrame, existing: Book) -> DataFrame:
    """Return one screening result per source file. A file is accepted only if all its rows are.

    A row is a duplicate if its policy number appeared earlier in any file, even a rejected one.
    """
    per_policy_df = materialize(
        validated_df.groupBy("source_file", "policy_number").agg(
            F.count("*").alias("rows"),
            F.count("broken").alias("invalid"),
            F.min("feed_position").alias("feed_position"),
        )
    )
    first_seen_df = (
        per_policy_df.groupBy("policy_number")
        .agg(F.min("feed_position").alias("feed_position"))
        .join(_find_existing_policies(per_policy_df, existing), "policy_number", "left")
        .selectExpr("feed_position", "stored", "1 AS first")
    )
    reject_cols = {
        "invalid": "invalid_rows",
        "repeated": "repeated_rows",
        "stored": "stored_rows",
    }
    reason_exprs = ", ".join(
        f"nullif({column}, 0) || ' {label}'" for label, column in reject_cols.items()
    )
    return (
        per_policy_df.join(first_seen_df, "feed_position", "left")
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("invalid").alias("invalid_rows"),
            F.expr(
                "sum(IF(policy_number IS NULL, 0, rows - coalesce(first, 0))) AS repeated_rows"
            ),
            F.count_if("stored").alias("stored_rows"),
        )
        .selectExpr("*", "invalid_rows + repeated_rows + stored_rows = 0 AS loaded")
        .selectExpr(
            "*",
            f"IF(loaded, NULL, 'file has rows: ' || concat_ws(', ', {reason_exprs})) AS refusal",
        )
    )


def validate_staging(staging_df: DataFrame) -> DataFrame:
    """Add ``broken``: the first warehouse rule each staged row violates, or null if it is valid.

    Staged rows have no ID, so each gets an arbitrary ``staged_row``, materialized to keep it stable.
    """
    validated_df = _with_violated_rule(
        repartition_for_parallelism(staging_df), clean_staging
    )
    return materialize(
        validated_df.withColumn("staged_row", F.monotonically_increasing_id())
    )


def find_key_conflicts(
    validated_df: DataFrame, existing: Book, valid_only: bool = False
) -> DataFrame:
    """Flag rows whose policy or customer key also appears in another staged or existing row.

    The staged load identifies a customer by age and zip, and an incident by its policy number, so
    a row is ambiguous if it shares either key. Null keys never match. With ``valid_only``, invalid
    rows are excluded and cannot cause conflicts.
    """
    candidates_df = (
        validated_df.filter("broken IS NULL") if valid_only else validated_df
    )
    # Count both key types in one shuffle: each leaves the other's key columns null.
    keys_df = union_by_name(
        [
            candidates_df.selectExpr(
                "true AS of_policy", "policy_number", "staged_row"
            ),
            candidates_df.selectExpr(
                "false AS of_policy", *CUSTOMER_NATURAL_KEY, "staged_row"
            ),
            existing.policies.selectExpr("true AS of_policy", "policy_number"),
            existing.customers.selectExpr("false AS of_policy", *CUSTOMER_NATURAL_KEY),
        ],
        fill_missing=True,
    )
    uniqueness_df = (
        keys_df.groupBy("of_policy", "policy_number", *CUSTOMER_NATURAL_KEY)
        .agg(F.count("*").alias("rows"), F.max("staged_row").alias("staged_row"))
        .filter("rows = 1 AND staged_row IS NOT NULL")
        .groupBy("staged_row")
        .agg(
            F.expr("bool_or(of_policy) own_policy"),
            F.expr("bool_or(NOT of_policy) own_customer"),
        )
    )
    has_customer_key = " AND ".join(
        f"{column} IS NOT NULL" for column in CUSTOMER_NATURAL_KEY
    )
    return candidates_df.join(uniqueness_df, "staged_row", "left").selectExpr(
        "staged_row",
        "policy_number",
        "broken",
        "own_policy IS NOT TRUE AND policy_number IS NOT NULL AS policy_clash",
        f"own_customer IS NOT TRUE AND {has_customer_key} AS customer_clash",
    )


def screen_staging(staging_df: DataFrame, existing: Book) -> DataFrame:
    """Accept valid rows that have no key conflict with another valid or existing row.

    Accepted rows are numbered in policy number order.
    """
    validated_df = validate_staging(staging_df)
    reason_expr = first_matching_label(
        {SHARED_POLICY: "policy_clash", SHARED_CUSTOMER: "customer_clash"}
    )
    results_df = find_key_conflicts(validated_df, existing, valid_only=True).selectExpr(
        "staged_row", "policy_number", f"{reason_expr} AS reject_reason"
    )
    numbered_df = number_accepted_rows(results_df, ["policy_number"]).drop(
        "policy_number"
    )
    return (
        validated_df.join(numbered_df, "staged_row", "left")
        .withColumn("reject_reason", F.coalesce("broken", "reject_reason"))
        .drop("broken", "staged_row")
    )


def number_accepted_rows(results_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``. Accepted rows sort before rejected rows, so their numbers start at 1."""
    numbered_df = add_row_numbers(
        results_df, [F.expr("reject_reason IS NOT NULL"), *order_by], "row_no"
    )
    return numbered_df.withColumn(
        "row_no", F.expr("IF(reject_reason IS NULL, row_no, NULL)")
    )


def _with_violated_rule(
    df: DataFrame, clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Validate the cleaned values while preserving the raw values in the output."""
    columns = df.columns
    with_raw_df = df.selectExpr(
        "*", *(f"`{name}` AS `delivered {name}`" for name in columns)
    )
    return round_money(clean(with_raw_df)).selectExpr(
        *(f"`delivered {name}` AS `{name}`" for name in columns),
        f"{first_matching_label(row_rules(FLAT_COLUMNS, TABLES))} AS broken",
    )


def _find_existing_policies(df: DataFrame, existing: Book) -> DataFrame:
    """Return existing policy numbers found in ``df``. Small inputs avoid shuffling the policies."""
    incoming_keys_df = df.select("policy_number").distinct()
    return existing.policies.join(
        incoming_keys_df, "policy_number", "left_semi"
    ).selectExpr("policy_number", "true AS stored")
