"""Validate warehouse constraints and keys in Spark, since Parquet does not enforce them.

A rule set maps each rule name to a SQL predicate that is true for rows that violate the rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.literals import text, text_list
from claimlake.operators.counting import union_by_name
from claimlake.operators.joins import salted_join
from claimlake.schema import POLICIES, TABLES, WAREHOUSE_FIELDS, Table
from claimlake.sources.book import Book

Rules = dict[str, str]

_OPTIONAL = {column for table in TABLES for column in table.optional}
_MONEY = {name for name, field in WAREHOUSE_FIELDS.items() if field.is_money}
_NARROW_INTEGERS = {"smallint": 2**15, "int": 2**31}


def missing_value_rules(columns: Iterable[str]) -> Rules:
    """Build rules that detect nulls in the given columns, skipping optional ones."""
    return {
        column: f"{column} IS NULL" for column in columns if column not in _OPTIONAL
    }


def size_rules(columns: Iterable[str]) -> Rules:
    """Build rules that detect values exceeding the length or range of their warehouse type."""
    rules = {}
    for column in columns:
        target = WAREHOUSE_FIELDS[column]
        if target.length:
            rules[column] = f"length({column}) > {target.length}"
        elif target.is_money:
            rules[column] = (
                f"{column} IS NOT NULL AND try_cast({column} AS {target.type}) IS NULL"
            )
        elif limit := _NARROW_INTEGERS.get(target.type):
            rules[column] = f"{column} < -{limit} OR {column} >= {limit}"
    return rules


def value_rules(tables: Iterable[Table] = TABLES) -> Rules:
    """Build rules from the tables' check constraints. Apply ``round_money`` before evaluating."""
    return {
        name: f"NOT ({check})"
        for table in tables
        for name, check in table.checks.items()
    }


def row_rules(columns: Sequence[str], tables: Iterable[Table]) -> Rules:
    """Combine the missing-value, size and check rules, keyed by rejection reason."""
    return {
        **{
            f"{name} is missing": rule
            for name, rule in missing_value_rules(columns).items()
        },
        **{f"{name} does not fit": rule for name, rule in size_rules(columns).items()},
        **{
            f"{name} fails its check": rule
            for name, rule in value_rules(tables).items()
        },
    }


def round_money(df: DataFrame) -> DataFrame:
    """Round monetary columns to cents, half away from zero, to match the warehouse."""
    return df.withColumns(
        {name: F.round(name, 2) for name in df.columns if name in _MONEY}
    )


def count_violations(book: Book) -> DataFrame:
    """Count the ``violations`` of each failing ``rule`` or key constraint in the five tables."""

    def find_row_violations(table: Table) -> DataFrame:
        rules = row_rules(table.columns, [table])
        labels = (f"IF({rule}, {text(name)}, NULL)" for name, rule in rules.items())
        return (
            book[table]
            .filter(" OR ".join(f"({rule})" for rule in rules.values()))
            .selectExpr(f"explode(array_compact(array({', '.join(labels)}))) AS name")
            .selectExpr(
                f"{text(table.name)} || ': ' || name AS rule", "1L AS violations"
            )
        )

    violations = union_by_name(
        [*map(find_row_violations, TABLES), _count_key_violations(book)]
    )
    return violations.groupBy("rule").agg(F.sum("violations").alias("violations"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their ``count``."""
    return (
        df.filter(f"{column} IS NOT NULL").groupBy(column).count().filter("count > 1")
    )


def find_duplicate_keys(book: Book, incoming: DataFrame) -> DataFrame:
    """Find duplicate primary keys, and duplicate policy numbers across stored and incoming rows."""

    def label_duplicates(duplicates: DataFrame, table: Table, column: str) -> DataFrame:
        return duplicates.selectExpr(
            f"{text(table.name)} AS table_name",
            f"{text(column)} AS key_column",
            f"{column} AS key_value",
            "count - staged_rows AS stored_rows",
            "staged_rows",
        )

    def find_duplicate_primary_keys(table: Table) -> DataFrame:
        duplicates = find_duplicate_values(book[table], table.key).selectExpr(
            "*", "0L AS staged_rows"
        )
        return label_duplicates(duplicates, table, table.key)

    duplicate_policies = (
        book.policies.selectExpr("policy_number", "false AS staged")
        .unionByName(incoming.selectExpr("policy_number", "true AS staged"))
        .filter("policy_number IS NOT NULL")
        .groupBy("policy_number")
        .agg(F.count("*").alias("count"), F.count_if("staged").alias("staged_rows"))
        .filter("count > 1")
    )
    return union_by_name(
        [
            *map(find_duplicate_primary_keys, TABLES),
            label_duplicates(duplicate_policies, POLICIES, "policy_number"),
        ]
    )


def find_orphans(book: Book) -> DataFrame:
    """Return one row for each stored row and foreign key that references a missing parent."""

    def find_orphaned_rows(table: Table, column: str, parent: Table) -> DataFrame:
        children = book[table].select(table.key, column).filter(f"{column} IS NOT NULL")
        parent_keys = book[parent].select(column)
        return salted_join(
            children, parent_keys, [column], "left_anti", row_id=table.key
        ).selectExpr(
            f"{text(table.name)} AS child_table",
            f"{text(column)} AS child_column",
            f"{table.key} AS child_id",
            f"{text(parent.name)} AS parent_table",
            f"{column} AS missing_value",
        )

    return union_by_name(
        find_orphaned_rows(table, column, parent)
        for table in TABLES
        for column, parent in table.parents.items()
    )


def _count_key_violations(book: Book) -> DataFrame:
    """Check all unique and foreign keys in one shuffle, counting parent and child rows per value."""
    keys = [key for table in TABLES for key in (table.key, *table.unique)]
    key_occurrences = union_by_name(
        book[table].selectExpr(
            f"{keys.index(key)} AS key",
            f"{key} AS value",
            f"{key in table.parents} AS uses",
        )
        for table in TABLES
        for key in (table.key, *table.unique, *table.parents)
    )
    return (
        key_occurrences.groupBy("key", "value")
        .agg(F.expr("count_if(NOT uses) AS owners"), F.count_if("uses").alias("users"))
        .filter("value IS NOT NULL AND owners <> 1")
        .selectExpr(
            f"array({text_list(keys)})[key] || IF(owners = 0, ' has no parent', ' repeats') AS rule",
            "IF(owners = 0, users, 1) AS violations",
        )
    )
