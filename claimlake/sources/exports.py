"""Read CSV exports, which may have inconsistent headers and malformed lines.

Exports are represented as a table of lines: ``source_file``, ``line_no`` and ``line_text``. The
first line of a file is its header, and the remaining non-empty lines are data lines. Each line is
one RFC 4180 record, so large files can be read in parallel. A data line is malformed if its quoting
is invalid or it has more cells than its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.literals import first_matching_label, text, text_list
from claimlake.functions.parsing import parse_cell, parse_value, split_cells
from claimlake.operators.joins import lookup_join
from claimlake.operators.sizing import repartition_for_parallelism
from claimlake.schema import (
    EXPORT_COLUMN,
    FEED_FIELDS,
    FEED_LINES,
    FLAT_COLUMNS,
    HEADER_ALIASES,
    STAGING,
)
from claimlake.sources.scratch import materialize

MALFORMED = "line is malformed"

_IS_DATA = "line_no > header_line AND line_text <> ''"
_IS_MALFORMED = "cells IS NULL OR size(cells) > column_count"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV file, folder or glob at ``path`` as numbered lines.

    A path ending in ``.parquet`` contains exports that were archived as a table of lines.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(FEED_LINES.ddl).parquet(path)
    # A task sees only its own file block, so lines are numbered per block and then offset.
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    block_offsets = (
        lines.groupBy("source_file", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .selectExpr(
            "source_file",
            "block",
            "sum(size) OVER (PARTITION BY source_file ORDER BY block) - last_serial AS shift",
        )
    )
    return lookup_join(
        lines, materialize(block_offsets), ["source_file", "block"]
    ).selectExpr("source_file", "serial + shift AS line_no", "line_text")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, raw ``header`` cells and canonical column ``names``."""
    # An upper bound on the header line number lets the scan skip the text of most other lines.
    first_lines = lines.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    max_header_line = first_lines.selectExpr("coalesce(max(line_no), 0)").first()[0]
    alias_cases = " ".join(
        f"WHEN {text(alias)} THEN {text(name)}"
        for alias, name in HEADER_ALIASES.items()
    )
    return (
        lines.filter(f"line_no <= {max_header_line}")
        .groupBy("source_file")
        .agg(
            F.min("line_no").alias("header_line"),
            F.expr("nullif(min_by(line_text, line_no), '')").alias("line_text"),
        )
        .selectExpr(
            "source_file",
            "header_line",
            f"coalesce({split_cells('line_text')}, array()) AS header",
        )
        .selectExpr(
            "*",
            f"transform(header, name -> CASE name {alias_cases} ELSE name END) AS names",
        )
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse data lines into feed columns, matching cells by header name.

    Absent cells, missing-value tokens and unparseable numbers become null. A malformed line gets a
    ``reject_reason`` and all-null values.
    """
    index_expr = "int(array_position(names, name)) - 1"
    indices_expr = (
        f"transform(array({text_list(FLAT_COLUMNS)}), name -> {index_expr}) AS places"
    )
    cell_exprs = [
        f"get(cells, places[{index}]) AS {name}"
        for index, name in enumerate(FLAT_COLUMNS)
    ]
    value_exprs = [
        f"{parse_cell(field.name, field.type)} AS {field.name}" for field in FEED_FIELDS
    ]
    return (
        _split_data_lines(lines, indices_expr)
        .withColumn("cells", F.expr(f"IF({_IS_MALFORMED}, NULL, cells)"))
        .withColumn(
            "reject_reason", F.expr(first_matching_label({MALFORMED: "cells IS NULL"}))
        )
        .selectExpr(*FEED_LINES.columns, "reject_reason", *cell_exprs)
        .selectExpr(*FEED_LINES.columns, "reject_reason", *value_exprs)
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse data lines into staging columns by position, ignoring header names.

    Only empty cells count as null. A line that violates the staging schema gets a
    ``reject_reason``.
    """
    num_columns = len(STAGING.fields)
    reject_conditions = {
        MALFORMED: _IS_MALFORMED,
        f"line does not have {num_columns} cells": f"size(cells) <> {num_columns}",
    }
    value_exprs = []
    for index, field in enumerate(STAGING.fields):
        cell = f"get(cells, {index})"
        value_exprs.append(
            f"IF({cell} = '', NULL, {parse_value(cell, field.type)}) AS {field.name}"
        )
        if field.type != "string":
            reject_conditions[f"{field.name} is unreadable"] = (
                f"{field.name} IS NULL AND {cell} <> ''"
            )
        elif field.length:
            reject_conditions[f"{field.name} is too long"] = (
                f"length({field.name}) > {field.length}"
            )
    return (
        _split_data_lines(lines)
        .selectExpr("*", *value_exprs)
        .withColumn("reject_reason", F.expr(first_matching_label(reject_conditions)))
        .select(*FEED_LINES.columns, "reject_reason", *STAGING.columns)
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Count each file's data, malformed and short lines, and compare its header to the standard."""
    export_names = {name: alias for alias, name in HEADER_ALIASES.items()}
    standard_header = text_list(export_names.get(name, name) for name in FLAT_COLUMNS)
    return (
        _join_header_metadata(
            lines,
            f"array_contains(header, {text(EXPORT_COLUMN)}) AS has_export_column",
            f"slice(header, 1, {len(FLAT_COLUMNS)}) = array({standard_header}) AS standard_order",
        )
        .selectExpr(
            "*", f"{_IS_DATA} AS is_data", f"{split_cells('line_text')} AS cells"
        )
        .groupBy("source_file", "column_count")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.expr(f"count_if(is_data AND ({_IS_MALFORMED})) AS malformed_lines"),
            F.expr(
                "count_if(is_data AND array_size(cells) < column_count) AS short_lines"
            ),
            F.bool_or("has_export_column").alias("has_export_column"),
            F.bool_or("standard_order").alias("standard_order"),
        )
    )


def _join_header_metadata(lines: DataFrame, *header_exprs: str) -> DataFrame:
    """Join each line to fixed-size metadata about its file's header."""
    metadata = parse_headers(lines).selectExpr(
        "source_file", "header_line", "size(header) AS column_count", *header_exprs
    )
    return lookup_join(
        repartition_for_parallelism(lines), materialize(metadata), ["source_file"]
    )


def _split_data_lines(lines: DataFrame, *header_exprs: str) -> DataFrame:
    data_lines = _join_header_metadata(lines, *header_exprs).filter(_IS_DATA)
    return data_lines.selectExpr("*", f"{split_cells('line_text')} AS cells")
