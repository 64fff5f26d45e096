"""Strict parsing of CSV lines and cells.

Spark's CSV reader and casts are permissive: they repair malformed quoting, trim whitespace and
accept ``1e3`` or ``2017-1-5``. Loads must detect such input, so the valid formats are defined here.
"""

from __future__ import annotations

from claimlake.functions.literals import text_list

# Missing-value markers written by spreadsheets and data tools, matched against the entire cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One RFC 4180 cell. Possessive quantifiers keep matching linear and avoid stack overflows.
_CELL_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# The only accepted formats for integers, monetary amounts and dates.
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]{1,4})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(18,4)": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
}


def split_cells(line: str) -> str:
    """Split a line into an array of unquoted cells, or return null if its quoting is malformed."""
    return rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z' THEN transform(
                regexp_extract_all({line} || ',', r'({_CELL_PATTERN}),', 1),
                cell -> IF(
                    startswith(cell, '"'),
                    replace(substr(cell, 2, length(cell) - 2), '""', '"'),
                    cell
                )
            )
        END"""


def parse_value(cell: str, sql_type: str) -> str:
    """Parse a cell as ``sql_type``, or return null if it is malformed or does not fit the type."""
    if sql_type == "string":
        return cell
    return rf"IF({cell} RLIKE r'^{_PATTERNS_BY_TYPE[sql_type]}\z', try_cast({cell} AS {sql_type}), NULL)"


def parse_cell(cell: str, sql_type: str) -> str:
    """Parse a cell like ``parse_value``, also mapping ``MISSING_TOKENS`` to null for strings."""
    if sql_type == "string":
        return f"IF({cell} IN ({text_list(MISSING_TOKENS)}), NULL, {cell})"
    return parse_value(cell, sql_type)
