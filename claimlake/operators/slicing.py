"""Map claim attributes to their source tables and apply slicers (user-selected dashboard filters)."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.measures import INCIDENT_MONTH
from claimlake.schema import CLAIMS, INCIDENTS, TABLES, Table
from claimlake.sources.book import Book

# A column shared by several tables resolves to the table closest to claims, which is listed last.
# So ``policy_number`` comes from the claim, even if its incident references another policy.
_TABLE_BY_ATTRIBUTE = {"claim_month": INCIDENTS} | {
    name: table for table in TABLES for name in table.columns
}


@dataclass(frozen=True)
class Between:
    """A slicer that matches an inclusive range instead of a list of values."""

    low: Any
    high: Any


# The selected values or range for each attribute.
Slicers = Mapping[str, Collection[Any] | Between]


def get_source_table(attribute: str) -> Table:
    """Return the table that an attribute is read from."""
    if attribute not in _TABLE_BY_ATTRIBUTE:
        raise ValueError(f"No warehouse table has the attribute {attribute!r}")
    return _TABLE_BY_ATTRIBUTE[attribute]


def slice_table(book: Book, table: Table, slicers: Slicers | None) -> DataFrame:
    """Filter a table by the slicers on its attributes.

    Date slicers also prune the scan: incidents are filtered to a date range, and both fact tables
    read only the partitions for those months. Claims from other months may already be excluded.
    """
    date_range = _incident_date_range(slicers or {})
    df = (
        book.during(table, *date_range)
        if date_range and table in (INCIDENTS, CLAIMS)
        else book[table]
    )
    if table is INCIDENTS:
        df = (
            df.filter(F.col("incident_date").between(*date_range)) if date_range else df
        )
        df = df.selectExpr("*", f"{INCIDENT_MONTH} AS claim_month")
    table_slicers = {
        name: slicer
        for name, slicer in (slicers or {}).items()
        if get_source_table(name) is table
    }
    return apply_slicers(df, table_slicers)


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Return the rows that match all slicers. ``df`` must have a column for each slicer."""
    for attribute, slicer in slicers.items():
        if isinstance(slicer, str):
            raise TypeError(
                f"The slicer on {attribute} takes a list of values, not one string"
            )
        if isinstance(slicer, Between):
            df = df.filter(F.col(attribute).between(slicer.low, slicer.high))
        else:
            df = df.filter(F.col(attribute).isin(*slicer))
    return df


def _incident_date_range(slicers: Slicers) -> tuple[date, date] | None:
    """Return the selected date range expanded to whole months, or None if no dates are given."""
    for slicer in (
        slicers[name] for name in ("incident_date", "claim_month") if name in slicers
    ):
        dates = [slicer.low, slicer.high] if isinstance(slicer, Between) else slicer
        if dates and all(type(value) is date for value in dates):
            latest = max(dates)
            return min(dates).replace(day=1), latest.replace(
                day=monthrange(latest.year, latest.month)[1]
            )
    return None
