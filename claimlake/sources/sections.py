"""Parse a reorganized table's ``section=<label>`` partition folders and prune them by month."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = "section"

# Special partition values. All others are months in yyyy-MM format.
WHOLE_TABLE, UNMATCHED = "all", "unmatched"


def section_of(folder: str) -> str | None:
    """Return the folder's partition value, or None if it is not a ``section`` partition."""
    match = re.search(f"/{SECTION}=([^/]+)$", folder)
    return match and match[1]


def section_label_column() -> Column:
    """Return a column that extracts the partition value from each row's input file path."""
    return F.regexp_extract(F.input_file_name(), f"/{SECTION}=([^/]+)/[^/]+$", 1)


def prune_folders_by_month(
    folders: list[str], start_date: date, end_date: date, incident_folders: list[str]
) -> list[str]:
    """Return the folders that may contain rows for the given inclusive range of incident months.

    Unmatched claims are needed only if incidents have been added since the table was partitioned.
    """
    has_new_incidents = not all(map(section_of, incident_folders))

    def should_scan(section: str | None) -> bool:
        if section == UNMATCHED:
            return has_new_incidents
        return (
            section in (None, WHOLE_TABLE)
            or str(start_date)[:7] <= section <= str(end_date)[:7]
        )

    return [folder for folder in folders if should_scan(section_of(folder))]
