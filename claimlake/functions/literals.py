"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime


def text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def text_list(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def timestamp(value: datetime) -> str:
    """Return a literal for the wall-clock time of ``value``, regardless of session time zone."""
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression returning the label of the first true condition, otherwise null."""
    branches = (
        f"WHEN {condition} THEN {text(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {' '.join(branches)} END"
