"""Command-line options that map to report parameters."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import Any

from claimlake.errors import JobError
from claimlake.operators.slicing import Between, get_source_table
from claimlake.plans.publishing import Report
from claimlake.plans.thresholds import read_thresholds
from claimlake.schema import WAREHOUSE_FIELDS
from claimlake.sources.warehouse import Warehouse

# Maps repeatable options to the parameter name used by reports that accept a single value.
_SINGULAR_NAMES = {"states": "state", "coverage_tiers": "coverage_tier"}


def month(value: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    return date.fromisoformat(f"{value}-01")


def slicer(option: str) -> tuple[str, list[Any] | Between]:
    """``attribute=a,b`` keeps the listed values, and ``attribute=low..high`` a range."""
    attribute, _, values = option.partition("=")
    try:
        get_source_table(attribute)
        if ".." in values:
            low, high = (_read(attribute, value) for value in values.split(".."))
            return attribute, Between(low, high)
        return attribute, [_read(attribute, value) for value in values.split(",")]
    except (ValueError, KeyError, InvalidOperation) as error:
        raise ArgumentTypeError(f"cannot read {option!r}: {error}") from None


def add_selection_options(parser: ArgumentParser) -> None:
    """Add options for states, severities, coverage tiers and thresholds."""
    for flag, name in (
        ("state", "states"),
        ("severity", "severities"),
        ("tier", "coverage_tiers"),
    ):
        parser.add_argument(
            f"--{flag}", dest=name, action="append", help="may be repeated"
        )
    add_thresholds_option(parser)


def add_thresholds_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--derived-thresholds",
        action="store_true",
        help="rate by the stored thresholds",
    )


def add_report_options(parser: ArgumentParser) -> None:
    add_selection_options(parser)
    parser.add_argument(
        "--period",
        dest="periods",
        action="append",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="a range of incident dates; may be repeated",
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="the first incident date"
    )
    parser.add_argument(
        "--limit", type=int, help="the number of rows at the head of the report"
    )
    parser.add_argument(
        "--by", action="append", help="an attribute to group by; may be repeated"
    )
    parser.add_argument(
        "--slice", dest="slicers", action="append", type=slicer, help=slicer.__doc__
    )


def build_report_arguments(
    report: Report, args: Namespace, warehouse: Warehouse
) -> dict[str, Any]:
    """Convert CLI options to report keyword arguments, raising on unsupported options."""
    option_names = (
        "states",
        "severities",
        "coverage_tiers",
        "periods",
        "since",
        "limit",
        "by",
    )
    kwargs = {
        name: getattr(args, name)
        for name in option_names
        if getattr(args, name) is not None
    }
    if args.slicers:
        kwargs["slicers"] = dict(args.slicers)
    if args.derived_thresholds:
        kwargs["thresholds"] = read_thresholds(warehouse)
    report_params = inspect.signature(report).parameters
    for plural, singular in _SINGULAR_NAMES.items():
        if singular in report_params and len(kwargs.get(plural, ())) == 1:
            (kwargs[singular],) = kwargs.pop(plural)
    if unsupported := sorted(kwargs.keys() - report_params.keys()):
        raise JobError(
            f"{report.__name__} cannot take the given {' and '.join(unsupported)}"
        )
    return kwargs


def _read(attribute: str, value: str) -> Any:
    if attribute == "claim_month":
        return month(value)
    field = WAREHOUSE_FIELDS[attribute]
    parsers = {
        "string": str,
        "boolean": {"true": True, "false": False}.__getitem__,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    return parsers.get(field.type, Decimal if field.is_money else int)(value)
