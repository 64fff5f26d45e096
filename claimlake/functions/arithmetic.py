"""Exact means and percentages, rounded once to two decimal places, half away from zero.

With doubles, 23 of 160 rounds to 14.37 percent rather than 14.38, and decimal division rounds to
its own scale before ``round`` is applied. Integer division avoids both problems.
"""

from __future__ import annotations


def widen_count(count: str) -> str:
    """Cast a row count to a type that can be multiplied by another count without overflowing."""
    return f"CAST({count} AS DECIMAL(16,0))"


def ratio(numerator: str, denominator: str, precision: int) -> str:
    """Return the quotient as ``decimal(precision, 2)``, or null if the denominator is 0.

    The denominator must be non-negative.
    """
    num, denom = f"({numerator})", f"({denominator})"
    hundredths = (
        f"(200 * {num} + IF({num} < 0, -{denom}, {denom})) DIV nullif(2 * {denom}, 0)"
    )
    return f"CAST(({hundredths}) * 0.01 AS DECIMAL({precision},2))"


def percent(count: str, total: str, precision: int = 5) -> str:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(f"100 * {widen_count(count)}", total, precision)


def percent_change(current: str, prior: str) -> str:
    """Return the percent change in a count, or null if the prior count is 0 or null."""
    return percent(f"{current} - {prior}", prior, precision=18)


def rate_diff_numerator(
    count: str, total: str, other_count: str, other_total: str
) -> str:
    """Return an integer with the same sign as ``count / total - other_count / other_total``."""
    return f"({widen_count(count)} * {widen_count(other_total)} - {widen_count(other_count)} * {widen_count(total)})"


def rate_diff_pp(count: str, total: str, other_count: str, other_total: str) -> str:
    """Return the percentage-point difference of two unrounded rates, null if either total is 0."""
    numerator = rate_diff_numerator(count, total, other_count, other_total)
    return ratio(
        f"100 * {numerator}",
        f"{widen_count(total)} * {widen_count(other_total)}",
        precision=5,
    )


def rate_sort_key(count: str, total: str) -> str:
    """Build a sort key that preserves the exact order of the unrounded rates, including ties.

    The key holds the first 36 decimal places, enough to distinguish any two ratios of counts.
    """
    scaled_count = f"({widen_count(count)} * {10**18})"
    remainder = widen_count(f"{scaled_count} % nullif({total}, 0)")
    return (
        f"named_struct('high', {scaled_count} DIV nullif({total}, 0), "
        f"'low', ({remainder} * {10**18}) DIV nullif({total}, 0))"
    )
