"""Monthly time series helpers. With one row per month, windows over a whole series stay small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlake.functions.arithmetic import ratio, widen_count


def month_window(series_cols: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL window clause partitioned by ``series_cols`` and ordered by month."""
    partition_clause = f"PARTITION BY {', '.join(series_cols)}" if series_cols else ""
    return f"OVER ({partition_clause} ORDER BY claim_month {frame})"


def moving_average(count_col: str, months: int) -> str:
    """Build SQL for a trailing average over up to ``months`` rows, including the current row."""
    if months < 1:
        raise ValueError(f"A moving average spans at least one month, got {months}")
    window = month_window(frame=f"ROWS {months - 1} PRECEDING")
    return ratio(
        widen_count(f"sum({count_col}) {window}"), f"count(*) {window}", precision=18
    )


def year_to_date(count_col: str, series_cols: Sequence[str] = ()) -> str:
    """Build SQL for the calendar year-to-date sum of ``count_col``."""
    return f"sum({count_col}) {month_window([*series_cols, 'year(claim_month)'])}"


def fill_calendar(
    monthly_df: DataFrame, count_cols: Sequence[str], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing months so that every series covers the full date range of the input.

    Added months have 0 in ``count_cols``. Each row is exploded to cover the gap after it, so the
    input is computed once and no calendar table join is needed.
    """
    window = month_window(series_cols)
    is_first = f"lag(claim_month) {window} IS NULL"
    gap_end = f"add_months(lead(claim_month) {window}, -1)"
    return (
        monthly_df.selectExpr(
            "*",
            f"IF({is_first}, min(claim_month) OVER (), claim_month) AS _from",
            f"coalesce({gap_end}, max(claim_month) OVER ()) AS _to",
        )
        .selectExpr("*", "explode(sequence(_from, _to, INTERVAL 1 MONTH)) AS _month")
        .selectExpr(
            *series_cols,
            "_month",
            *(
                f"IF(_month = claim_month, {column}, 0) AS {column}"
                for column in count_cols
            ),
        )
        .withColumnRenamed("_month", "claim_month")
    )
