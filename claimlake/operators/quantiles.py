"""Compute exact percentiles and ntiles without a global sort.

Spark's exact ``percentile`` sends every distinct value to one task, and ``ntile`` sends every row.
Both only need the values at a few ranks, which iterative histograms can find: each pass bins the
rows in a range and keeps the bins that contain a target rank, until each bin holds a single value.
A pass scans only the key columns, shuffles only bin counts and returns one row per target rank.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimlake.operators.joins import lookup_join
from claimlake.operators.ordering import running_total
from claimlake.sources.scratch import materialize

# Each pass narrows a range by a factor of 2 ** 16, so a 64-bit column takes at most four passes.
_BIN_BITS = 16


@dataclass(frozen=True)
class _Range:
    """A contiguous range of rows in sort order, with the min and max of each key column."""

    before: int
    size: int
    lows: tuple[int, ...]
    highs: tuple[int, ...]

    @classmethod
    def from_row(cls, row: Row) -> _Range:
        return cls(row.before, row.size, tuple(row.lows), tuple(row.highs))

    def membership(self, columns: Sequence[str]) -> str:
        bounds = zip(columns, self.lows, self.highs)
        return " AND ".join(
            f"{name} >= {low} AND {name} <= {high}" for name, low, high in bounds
        )

    def bin(self, columns: Sequence[str]) -> str:
        """Build SQL that assigns equal-width bins on the first non-constant column."""
        bounds = zip(columns, self.lows, self.highs)
        name, span = next(
            (name, high - low) for name, low, high in bounds if low < high
        )
        return f"shiftright({name}, {max(0, span.bit_length() - _BIN_BITS)})"


class OrderStatistics:
    """Looks up rows by rank in a table of non-null bigint columns, ordered by all columns."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df
        self._extent = [
            F.count("*").alias("size"),
            F.array(*map(F.min, keys_df.columns)).alias("lows"),
            F.array(*map(F.max, keys_df.columns)).alias("highs"),
        ]
        self._whole = _Range.from_row(
            keys_df.agg(F.expr("0 AS before"), *self._extent).first()
        )

    @property
    def count(self) -> int:
        return self._whole.size

    def at(self, ranks: Collection[int]) -> dict[int, tuple[int, ...]]:
        """Return the row at each of the given 1-based ranks."""
        if not all(1 <= rank <= self.count for rank in ranks):
            raise ValueError(
                f"Ranks must lie between 1 and {self.count}, got {sorted(ranks)}"
            )
        ranges = dict.fromkeys(ranks, self._whole)
        while unresolved := {
            rank: span for rank, span in ranges.items() if span.lows != span.highs
        }:
            ranges |= self._narrow(unresolved)
        return {rank: span.lows for rank, span in ranges.items()}

    def _narrow(self, ranges: dict[int, _Range]) -> dict[int, _Range]:
        columns = self._keys.columns
        when_clauses = " ".join(
            f"WHEN {span.membership(columns)} "
            f"THEN named_struct('start', {span.before}L, 'bin', {span.bin(columns)})"
            for span in dict.fromkeys(ranges.values())
        )
        bins_df = (
            self._keys.selectExpr("*", f"CASE {when_clauses} END AS _place")
            .filter("_place.start IS NOT NULL")
            .groupBy("_place.start", "_place.bin")
            .agg(*self._extent)
            .selectExpr(
                "*",
                "start + sum(size) OVER (PARTITION BY start ORDER BY bin) - size AS before",
            )
            .selectExpr("*", f"explode(array({', '.join(map(str, ranges))})) AS wanted")
            .filter("wanted > before AND wanted <= before + size")
        )
        return {row.wanted: _Range.from_row(row) for row in bins_df.collect()}


def to_cents(amount_col: str) -> str:
    """Build SQL that converts a two-decimal amount to integer cents, preserving sort order."""
    return f"CAST({amount_col} * 100 AS BIGINT)"


def exact_percentiles(
    df: DataFrame, amount_col: str, percents: Sequence[int]
) -> list[Decimal | None]:
    """Return linearly interpolated percentiles (0 to 100), each None if there are no values."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"Percentiles must lie between 0 and 100, got {percents}")
    cents_df = df.filter(f"{amount_col} IS NOT NULL").selectExpr(
        f"{to_cents(amount_col)} AS cents"
    )
    stats = OrderStatistics(cents_df)
    if not stats.count:
        return [None] * len(percents)
    ranks = [1 + Decimal(percent) * (stats.count - 1) / 100 for percent in percents]
    values_by_rank = stats.at({*map(math.floor, ranks), *map(math.ceil, ranks)})

    def interpolate(rank: Decimal) -> Decimal:
        (lower,), (upper,) = (
            values_by_rank[math.floor(rank)],
            values_by_rank[math.ceil(rank)],
        )
        return (lower + (upper - lower) * (rank % 1)) / 100

    return [interpolate(rank) for rank in ranks]


def with_median_shares(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``median_share``, which sums to the exact interpolated median of each group.

    A single cumulative count spans all groups, so a large group is spread across many tasks.

    Args:
        counts_df: a materialized frequency table of ``value_col`` per group, without nulls.
    """
    sizes_df = materialize(
        counts_df.groupBy(*group_cols).agg(F.sum(count_col).alias("_size"))
    )
    ends_df = materialize(running_total(sizes_df, group_cols, "_size", "_group_end"))
    cumulative_df = lookup_join(
        running_total(counts_df, [*group_cols, value_col], count_col, "_end"),
        ends_df,
        group_cols,
    )
    median_ranks = [
        f"_group_end - _size + (_size + {offset}) div 2" for offset in (1, 2)
    ]
    match_count = " + ".join(
        f"int({rank} > _end - {count_col} AND {rank} <= _end)" for rank in median_ranks
    )
    return cumulative_df.selectExpr(
        *counts_df.columns, f"{value_col} * 0.5 * ({match_count}) AS median_share"
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add the equivalent of ``ntile``: near-equal tiles 1 to ``num_tiles``, larger tiles first.

    ``order_by`` holds bigint expressions that together uniquely identify a row. Tiles are assigned
    by comparing each row with the tile boundaries, so the rows themselves are never shuffled.
    """
    if num_tiles < 1:
        raise ValueError(f"There must be at least one tile, got {num_tiles}")
    stats = OrderStatistics(
        df.selectExpr(*(f"{key} AS key_{i}" for i, key in enumerate(order_by)))
    )
    tile_size, remainder = divmod(stats.count, num_tiles)
    end_ranks = [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, stats.count))
    ]
    increments = [
        f"IF({_sorts_after(order_by, bound)}, 1, 0)"
        for bound in stats.at(end_ranks).values()
    ]
    return df.selectExpr("*", f"{' + '.join(['1', *increments])} AS {output_col}")


def _sorts_after(order_by: Sequence[str], values: Sequence[int]) -> str:
    if not order_by:
        return "false"
    tiebreaker = _sorts_after(order_by[1:], values[1:])
    return f"IF({order_by[0]} = {values[0]}, {tiebreaker}, {order_by[0]} > {values[0]})"
