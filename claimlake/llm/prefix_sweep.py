"""A sort-merge range join that matches keys to their prefixes.

In byte order, keys with prefix ``p`` form the interval from ``p`` up to ``p + 0xFF`` (0xFF never
occurs in UTF-8). Any two such intervals are disjoint or nested, so a sweep over the sorted keys and
interval endpoints can track the open intervals on a stack. The stack depth is a running sum, and
each slot holds the interval most recently opened at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.operators.ranges import RangeBounds

# Any value is a valid range boundary, so long keys are truncated when sampling boundaries.
_RANGE_BOUNDARY_BYTES = 512


def with_prefix_stack(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``entry`` of each prefix matching a point's ``key``, shortest first.

    Both sides are range-partitioned on the same boundaries and shuffled once; neither is broadcast.
    Duplicate keys can span partitions, and each interval is replicated to every one it overlaps.

    Args:
        points: materialized rows with a non-null string ``key``.
        prefixes: materialized rows with a unique string ``key`` and an ``entry`` of any type.
    """
    key = F.col("key").cast("binary")
    salt = F.hash(*points.columns)
    all_keys = points.select(key, salt.alias("tie")).union(
        prefixes.select(key, F.lit(0))
    )
    bounds = RangeBounds.of(
        all_keys, _sort_key(F.substring("key", 1, _RANGE_BOUNDARY_BYTES), F.col("tie"))
    )
    interval_events = _build_interval_events(prefixes, bounds)
    max_depth = _with_depth(interval_events, bounds).agg(F.max("depth")).first()[0] or 1
    point_events = points.select(
        bounds.run_of(_sort_key(key, salt)).alias("run"),
        key,
        F.lit(0).alias("step"),
        F.struct("*").alias("point"),
    )
    slots = [
        F.last(F.when(F.col("depth") == level, F.col("entry")), ignorenulls=True).over(
            _sweep_window()
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        _with_depth(
            interval_events.unionByName(point_events, allowMissingColumns=True), bounds
        )
        .withColumn("stack", F.slice(F.array(*slots), 1, F.col("depth")))
        .filter("step = 0")
        .select("point.*", "stack")
    )


def _build_interval_events(prefixes: DataFrame, bounds: RangeBounds) -> DataFrame:
    """Emit a push (``step`` 1, with the entry) and pop (-1) per partition an interval overlaps."""
    low = F.col("key").cast("binary")
    high = F.concat(low, F.lit(b"\xff"))
    first_run, last_run = (
        bounds.run_of(_sort_key(key, F.lit(-(2**31)))) for key in (low, high)
    )
    overlaps = prefixes.select(
        F.explode(F.sequence(first_run, last_run)).alias("run"),
        low.alias("low"),
        high.alias("high"),
        "entry",
    )
    return overlaps.selectExpr(
        "run", "stack(2, low, 1, entry, high, -1) AS (key, step, entry)"
    )


def _with_depth(events: DataFrame, bounds: RangeBounds) -> DataFrame:
    depth = F.sum("step").over(_sweep_window()).cast("int")
    return events.repartitionById(bounds.runs, "run").withColumn("depth", depth)


def _sweep_window() -> WindowSpec:
    """Return the cumulative sweep window. Interval starts sort before points with the same key."""
    window = Window.partitionBy("run").orderBy("key", F.desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _sort_key(key: Column, tiebreaker: Column) -> Column:
    return F.struct(key.alias("key"), tiebreaker.alias("tie"))
