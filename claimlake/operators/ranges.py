"""Fixed boundaries for range-partitioning a table by a sort key.

Spark's range partitioner resamples its boundaries on every execution and does not expose them.
These are sampled once, so a row's partition is known before any shuffle and is stable across plans
and retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.session import get_shuffle_partitions

_SAMPLED_KEYS_PER_RUN = 100


@dataclass(frozen=True)
class RangeBounds:
    """Boundaries for ``runs`` range partitions.

    ``points`` is a constant, ascending array of fewer than ``runs`` boundary keys.
    """

    points: Column
    runs: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, size_col: str | None = None) -> RangeBounds:
        """Compute boundaries that balance shuffle partitions by row count, or by ``size_col``.

        ``df`` should be materialized. The sample size scales with the number of partitions.
        Sampling only affects balance: any boundaries give the same results.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        weight = F.col(size_col) if size_col else F.lit(1)
        probability = weight * (
            _SAMPLED_KEYS_PER_RUN
            * num_partitions
            / (df.agg(F.sum(weight)).first()[0] or 1)
        )
        sample_df = df.filter(F.rand(seed=1) < probability).select(key.alias("key"))
        is_boundary = f"i * {num_partitions}L div size(keys) > (i - 1) * {num_partitions}L div size(keys)"
        bounds_df = sample_df.agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        ).selectExpr(f"filter(keys, (key, i) -> i > 0 AND {is_boundary}) AS points")
        bounds_json = bounds_df.select(F.to_json("points")).collect()[0][0]
        points = F.from_json(F.lit(bounds_json), bounds_df.schema["points"].dataType)
        return cls(F.sort_array(points), num_partitions)

    def run_of(self, key: Column) -> Column:
        """Find the key's partition ID, the number of boundaries below it, by binary search."""

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.points, index + step - 1) < key, index + step
            ).otherwise(index)

        steps = [2**power for power in reversed(range(self.runs.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def ends_run(self, key: Column, partition_id: Column) -> Column:
        """Check whether the key equals its partition's upper bound, as every hot key does."""
        return F.get(self.points, partition_id).eqNullSafe(key)
