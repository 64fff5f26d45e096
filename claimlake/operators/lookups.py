"""Look up the rows of a large table that are referenced by a small batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import lookup_join
from claimlake.sources.scratch import materialize

# Bucket the batch's keys into about 2 ** 7 ranges, which are cheap to push down to Parquet.
_RANGE_BITS = 7


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose bigint ``key`` occurs in ``batch``.

    Key range predicates are pushed down to the scan, so a table sorted by its key skips files, row
    groups and pages outside those ranges. The scanned rows are not shuffled unless the batch has
    too many keys to broadcast.
    """
    keys = materialize(batch.select(key).dropna().distinct())
    min_key, max_key = keys.select(F.min(key), F.max(key)).first()
    if min_key is None:
        return table.limit(0)
    shift = max(0, (max_key - min_key).bit_length() - _RANGE_BITS)
    ranges = (
        keys.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    range_predicate = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}" for _, low, high in ranges
    )
    return lookup_join(table.filter(range_predicate), keys, [key], "left_semi")
