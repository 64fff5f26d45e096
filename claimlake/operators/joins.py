"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
It also measures compressed size, which hides hot keys with similar rows. These joins use row counts
instead, and also handle previously aggregated or joined inputs and keys with a high fan-out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.sizing import is_broadcast_by_default
from claimlake.session import get_shuffle_partitions

# Lookup tables up to this in-memory size are broadcast.
MAX_BROADCAST_BYTES = 32 * 2**20

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SALTS_PER_PARTITION = 8

# Maps the hash of each hot key to its sampled row count.
HotKeys = dict[int, int]

# A book reuses one DataFrame per table, so each of its key columns is sampled only once.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys]] = (
    WeakKeyDictionary()
)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would each fill at least half a shuffle partition (at most two per partition).

    Sampling only affects how a join is distributed. Keys that it misses are still joined in full.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    cache = _hot_keys_cache.setdefault(rows, {})
    cache_key = (num_partitions, *keys)
    if cache_key not in cache:
        sample = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=1)
        counts = (
            sample.selectExpr(f"{_key_hash(keys)} AS key_hash")
            .rollup("key_hash")
            .count()
        )
        # The rollup total sorts first, and at most 2 * num_partitions keys can reach the threshold.
        hot_key_counts = (
            counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
            .orderBy(F.desc("count"))
            .limit(2 * num_partitions + 1)
            .selectExpr("*", f"max(count) OVER () / {2 * num_partitions} AS bar")
            .filter("count >= bar AND key_hash IS NOT NULL")
        )
        cache[cache_key] = dict(hot_key_counts.drop("bar").collect())
    return cache[cache_key]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str | None = None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the left side's hot keys to distribute their rows across tasks.

    Only right-side rows with a hot key are replicated. Falls back to a plain join if there are no
    hot keys or the right side is small enough to broadcast.

    Args:
        row_id: a column that uniquely identifies left rows. If omitted, all columns are hashed.
        sampled: an upstream table of ``left`` to sample instead, if hot keys are cheaper to find.
    """
    return salted_joins(left, [right], keys, how, row_id=row_id, sampled=sampled)


def salted_joins(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str | None = None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Apply ``salted_join`` to each right side, reusing the salt so ``left`` is shuffled once."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unmatched right rows would be repeated in a {how} join")
    for right in right_dfs:
        _require_same_types(left, right, keys)
    hot_keys = {}
    if not all(map(is_broadcast_by_default, right_dfs)):
        hot_keys = find_hot_keys(left if sampled is None else sampled, keys)
    return _join_with_salt(left, right_dfs, keys, how, hot_keys, {}, row_id)


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting each hot key on the side with more of its rows."""
    _require_same_types(left, right, keys)
    left_counts = find_hot_keys(left, keys)
    right_counts = find_hot_keys(right, keys)
    left_hot_keys = {
        key: count
        for key, count in left_counts.items()
        if count >= right_counts.get(key, 0)
    }
    right_hot_keys = {
        key: count for key, count in right_counts.items() if key not in left_hot_keys
    }
    return _join_with_salt(left, [right], keys, "inner", left_hot_keys, right_hot_keys)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialised lookup table that is usually, but not always, small.

    If its estimated size is at most ``MAX_BROADCAST_BYTES``, it is broadcast to avoid shuffling
    ``rows``. Otherwise a salted join is used.
    """
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of rows of numbers, strings and numeric arrays, at 8 bytes per value."""
    size_exprs = [str(8 * (1 + len(rows.columns)))]
    for name, sql_type in rows.dtypes:
        if sql_type == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif sql_type.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size(`{name}`), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"Both sides must hold {keys} in the same types, so that they hash alike"
        )


def _join_with_salt(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    left_id: str | None = None,
) -> DataFrame:
    """Join by salting each hot key's rows on one side and replicating them per salt on the other.

    Salts are hashes rather than random numbers, so a retried task sends each row to the same
    partition. For rows with no identifier, the partition id is hashed to separate exact duplicates.
    """
    if not left_hot_keys and not right_hot_keys:
        return reduce(
            lambda rows, right: rows.join(right, list(keys), how), right_dfs, left
        )
    hot_row_count = sum([*left_hot_keys.values(), *right_hot_keys.values()])
    rows_per_salt = hot_row_count / (
        _SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    )

    def build_salt_count_sql(hot_keys: HotKeys) -> str:
        """Build SQL for each key's salt count. Powers of two keep the number of IN checks low."""
        keys_by_salt_count = defaultdict(list)
        for key_hash, row_count in hot_keys.items():
            keys_by_salt_count[
                2 ** int(row_count / max(1, rows_per_salt)).bit_length()
            ].append(str(key_hash))
        cases = " ".join(
            f"WHEN {_key_hash(keys)} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in keys_by_salt_count.items()
        )
        return f"CASE {cases} ELSE 1 END"

    def add_salt(
        rows: DataFrame,
        salted_keys: HotKeys,
        replicated_keys: HotKeys,
        row_id: str | None,
    ) -> DataFrame:
        hash_input = row_id or ", ".join(
            [*_hashable_columns(rows), "spark_partition_id()"]
        )
        salt = (
            f"pmod(hash({hash_input}), {build_salt_count_sql(salted_keys)})"
            if salted_keys
            else "0"
        )
        rows = rows.selectExpr("*", f"{salt} AS _salt")
        if replicated_keys:
            salt_range = (
                f"sequence(_salt, _salt + {build_salt_count_sql(replicated_keys)} - 1)"
            )
            rows = rows.withColumn("_salt", F.explode(F.expr(salt_range)))
        return rows

    left = add_salt(left, left_hot_keys, right_hot_keys, left_id)
    for right in right_dfs:
        left = left.join(
            add_salt(right, right_hot_keys, left_hot_keys, None), [*keys, "_salt"], how
        )
    return left.drop("_salt")


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return SQL for each column. Spark cannot hash maps or variants, so cast those to string."""
    return [
        (
            f"string(`{name}`)"
            if "map<" in sql_type or "variant" in sql_type
            else f"`{name}`"
        )
        for name, sql_type in rows.dtypes
    ]


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
