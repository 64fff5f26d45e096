"""Test that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from claimlake.operators import joins
from claimlake.operators.joins import (
    fan_out_join,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from claimlake.session import overriding
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def _as_if_large(spark):
    with overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 1 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 101 > 0 THEN id % 500 END"
    return spark.range(20_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "id AS fact"
    )


@pytest.fixture
def labels(spark):
    rows = [(key, f"label {key}") for key in range(400)] + [
        (1, "again"),
        (None, "no key"),
    ]
    return create_df(spark, "key bigint, label string", rows)


def get_max_partition_fraction(df):
    partition_sizes = collect_sorted_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "extra", ["struct(map('tag', fact))", "parse_json(string(fact))"]
)
def test_salted_join_distributes_rows_differing_only_in_map_or_variant(
    facts, labels, extra
):
    joined_df = salted_join(
        facts.selectExpr("key", f"{extra} AS extra"), labels, ["key"]
    )
    assert joined_df.count() == facts.join(labels, "key").count()
    assert get_max_partition_fraction(joined_df) < 0.3


def test_find_hot_keys_returns_only_frequent_keys(facts):
    assert len(find_hot_keys(facts, ["key"])) == 1
    assert find_hot_keys(facts, ["fact"]) == {}


def test_salted_join_distributes_many_hot_keys(spark):
    facts_df = spark.range(600_000, numPartitions=4).selectExpr(
        "id % 150 AS key", "id AS fact"
    )
    lookup_df = spark.range(150).selectExpr("id AS key")
    with overriding(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(find_hot_keys(facts_df, ["key"])) == 150
        key_partitions_df = salted_join(facts_df, lookup_df, ["key"]).selectExpr(
            "key", "spark_partition_id() AS task"
        )
        assert (
            min(
                collect_sorted_values(
                    key_partitions_df.distinct().groupBy("key").count(), "count"
                )
            )
            > 1
        )


def test_hot_keys_are_cached_per_table_and_join_key(facts):
    assert find_hot_keys(facts, ["key"]) is find_hot_keys(facts, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, labels, how):
    expected = collect_sorted_rows(facts.join(labels, "key", how))
    assert collect_sorted_rows(salted_join(facts, labels, ["key"], how)) == expected


def test_salted_join_reduces_partition_skew(facts, labels):
    assert get_max_partition_fraction(facts.join(labels, "key")) > 0.5
    assert get_max_partition_fraction(salted_join(facts, labels, ["key"])) < 0.25


def test_fan_out_join_handles_right_side_skew(facts, labels):
    joined_df = fan_out_join(labels, facts, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        labels.join(facts, "key")
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_lookup_join_broadcasts_only_small_tables(facts, labels, monkeypatch):
    broadcast_join_df = lookup_join(facts, labels, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    shuffle_join_df = lookup_join(facts, labels, ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert (
        collect_sorted_rows(shuffle_join_df)
        == collect_sorted_rows(broadcast_join_df)
        == collect_sorted_rows(facts.join(labels, "key"))
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts, labels):
    with pytest.raises(ValueError, match="repeated"):
        salted_join(facts, labels, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(facts, labels.selectExpr("int(key) AS key"), ["key"])
