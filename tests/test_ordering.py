"""Test distributed row numbering, ranking and quantiles against plain Python results."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from claimlake.operators.ordering import (
    add_row_numbers,
    rank_within_group,
    running_total,
)
from claimlake.operators.quantiles import OrderStatistics, exact_percentiles, with_ntile
from claimlake.session import overriding
from claimlake.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)

_random = random.Random(7)

# Over half of the rows share one group and one score, so the tied rows span several partitions.
ROWS = [
    (
        (key, "hot", 50)
        if key % 5 < 3
        else (
            key,
            _random.choice(["a", "hot", "z", None]),
            _random.choice([None, *range(40, 60)]),
        )
    )
    for key in _random.sample(range(-2000, 2000), 1500)
]


@pytest.fixture(params=[1, 13], ids="{} input partitions".format)
def rows(spark, request):
    with overriding(spark, LARGE_DATA_CONF):
        yield create_df(
            spark, "id bigint, label string, score bigint", ROWS
        ).repartition(request.param)


def test_row_numbers_are_ordered_and_consecutive(rows):
    expected = [(key, number) for number, (key, *_) in enumerate(sorted(ROWS), 101)]
    assert (
        collect_sorted_rows(
            add_row_numbers(rows, ["id"], "number", after=100), "id", "number"
        )
        == expected
    )


def test_running_total_accumulates_across_partitions(rows):
    sorted_rows = sorted(ROWS)
    totals = accumulate(score or 0 for *_, score in sorted_rows)
    expected = [(key, total) for (key, *_), total in zip(sorted_rows, totals)]
    assert (
        collect_sorted_rows(
            running_total(rows, ["id"], "score", "total"), "id", "total"
        )
        == expected
    )


def test_rank_handles_ties_across_partitions(rows):
    def expected_rank(label, score):
        group_scores = [
            other for _, group, other in ROWS if group == label and other is not None
        ]
        return 1 + sum(score is None or other > score for other in group_scores)

    expected = [
        (key, expected_rank(label, score)) for key, label, score in sorted(ROWS)
    ]
    assert (
        collect_sorted_rows(
            rank_within_group(rows, "label", "score", "rank"), "id", "rank"
        )
        == expected
    )


def test_running_total_and_rank_shuffle_input_once(spark):
    df = materialize(create_df(spark, "id bigint, label string, score bigint", ROWS))
    with overriding(spark, LARGE_DATA_CONF):
        totals_df = running_total(df, ["id"], "score", "total")
        for result_df in (totals_df, rank_within_group(df, "label", "score", "rank")):
            plan_before_broadcast = get_executed_plan(result_df).partition(
                "BroadcastQueryStage"
            )[0]
            assert plan_before_broadcast.count("Exchange") == 1
            assert "from_json" not in plan_before_broadcast


def test_rank_distributes_tied_rows_across_partitions(spark):
    with overriding(spark, LARGE_DATA_CONF):
        tied_df = spark.range(4000).selectExpr("id", "'hot' AS label", "1 AS score")
        ranked_df = rank_within_group(tied_df, "label", "score", "rank")
        by_partition = ranked_df.selectExpr(
            "rank", "spark_partition_id() AS task"
        ).groupBy("rank", "task")
        partition_sizes = collect_sorted_rows(by_partition.count(), "rank", "count")
    assert all(rank == 1 and size <= 1000 for rank, size in partition_sizes)


def test_running_total_and_rank_handle_empty_input(spark):
    empty_df = create_df(spark, "id bigint, label string, score bigint", [])
    assert running_total(empty_df, ["id"], "score", "total").collect() == []
    assert rank_within_group(empty_df, "label", "score", "rank").collect() == []


def test_row_numbering_distributes_tied_rows_across_partitions(spark):
    with overriding(spark, LARGE_DATA_CONF):
        tied_df = spark.range(4000, numPartitions=16).selectExpr("1 AS score")
        numbered_df = add_row_numbers(tied_df, ["score"], "number")
    assert collect_sorted_values(numbered_df, "number") == list(range(1, 4001))
    assert (
        max(pq.read_table(path).num_rows for path in numbered_df.inputFiles()) <= 1000
    )


def test_order_statistics_support_full_bigint_range(spark):
    boundary_values = [-(2**63), -1, 0, 1, 2**63 - 1]
    pairs = [
        (_random.choice(boundary_values), _random.randrange(-(2**63), 2**63))
        for _ in range(200)
    ]
    order_stats = OrderStatistics(create_df(spark, "a bigint, b bigint", pairs))
    ranks = [1, 77, 78, 200]
    assert order_stats.at(ranks) == {rank: sorted(pairs)[rank - 1] for rank in ranks}
    with pytest.raises(ValueError, match="between 1 and 200"):
        order_stats.at([201])


def test_percentiles_interpolate_exactly(spark):
    amounts = [Decimal(_random.randrange(10**11)) / 100 for _ in range(60)] + [
        Decimal(5)
    ] * 30
    amounts_df = create_df(
        spark, "amount decimal(12,2)", [(amount,) for amount in [*amounts, None]]
    )
    cut_points = statistics.quantiles(amounts, n=100, method="inclusive")
    actual = exact_percentiles(amounts_df, "amount", [0, 25, 50, 99, 100])
    assert actual == [
        min(amounts),
        cut_points[24],
        cut_points[49],
        cut_points[98],
        max(amounts),
    ]


@pytest.mark.parametrize(("size", "tiles"), [(1, 4), (3, 4), (10, 4), (101, 7)])
def test_with_ntile_matches_sql_ntile(spark, size, tiles):
    df = create_df(
        spark, "score bigint, id bigint", [(key % 2, key) for key in range(size)]
    )
    expected_df = df.selectExpr(
        "*", f"ntile({tiles}) OVER (ORDER BY score, id) AS tile"
    )
    assert collect_sorted_rows(
        with_ntile(df, ["score", "id"], tiles, "tile")
    ) == collect_sorted_rows(expected_df)
