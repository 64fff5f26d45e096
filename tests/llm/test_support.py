"""Tests for the query plan check that detects Python execution and cross joins in JVM-only operators."""

from pyspark.sql import functions as F

from tests.llm.support import find_expensive_operators


def test_finds_expensive_operators_at_any_depth_and_ignores_literals(spark):
    df = spark.range(3)
    expensive_dfs = [
        df.select(F.udf(abs, "bigint")("id").alias("id")),
        df.mapInArrow(lambda batches: batches, df.schema),
        df.mapInPandas(lambda batches: batches, df.schema),
        df.crossJoin(df.toDF("other")).select("id"),
    ]
    for expensive_df in expensive_dfs:
        assert find_expensive_operators(expensive_df) and find_expensive_operators(
            expensive_df.union(df).distinct()
        )
    assert find_expensive_operators(df.select(F.lit("Python"))) == []
