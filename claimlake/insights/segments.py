"""Cluster policies into underwriting segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.details import join_policyholders
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book

SEGMENT_FEATURES = (
    "age",
    "months_as_customer",
    "policy_annual_premium",
    "policy_deductable",
)


def policyholder_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a segment, numbered from 1, to each policy that has a customer.

    Age, tenure, premium and deductible are standardised first, so they have equal weight. The model
    is fitted on all distinct feature combinations, weighted by policy count, and each policy is then
    assigned to its nearest centroid.
    """
    book = open_book(spark, source)
    output_columns = ["policy_number", *SEGMENT_FEATURES]
    policies = materialize(
        join_policyholders(book, book.policies, book.customers).select(*output_columns)
    )
    feature_stats = policies.selectExpr(
        *(f"(avg({name}), stddev_pop({name}))" for name in SEGMENT_FEATURES)
    )
    scaled_columns = [
        (F.col(name) - float(mean)) / stddev
        for name, (mean, stddev) in zip(
            SEGMENT_FEATURES, feature_stats.first(), strict=True
        )
        if stddev
    ]
    if not scaled_columns:
        return policies.withColumn("segment", F.lit(1))
    features = array_to_vector(F.array(*scaled_columns))
    training_df = materialize(
        policies.groupBy(*SEGMENT_FEATURES).agg(F.count("*").alias("policies"))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, weightCol="policies"
    )
    model = kmeans.fit(training_df.withColumn("features", features))
    return model.transform(policies.withColumn("features", features)).selectExpr(
        *output_columns, "prediction + 1 AS segment"
    )
