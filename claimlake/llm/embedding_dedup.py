"""Cluster near-duplicate embeddings within each label by cosine similarity.

Exact duplicates are merged first, and dense groups of near-duplicates are bundled. The remaining
vectors go through an inverted-file search over product-quantised codes (IVF-PQ), and every link is
verified with the exact cosine similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.bundles import search_in_bundles
from claimlake.llm.corpus import read_corpus_table
from claimlake.llm.linking import with_components
from claimlake.llm.vector_search import FOREST_COLUMNS, IndexSettings
from claimlake.operators.counting import union_by_name
from claimlake.operators.joins import lookup_join
from claimlake.sources.book import create_empty_df
from claimlake.sources.scratch import materialize

_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"""

# Hash of the label and vector. Uses 128 bits to avoid collisions across billions of rows.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate component of each embedding in a corpus folder."""
    return group_similar_vectors(read_corpus_table(spark, folder, "embeddings"))


def group_similar_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and the ``kept`` flag for each row.

    Two rows are linked if they have the same ``label`` and the search finds that their
    ``embedding`` values have a double-precision cosine similarity of at least ``min_cosine``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for the row with that id.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    preserved and linked to each other, ``component_id`` is null only if the component has no
    non-null id, other columns are ignored, and empty input produces empty output.
    """
    digest_cols = [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in _DIGEST_COLUMNS
    ]
    cleaned_df = vectors_df.select(
        "vec_id",
        "label",
        F.when(F.expr(_IS_VALID_VECTOR), F.col("embedding")).alias("embedding"),
    )
    distinct_df = materialize(
        cleaned_df.groupBy("label", "embedding")
        .agg(F.count("embedding").alias("copies"))
        .filter("copies > 0")
        .select("*", *digest_cols, F.size("embedding").alias("width"))
        .withColumn("member", F.monotonically_increasing_id())
    )
    search_results = [
        search_in_bundles(
            distinct_df.filter(F.col("width") == dim), min_cosine, settings
        )
        for (dim,) in distinct_df.select("width").distinct().collect()
    ]
    forests_df = materialize(
        union_by_name(
            [create_empty_df(cleaned_df.sparkSession, FOREST_COLUMNS), *search_results]
        )
    )
    linked_df = (
        distinct_df.join(
            forests_df.groupBy("member").agg(F.expr("sum(n_links) found")),
            "member",
            "left",
        )
        .selectExpr(
            *_DIGEST_COLUMNS, "member", "copies - 1 + coalesce(found, 0) AS n_links"
        )
        .filter("n_links > 0")
    )
    members_df = lookup_join(
        cleaned_df.select("vec_id", *digest_cols),
        materialize(linked_df),
        _DIGEST_COLUMNS,
        "left",
    )
    return with_components(
        materialize(members_df.drop(*_DIGEST_COLUMNS)), forests_df, "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )
